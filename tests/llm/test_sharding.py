"""Tests that shards are balanced by byte size and have contiguous slots, even with duplicate rows."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count_distinct, lit, sort_array

from skyledger.llm.sharding import assign_shards, text_size, write_shards
from tests.building import rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    add_conflicting_columns,
)


def assert_contiguous_slots(sharded_df):
    for (slots,) in (
        sharded_df.groupBy("shard")
        .agg(sort_array(collect_list("slot")))
        .drop("shard")
        .collect()
    ):
        assert slots == list(range(len(slots)))


def assert_balanced_shards(sharded_df, n_shards):
    shards, sizes = zip(*rows(sharded_df.groupBy("shard").agg(F.sum(text_size()))))
    assert shards == tuple(range(n_shards)) and max(sizes) < 1.02 * min(sizes)


def test_balances_skewed_sizes_regardless_of_input_partitioning():
    docs = documents(
        *((n, generate_text(n // 2, 60 if n % 20 < 2 else 3)) for n in range(8000))
    )
    sharded_df = assign_shards(docs, 3)
    assert_balanced_shards(sharded_df, 3)
    assert_contiguous_slots(sharded_df)
    assert (
        sharded_df.groupBy("text")
        .agg(count_distinct("shard").alias("shards"))
        .filter("shards > 1")
        .isEmpty()
    )
    assert rows(sharded_df) == rows(assign_shards(docs.repartition(5, "text"), 3))


@pytest.mark.parametrize("same_id", [False, True])
def test_splits_heavily_duplicated_text_across_shards(same_id):
    duplicates = [(None if same_id else n, generate_text(0, 10)) for n in range(3000)]
    sharded_df = assign_shards(
        documents(
            *duplicates, *((5000 + n, generate_text(n, 10)) for n in range(3000))
        ),
        8,
    )
    assert_balanced_shards(sharded_df, 8)
    assert_contiguous_slots(sharded_df)


def test_handles_edge_case_rows_and_empty_input():
    sharded_df = assign_shards(
        add_conflicting_columns(documents(*make_edge_case_rows())).withColumn(
            "Shard", lit("old")
        ),
        8,
    )
    assert_conflicting_columns_preserved(sharded_df)
    assert_contiguous_slots(sharded_df)
    assert rows(
        sharded_df.filter("shard BETWEEN 0 AND 7"), "doc_id", "text"
    ) == sort_rows(make_edge_case_rows())
    assert assign_shards(documents(), 8).isEmpty()


def test_writes_shard_rows_in_slot_order(tmp_path):
    write_shards(
        assign_shards(documents(*((n, generate_text(n, 5)) for n in range(500))), 2),
        tmp_path / "out",
    )
    files_by_shard = [
        sorted(Path(tmp_path, "out", f"shard={n}").glob("*.parquet")) for n in range(2)
    ]
    slots_by_shard = [
        [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        for files in files_by_shard
    ]
    assert sum(map(len, slots_by_shard)) == 500 and all(
        slots == list(range(len(slots))) for slots in slots_by_shard
    )
