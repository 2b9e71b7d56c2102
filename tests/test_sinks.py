"""Tests for keyed tables, CSV exports, snapshots and catalog registration."""

import os
from datetime import date, datetime, timedelta, timezone

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from skyledger import batch, session
from skyledger.plans.merging import compact_log, merge_batch
from skyledger.schemas import INPUT_SCHEMAS, READING_SCHEMA, READING_KEY
from skyledger.sinks import catalog, exports, keyed
from skyledger.sinks.folders import TableFolder
from skyledger.sinks.keyed import KeyedTable
from skyledger.sinks.lake import TableSpec
from tests.building import (
    NOON,
    list_data_files,
    day,
    make_df,
    to_local_path,
    log,
    readings,
    rows,
    make_series,
)
from tests.measuring import measured_work

SPARK_ERRORS = (PySparkException, Py4JJavaError)
OLD_READING = ("A", date(1950, 1, 1), "TMAX", 1.0)


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    return KeyedTable(
        spark, tmp_path / "with space" / "readings", READING_SCHEMA, READING_KEY, "date"
    )


def test_missing_table_reads_empty_and_is_not_created_by_empty_batch(table, tmp_path):
    table.upsert(readings())
    assert table.read().dtypes == readings().dtypes and rows(table.read()) == []
    assert list(tmp_path.iterdir()) == []


def test_upsert_overwrites_even_with_null_and_deletes_nothing(table):
    table.upsert(readings(OLD_READING, *make_series([30, 31])))
    for _ in range(2):
        table.upsert(readings(*make_series([None, 99], first_day=2)))
        assert rows(table.read()) == [OLD_READING, *make_series([30, None, 99])]
    files_before = list_data_files(table.folder.path)
    table.upsert(readings())
    assert list_data_files(table.folder.path) == files_before


def test_replace_keys_can_delete_all_rows(table):
    table.replace(readings(OLD_READING, *make_series([30, 31])))
    table.replace_keys(
        readings(OLD_READING, *make_series([0])), readings(*make_series([5]))
    )
    assert rows(table.read()) == make_series([5, 31])
    table.replace_keys(readings(*make_series([0, 0])), readings())
    assert rows(table.read()) == []


def test_upsert_newest_keeps_highest_sequence_regardless_of_arrival_order(
    spark, tmp_path
):
    schema = "key int, major bigint, minor int, text string"
    versioned_table = KeyedTable(spark, tmp_path / "versioned", schema, ["key"])
    existing_df = make_df(
        schema, (1, 5, 0, "kept"), (2, 5, 0, "old"), (3, None, None, "old")
    )
    versioned_table.upsert_newest(existing_df, "major", "minor")
    versioned_table.upsert_newest(
        make_df(schema, (1, 4, 9, "late"), (2, 5, 1, None), (3, -1, 0, "new")),
        "major",
        "minor",
    )
    assert rows(versioned_table.read(), "key", "text") == [
        (1, "kept"),
        (2, None),
        (3, "new"),
    ]


def test_upsert_skips_replays_and_rewrites_only_affected_files(table):
    table.replace(readings(OLD_READING, *make_series([30, 31])))
    initial_files = list_data_files(table.folder.path)
    table.upsert(readings(OLD_READING, *make_series([30, 31])))
    assert list_data_files(table.folder.path) == initial_files
    table.upsert(readings(*make_series([31, 32], first_day=2)))
    files_after_insert = list_data_files(table.folder.path)
    assert files_after_insert > initial_files
    table.upsert(readings(*make_series([33], first_day=3)))
    assert list_data_files(table.folder.path) & files_after_insert == initial_files
    table.compact()
    assert len(list_data_files(table.folder.path)) == 2 and rows(table.read()) == [
        OLD_READING,
        *make_series([30, 31, 33]),
    ]


@pytest.mark.parametrize("broadcast_limit", [0, 5])
def test_upsert_handles_batch_too_large_to_broadcast(
    table, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(session, "MAX_BROADCAST_ROWS", broadcast_limit)
    monkeypatch.setattr(batch, "MAX_LISTED_KEYS", broadcast_limit)
    table.replace(readings(OLD_READING, *make_series([1] * 70)))
    table.upsert(readings(*make_series([2] * 40, first_day=51)))
    assert rows(table.read()) == [OLD_READING, *make_series([1] * 50 + [2] * 40)]


def test_upsert_newest_keeps_existing_row_on_tie(spark, tmp_path):
    versioned_table = KeyedTable(
        spark, tmp_path / "versioned", "key int, seq bigint, value int", ["key"]
    )
    for value in (10, 40):
        versioned_table.upsert_newest(
            make_df(versioned_table.schema, (1, None, value), (2, 7, value)), "seq"
        )
    assert rows(versioned_table.read(), "value") == [(10,), (10,)]


def test_station_month_correction_rewrites_only_affected_files(
    spark, table, monkeypatch
):
    monkeypatch.setattr(keyed, "ROWS_PER_FILE", 2000)
    key_exprs = (
        "format_string('S%02d', id % 40) AS station_id",
        "DATE '2022-01-01' + int(id div 40) AS date",
    )
    table.upsert(
        spark.range(40 * 900).selectExpr(
            *key_exprs, "'TMAX' AS datatype", "1d AS value"
        )
    )
    files_before = list_data_files(table.folder.path)
    with measured_work(spark) as metrics:
        table.upsert(readings(*make_series([2] * 31, station="S17")))
    assert (
        len(files_before) > 30
        and len(files_before - list_data_files(table.folder.path)) <= 2
    )
    assert metrics.rows_read < 5000 and metrics.rows_written < 2500
    assert rows(table.read().groupBy("value").count()) == [(1, 40 * 900 - 31), (2, 31)]


def test_retention_deletes_only_own_old_files_and_lists_other_changes(
    spark, table, tmp_path
):
    table.replace(readings(*make_series([0])))
    table_with_retention = KeyedTable(
        spark, table.folder.path, READING_SCHEMA, READING_KEY, "date", keep_changes=1
    )
    for value in range(1, 5):
        table_with_retention.upsert(readings(*make_series([value])))
    assert rows(spark.read.parquet(*map(str, list_data_files(tmp_path))), "value") == [
        (0,),
        (3,),
        (4,),
    ]
    now = datetime.now(timezone.utc)
    assert [
        len(table.folder.changes_before(now + timedelta(hours=hours)))
        for hours in (-1, 1)
    ] == [0, 5]


def test_upsert_rejects_different_partition_layout_until_compacted(table):
    readings(OLD_READING).selectExpr("*", "1931 AS period").write.partitionBy(
        "period"
    ).parquet(table.folder.path)
    with pytest.raises(ValueError, match="compact it first"):
        table.upsert(readings(OLD_READING))
    table.compact()
    table.upsert(readings(OLD_READING))
    assert rows(table.read()) == [OLD_READING]


def test_insert_new_preserves_existing_rows_and_files(table):
    table.insert_new(readings(*make_series([1]), *make_series([1])))
    files_before = list_data_files(table.folder.path)
    table.insert_new(readings(*make_series([9, 2])))
    assert (
        rows(table.read()) == make_series([1, 2])
        and list_data_files(table.folder.path) > files_before
    )


def test_merge_aligns_columns_by_name_and_deduplicates_first_write(spark, tmp_path):
    evolving_table = KeyedTable(
        spark, tmp_path / "evolving", "key int", ["key"], evolving=True
    )
    merge_batch(
        evolving_table,
        make_df("seq int, key int, a string", (1, 1, "x"), (2, 1, "y"), (3, 2, "z")),
        "seq",
    )
    assert (
        merge_batch(
            evolving_table,
            make_df("b string, key int, seq int", ("w", 2, 0), ("lost", None, 1)),
            "seq",
        )
        == 1
    )
    assert rows(evolving_table.read(), "key", "a", "b") == [
        (1, "y", None),
        (2, None, "w"),
    ]


def test_log_compaction_quarantines_rows_with_null_date(spark, table, tmp_path):
    quarantine_table = KeyedTable(
        spark, tmp_path / "undated", INPUT_SCHEMAS["readings"], ["ingest_seq"]
    )
    log_df = log(*make_series([1]), ("A", None, "TMAX", 2), *make_series([None]))
    assert compact_log(log_df.union(log_df), table, quarantine_table) == 1
    assert rows(table.read()) == make_series([None]) and rows(
        quarantine_table.read(), "ingest_seq"
    ) == [(1,)]


def test_failed_write_leaves_table_unchanged(table, tmp_path):
    table.replace(readings(*make_series([30])))
    files_before = list_data_files(tmp_path)
    with pytest.raises(SPARK_ERRORS, match="date must not be null"):
        table.upsert(readings(*make_series([99]), ("A", None, "TMAX", 1)))
    assert list_data_files(tmp_path) == files_before and rows(
        table.read()
    ) == make_series([30])


@pytest.mark.parametrize("moves_before_stop", range(6))
def test_merge_interrupted_between_file_moves_loses_no_rows(
    spark, table, monkeypatch, moves_before_stop
):
    rows_before = [OLD_READING, *make_series([30])]
    rows_after = [(*OLD_READING[:3], 2.0), *make_series([99])]
    table.replace(readings(*rows_before))
    original_move = TableFolder._move
    remaining_moves = iter(range(moves_before_stop))

    def move_or_fail(folder, source, target):
        if next(remaining_moves, None) is None:
            raise OSError("stopped")
        original_move(folder, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(TableFolder, "_move", move_or_fail)
        table.upsert(readings(*rows_after))
    assert set(rows(spark.read.parquet(table.folder.path), "date")) == {
        (OLD_READING[1],),
        (day(1),),
    }
    assert rows(table.read()) == (rows_after if moves_before_stop else rows_before)


def test_merge_fails_on_corrupt_table_instead_of_treating_it_as_empty(spark, table):
    table.replace(readings(*make_series([30])))
    # Simulate a corrupt Parquet file.
    (
        to_local_path(table.folder.path) / "reading_year=2024" / "part-damaged.parquet"
    ).write_bytes(b"not parquet")
    spark.conf.set("spark.sql.files.ignoreCorruptFiles", True)
    try:
        with pytest.raises(SPARK_ERRORS):
            table.upsert(readings(*make_series([99])))
    finally:
        spark.conf.unset("spark.sql.files.ignoreCorruptFiles")


def test_csv_append_round_trips_all_rows(spark, tmp_path):
    texts = [
        None,
        " a ",
        "null",
        'say "b", c\\',
        "two\nlines",
        "cr\rlf\r\n",
        "\r",
        "積雪",
        "#",
        '""',
        '"\0',
        "text",
    ]
    df = make_df(
        "text string, at timestamp, flag boolean, x double",
        *[(text, NOON, True, 1e-7) for text in texts]
    )
    for _ in range(2):
        exports.append_csv(df.repartition(2), str(tmp_path / "new" / "csv"))
    assert rows(
        exports.read_csv(spark, str(tmp_path / "new" / "csv"), df.schema)
    ) == rows(df.union(df))
    assert [
        file.read_bytes().count(b"text,at,flag,x\n")
        for file in list_data_files(tmp_path)
    ] == [1] * 4


def test_single_column_csv_preserves_null_rows(spark, tmp_path):
    exports.append_csv(make_df("text string", (None,), ("",), ("a",)), str(tmp_path))
    assert rows(exports.read_csv(spark, str(tmp_path), "text string")) == [
        (None,),
        (None,),
        ("a",),
    ]


def test_snapshot_overwrites_previous_snapshot(tmp_path):
    exports.write_snapshot(readings(OLD_READING), tmp_path / "latest")
    assert rows(
        exports.write_snapshot(readings(*make_series([1, 1])), tmp_path / "latest")
    ) == make_series([1, 1])
    assert all(
        file.name.endswith(".snappy.parquet")
        for file in list_data_files(tmp_path / "latest")
    )
    assert rows(exports.write_snapshot(readings(), tmp_path / "latest")) == []


def test_table_with_relative_path_is_registered_at_write_location(tmp_path):
    assert rows(
        catalog.write_table(
            readings(OLD_READING), "nearby", os.path.relpath(tmp_path / "with space")
        )
    ) == [OLD_READING]


def test_managed_table_is_never_dropped(spark, tmp_path):
    readings(OLD_READING).write.saveAsTable("somebody_elses")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.write_table(readings(), "somebody_elses", str(tmp_path))
    assert rows(spark.table("somebody_elses")) == [OLD_READING]


def test_table_spec_rejects_unknown_zone():
    with pytest.raises(ValueError, match="unknown zone 'staging'"):
        TableSpec("staging", "weather_data", READING_SCHEMA)
