"""End-to-end tests that each pipeline stage is applied and its output feeds the next stage."""

from pyspark.sql.functions import col, length

from corpus_pipeline import STAGES, run
from skyledger.llm.tables import read_corpus_table
from tests.building import rows
from tests.llm.brute_force import words_of
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
    write_corpus,
)


def test_drops_injected_rows_at_expected_stages_and_handles_edge_cases(spark, tmp_path):
    injected_rows = [
        (20, "12 345"),
        (21, replace_random_words(generate_text(4, 90), 0, 1)),
        (
            22,
            f"{generate_text(22, 50)} {generate_text(77, 15)} {generate_text(23, 50)}",
        ),
    ]
    records = [
        (n, text, None if n == 4 else "en", None if n == 5 else "web", None)
        for n, text in make_edge_case_rows() + injected_rows
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=records,
        benchmark=[(1, generate_text(77, 30)), (None, None)],
    )
    docs = add_conflicting_columns(read_corpus_table(spark, data_dir, "documents"))
    stage_outputs = {}
    columns = docs.columns
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs = stage_outputs[name] = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == (
            [*columns, "shard", "slot"] if name == "sharding" else columns
        )

    def collect_ids(stage_name):
        return [doc_id for (doc_id,) in rows(stage_outputs[stage_name], "doc_id")]

    def count_words(stage_name):
        return sum(
            len(words_of(text)) for (text,) in rows(stage_outputs[stage_name], "text")
        )

    assert collect_ids("language_id") == [
        None,
        None,
        -7,
        4,
        5,
        5,
        6,
        6,
        8,
        9,
        10,
        21,
        22,
    ]
    assert collect_ids("near_duplicates") == [None, -7, 4, 5, 6, 6, 8, 9, 10, 22]
    assert collect_ids("decontamination") == [None, -7, 4, 5, 6, 6, 8, 9, 10]
    assert collect_ids("mixing").count(5) == 3 and count_words("mixing") == count_words(
        "decontamination"
    )
    assert (
        collect_ids("sharding") == collect_ids("mixing")
        and docs.filter(col("n_chars") != length("text")).isEmpty()
    )
    assert_conflicting_columns_preserved(docs)


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    result = run(spark, write_corpus(tmp_path))
    assert (
        result.columns
        == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"]
        and result.isEmpty()
    )
