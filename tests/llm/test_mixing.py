"""Tests that each source contributes exactly its word budget, as full epochs plus one partial epoch."""

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from skyledger.llm.mixing import mix_sources, plan_mix
from tests.building import make_df, rows
from tests.llm.brute_force import words_of
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)


def make_docs_with_source(*records):
    return make_df("doc_id bigint, text string, source string", *records).repartition(3)


def corpus(**documents_per_source):
    """Build a corpus of ten-word documents. The source name ``none`` maps to null."""
    sources = [
        source for source, count in documents_per_source.items() for _ in range(count)
    ]
    return make_docs_with_source(
        *(
            (n, generate_text(n, 10), None if source == "none" else source)
            for n, source in enumerate(sources)
        )
    )


def summarize_by_source(plan):
    return rows(
        plan.groupBy("source", "source_size", F.round("target", 3)).agg(F.sum("taken"))
    )


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last():
    plan = plan_mix(corpus(b=25, Z=25, é=10, none=10), (1, 2, 3))
    assert summarize_by_source(plan) == [
        (None, 100, 100, 100),
        ("Z", 250, 100, 100),
        ("b", 250, 200, 200),
        ("é", 100, 300, 300),
    ]


def test_redistributes_excess_budget_until_no_source_exceeds_epoch_cap():
    plan = plan_mix(corpus(a=83, b=15, c=2), (1, 2, 3))
    assert summarize_by_source(plan) == [
        ("a", 830, 490, 490),
        ("b", 150, 450, 450),
        ("c", 20, 60, 60),
    ]
    assert plan.filter("taken > 3 * size").isEmpty()


def test_mix_matches_planned_word_counts_regardless_of_partitioning(spark):
    docs = corpus(a=40, b=10, c=5)
    weights = {"a": 1, "b": 1.1}
    plan = plan_mix(docs, weights)
    mixed_df = mix_sources(docs, weights)
    assert summarize_by_source(plan) == [
        ("a", 400, 261.905, 262),
        ("b", 100, 288.095, 288),
        ("c", 50, 0, 0),
    ]
    assert (
        mixed_df.columns == docs.columns
        and "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()
    )
    word_counts = dict.fromkeys(range(55), 0)
    for doc_id, text in rows(mixed_df, "doc_id", "text"):
        word_counts[doc_id] += len(words_of(text))
        assert generate_text(doc_id, 10).startswith(text)
    assert rows(plan, "doc_id", "taken") == list(word_counts.items())
    assert plan.filter("taken % size != 0").count() == 2
    assert (
        rows(plan)
        == rows(plan_mix(docs.repartition(7), weights))
        != rows(plan_mix(docs, weights, seed=1))
    )


def test_handles_edge_case_rows_and_empty_input():
    records = [
        (doc_id, text, "long" if doc_id == 10 else None if text else "blank")
        for doc_id, text in make_edge_case_rows()
    ]
    plan = plan_mix(
        add_conflicting_columns(make_docs_with_source(*records)).withColumn(
            "size", lit("old")
        ),
        (1,),
        share=0.01,
    )
    assert_conflicting_columns_preserved(plan)
    assert plan.count() == len(records)
    assert summarize_by_source(plan) == [
        (None, 1336, 1106.68, 1107),
        ("blank", 0, 0, 0),
        ("long", 220_000, 1106.68, 1107),
    ]
    assert (
        plan_mix(make_docs_with_source(), (1, 2)).isEmpty()
        and mix_sources(make_docs_with_source((1, None, "a")), (1,)).isEmpty()
    )
