"""Check the built-in reports on the sample corpus against brute-force results and held-out labels."""

import html
import re
import zlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from skyledger.llm import queries
from skyledger.llm.__main__ import main
from skyledger.llm.identifiers import PII_KINDS
from tests.building import rows
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.llm.corpora import stored_rows, write_corpus


@pytest.fixture(scope="module")
def docs(sample_dir):
    return stored_rows(sample_dir, "documents", "doc_id", "text")


def check_schema_and_collect(df, schema: str) -> list[tuple]:
    """Assert that the leading columns match ``schema`` and collect those columns as rows."""
    expected = [tuple(column.split()) for column in schema.split(", ")]
    assert df.dtypes[: len(expected)] == expected
    return rows(df, *(name for name, _ in expected))


def test_jaccard_components(spark, sample_dir, docs):
    actual = check_schema_and_collect(
        queries.jaccard_components(spark, sample_dir),
        "doc_id bigint, n_shingles bigint, component_id bigint",
    )
    assert actual == brute_force.find_connected_components(docs, 4, 85)


def test_personal_data(spark, larger_sample_dir):
    expected = []
    for doc_id, text in stored_rows(larger_sample_dir, "documents", "doc_id", "text"):
        spans = brute_force.seed_spans(text)
        spans_str = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        expected.append(
            (
                doc_id,
                *(spans_str.count(kind) for kind in PII_KINDS),
                sha256(spans_str),
                spans_str,
            )
        )
    count_fields = ", ".join(f"n_{kind} bigint" for kind in PII_KINDS)
    assert (
        check_schema_and_collect(
            queries.personal_data(spark, larger_sample_dir),
            f"doc_id bigint, {count_fields}, base_sha256 string, spans string",
        )
        == expected
    )


def test_page_texts(spark, larger_sample_dir):
    expected = []
    for page_id, url, page in stored_rows(
        larger_sample_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "<[^>]*>", page[page.index("<article>") : page.index("</article>")]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert (
        check_schema_and_collect(
            queries.page_texts(spark, larger_sample_dir),
            "page_id bigint, url string, text string, n_chars bigint",
        )
        == expected
    )


def test_languages(spark, larger_sample_dir):
    labels = dict(stored_rows(larger_sample_dir, "documents", "doc_id", "lang"))
    actual = check_schema_and_collect(
        queries.languages(spark, larger_sample_dir),
        "doc_id bigint, held_out boolean, lang_pred string, score double",
    )
    assert [row[:2] for row in actual] == [
        (n, zlib.crc32(str(n).encode()) % 4 == 2) for n in labels
    ]
    is_correct = [
        labels[doc_id] == lang for doc_id, held_out, lang, _ in actual if held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) and all(
        0 <= score <= 1 for *_, score in actual
    )


def test_shards(spark, larger_sample_dir):
    sharded_df = queries.shards(spark, larger_sample_dir)
    actual = check_schema_and_collect(
        sharded_df,
        "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int",
    )
    texts = stored_rows(larger_sample_dir, "documents", "doc_id", "text")
    assert [row[:4] for row in actual] == [
        (n, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes")
        for n, text in texts
    ]
    shard_stats = rows(
        sharded_df.groupBy("shard").agg(F.sum("size"), count("*") - F.max("slot"))
    )
    sizes = [size for _, size, _ in shard_stats]
    assert [(shard, gap) for shard, _, gap in shard_stats] == [
        (n, 1) for n in range(8)
    ] and max(sizes) < 1.1 * min(sizes)


def test_repeated_bytes(spark, sample_dir, docs):
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    expected = [
        (*counts, sha256(kept_bytes))
        for *counts, kept_bytes in brute_force.without_repeated_bytes(docs, 400)
    ]
    assert (
        check_schema_and_collect(queries.repeated_bytes(spark, sample_dir), schema)
        == expected
    )


def test_quality(spark, larger_sample_dir):
    count_fields = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
    actual = check_schema_and_collect(
        queries.quality(spark, larger_sample_dir),
        f"doc_id bigint, {count_fields}, base_failed boolean, kept boolean",
    )
    texts = stored_rows(larger_sample_dir, "documents", "doc_id", "text")
    assert [row[:-1] for row in actual] == [
        (doc_id, *brute_force.compute_base_counts(text)) for doc_id, text in texts
    ]
    labels = dict(stored_rows(larger_sample_dir, "labels", "doc_id", "quality"))
    is_correct = [
        kept == labels[doc_id]
        for doc_id, *_, failed, kept in actual
        if doc_id in labels and not failed
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct) and not any(
        failed and kept for *_, failed, kept in actual
    )


def test_source_mix(spark, sample_dir, docs):
    plan = queries.source_mix(spark, sample_dir)
    actual = check_schema_and_collect(
        plan,
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    )
    assert [row[:2] for row in actual] == [
        (doc_id, len(brute_force.words_of(text))) for doc_id, text in docs
    ]
    source_stats = rows(
        plan.groupBy("source", "target", "source_size").agg(F.sum("taken"))
    )
    assert sum(target for _, target, _, _ in source_stats) == pytest.approx(
        sum(row[1] for row in actual)
    )
    words_per_weight = max(
        target / (1 + i % 3) for i, (_, target, _, _) in enumerate(source_stats)
    )
    for i, (_, target, size, taken) in enumerate(source_stats):
        assert (
            target == pytest.approx(min(words_per_weight * (1 + i % 3), 3 * size))
            and abs(taken - target) <= 0.5
        )


def test_repeated_words(spark, sample_dir, docs):
    schema = "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string"
    expected = [
        (*counts, sha256(kept_text))
        for *counts, kept_text in brute_force.without_repeated_words(docs, 35)
    ]
    assert (
        check_schema_and_collect(queries.repeated_words(spark, sample_dir), schema)
        == expected
    )


def test_contamination(spark, larger_sample_dir):
    texts, items = (
        stored_rows(larger_sample_dir, *table, "text")
        for table in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    expected = [
        (doc_id, n_words, len(hits), len(ids), sha256(",".join(ids)), bool(hits))
        for doc_id, n_words, hits, ids in brute_force.contamination(texts, items, 10)
    ]
    schema = "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean"
    assert (
        check_schema_and_collect(
            queries.contamination(spark, larger_sample_dir), schema
        )
        == expected
    )
    assert any(row[-1] for row in expected)


def test_cli_writes_report(spark, tmp_path):
    data_dir = write_corpus(tmp_path, pages=[(1, None, "<p>Hello")])
    main(["page_texts", "--inputs", data_dir, "--output", f"{data_dir}/out"])
    assert rows(spark.read.parquet(f"{data_dir}/out")) == [(1, None, "Hello", 5)]
