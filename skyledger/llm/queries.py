"""Predefined reports for the corpus operators. Each takes a session and a corpus path and returns a row per input row.

Reports contain counts and digests instead of full texts, so that runs are cheap to store and compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
    xxhash64,
)

from skyledger.llm.decontamination import find_contamination
from skyledger.llm.identifiers import PII_KINDS
from skyledger.llm.jaccard import group_near_duplicates
from skyledger.llm.language import identify_languages, fit_language_model
from skyledger.llm.main_text import extract_main_text
from skyledger.llm.mixing import plan_mix
from skyledger.llm.personal_data import find_personal_data
from skyledger.llm.quality import fit_label_model, compute_text_metrics, score_quality
from skyledger.llm.sharding import assign_shards, text_size
from skyledger.llm.substring_dedup import remove_repeated_words
from skyledger.llm.suffix_dedup import remove_repeated_bytes
from skyledger.llm.tables import read_corpus_table
from skyledger.session import durable

N_SHARDS = 8
SOURCE_WEIGHTS = (1, 2, 3)


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, linking at 85% Jaccard similarity of four-word shingles."""
    components = group_near_duplicates(
        _read_documents(spark, data_dir), words=4, percent=85
    )
    return components.select("doc_id", "n_shingles", "component_id", "component_size")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII. Per-kind counts and the digest cover seeds; ``spans`` includes discovered matches."""

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    def count_seeds(kind: str) -> Column:
        return (
            size(F.filter(seeds, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    seeds = F.filter("spans", lambda span: span["is_seed"])
    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_seeds, PII_KINDS),
        sha2(serialize_spans(seeds), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        (size("spans") - size(seeds)).cast("long").alias("n_discovered"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the ``held_out`` quarter of the corpus.

    Documents with a null id get a prediction, but belong to neither the training set nor the holdout set.
    """
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = _read_documents(spark, data_dir, "lang")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id",
        coalesce(is_held_out, lit(False)).alias("held_out"),
        "lang_pred",
        "score",
    )


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across eight shards balanced by byte size."""
    checksum = crc32(coalesce("text", lit("")))
    summary_columns = (
        text_size().alias("size"),
        checksum.alias("text_crc32"),
        xxhash64("text").alias("text_hash"),
    )
    records = _read_documents(spark, data_dir).select("doc_id", *summary_columns)
    sharded = assign_shards(records, N_SHARDS, size=col("size"), group=col("text_hash"))
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing the 400-byte substrings that occur more than once."""
    deduplicated = remove_repeated_bytes(_read_documents(spark, data_dir), length=400)
    n_spans = size("removed").cast("long").alias("n_spans")
    digest = sha2("kept_bytes", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_bytes", "n_removed", n_spans, digest)


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text metrics, its quality score, and whether it passes the filter."""
    metrics = durable(
        compute_text_metrics(_read_documents(spark, data_dir)).drop("text")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored = score_quality(metrics, fit_label_model(metrics))
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "quality")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, with source weights cycling through 1, 2, 3 and at most three epochs."""
    mix_plan = plan_mix(_read_documents(spark, data_dir, "source"), SOURCE_WEIGHTS)
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing the 35-word passages that occur more than once."""
    deduplicated = remove_repeated_words(_read_documents(spark, data_dir), window=35)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 10-gram overlap with the benchmark, with a count and digest of the matching items."""
    flagged = find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
        window=10,
    )
    n_items = size("item_ids").cast("long").alias("n_items")
    digest = sha2(array_join("item_ids", ","), 256).alias("items_sha256")
    return flagged.select("doc_id", "n_words", "n_hit", n_items, digest, "contaminated")


def _read_documents(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", *more
    )
