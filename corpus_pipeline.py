"""Five-stage pipeline that turns a corpus directory's ``documents`` table into sharded training data.

Each stage takes a Spark session, the previous stage's output, and the corpus directory. All but the last
preserve the input columns. Null ids, duplicate rows, extra columns and empty tables are handled in each
stage as described in ``skyledger.llm``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from skyledger.llm.decontamination import drop_contaminated
from skyledger.llm.jaccard import drop_near_duplicates
from skyledger.llm.language import filter_by_language_score, fit_language_model
from skyledger.llm.mixing import mix_sources
from skyledger.llm.queries import N_SHARDS, SOURCE_WEIGHTS
from skyledger.llm.sharding import assign_shards
from skyledger.llm.tables import read_corpus_table
from skyledger.session import scratch_folder


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language model on the labelled documents and drop documents that score too low for every language.

    A null ``lang`` does not affect whether a document is kept. Null texts and texts without letters are dropped.
    If no document is labelled, the result is empty.
    """
    return filter_by_language_score(docs, fit_language_model(docs), min_score=0.5)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates (80% Jaccard similarity on five-word shingles)."""
    return drop_near_duplicates(docs, words=5, percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-gram with a ``benchmark`` item, or contain a shorter item in full."""
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window=10
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Texts without words are dropped.

    The document that exhausts a source's word budget is truncated, so ``n_chars`` is recomputed.
    """
    return mix_sources(docs, SOURCE_WEIGHTS).withColumn(
        "n_chars", length("text").cast("long")
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, balancing the shards by size in bytes."""
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result as Parquet in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch_dir = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs
