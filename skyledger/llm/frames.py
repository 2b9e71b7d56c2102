"""Shared DataFrame helpers for the corpus operators: result columns, document keys and materialized intermediates."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    shiftrightunsigned,
    xxhash64,
)

from skyledger.session import scratch_folder

Materializer = Callable[[DataFrame], DataFrame]

# Composite key that identifies a document even when ids are null or duplicated.
DOC_KEY = ("doc_id", "text_hash")
DOC_KEY_SCHEMA = "doc_id long, text_hash long"

# Applied while materializing a table. These settings reduce disk and off-heap memory usage without affecting results.
_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def doc_key_columns() -> list[Column]:
    """Return the ``DOC_KEY`` column expressions, derived from ``doc_id`` and ``text``."""
    return [col("doc_id").cast("long"), xxhash64("text").alias("text_hash")]


def wrap_rows(df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Nest each row in a ``row`` struct so that ``extra_columns`` can be added without name collisions."""
    return df.select(F.struct("*").alias("row"), *extra_columns)


def unwrap_rows(wrapped: DataFrame, *result_columns: Column | str) -> DataFrame:
    """Undo ``wrap_rows`` and append ``result_columns``, replacing in place any existing column with the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in wrapped.schema["row"].dataType.names
    }
    columns.update(
        zip(map(str.lower, wrapped.select(*result_columns).columns), result_columns)
    )
    return wrapped.select(*columns.values())


def expand_struct(struct: Column) -> Column:
    """Select all fields of an expensive struct. Unlike with ``.*``, a later filter cannot make Spark recompute it."""
    return inline(array(struct))


def join_on_doc_key(df: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join narrow ``results`` (at most one row per ``DOC_KEY``) to ``df``, using a hash join to avoid sorting wide rows."""
    renamed = results.withColumnsRenamed({name: f"found_{name}" for name in DOC_KEY})
    join_condition = [col(name).eqNullSafe(col(f"found_{name}")) for name in DOC_KEY]
    return df.join(renamed.hint("shuffle_hash"), join_condition, how).drop(
        *(f"found_{name}" for name in DOC_KEY)
    )


def collect_per_document(
    results: DataFrame, name: str, fields: Sequence[str]
) -> DataFrame:
    """Collect each document's results into the array column ``name``, whose size is bounded by the text length."""
    # Partial aggregation does not reduce the data for collect_list, so shuffle the raw rows first.
    return (
        results.repartition(*DOC_KEY)
        .groupBy(*DOC_KEY)
        .agg(collect_list(F.struct(*fields)).alias(name))
    )


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a pseudo-random number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame as a table in the shared scratch directory and reads it back.

    A materialized table truncates lineage and survives executor loss, so its shuffle files are released immediately.
    The tables are deleted when the context exits, so checkpoint the result before then.
    """
    scratch_dir = scratch_folder(spark, purpose)
    paths = []

    def materialize(df: DataFrame) -> DataFrame:
        paths.append(f"{scratch_dir}/{len(paths)}")
        with _low_footprint_conf(spark):
            df.write.parquet(paths[-1], compression="zstd")
        return spark.read.schema(df.schema).parquet(paths[-1])

    try:
        yield materialize
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(hadoop_path, True)


@contextmanager
def _low_footprint_conf(spark: SparkSession) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in _LOW_FOOTPRINT_CONF}
    try:
        for key, value in _LOW_FOOTPRINT_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
