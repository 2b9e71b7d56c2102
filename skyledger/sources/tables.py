"""Read input tables from a data directory that contains one ``<table>.parquet`` file or directory per table."""

import re

from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import INPUT_SCHEMAS

# Process a backlog in micro-batches large enough to justify a merge, yet small enough to retry after a failure.
MICRO_BATCH_BYTES_PER_CORE = 1024**3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, arrival_bytes: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, with its declared schema."""
    arrival_bytes = (
        arrival_bytes
        or MICRO_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    escaped_dir = re.sub(r"([*?\[\]{}])", r"\\\1", str(data_dir))
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option(
        "maxBytesPerTrigger", arrival_bytes
    )
    # A literal streaming path must be a directory, whereas a glob pattern can also match a single file.
    return reader.parquet(f"{escaped_dir}/{{{name}.parquet}}")
