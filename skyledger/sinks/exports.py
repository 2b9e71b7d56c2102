"""Unkeyed sinks for any flat schema: CSV exports and Parquet snapshots."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from skyledger.session import small_splits
from skyledger.sinks.folders import TableFolder

# Escape quotes by doubling them and preserve whitespace so that strings round-trip unchanged.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
CSV_READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": "true"}

# Multiline CSV files are not splittable, so limit the number of rows per file.
_CSV_MAX_ROWS_PER_FILE = 2_000_000
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def append_csv(df: DataFrame, path: str) -> None:
    """Append ``df`` to a CSV folder, creating it if needed. Not idempotent: a rerun appends duplicate rows."""
    _csv_writer(df).mode("append").csv(path)


def write_csv_partition(
    df: DataFrame, path: str, partition_value: str, overwrite_all: bool = False
) -> None:
    """Overwrite the partition ``load=<partition_value>`` with ``df``. If ``overwrite_all``, remove other partitions.

    Files are written as ``.csv.gz`` because uncompressed CSV is over ten times the size of the Parquet table.
    """
    folder = TableFolder(df.sparkSession, path)
    partition = f"load={partition_value}"
    writer = _csv_writer(df).options(**_FAST_GZIP_OPTIONS)
    with small_splits(df.sparkSession):
        folder.swap(
            lambda staging_dir: writer.csv(f"{staging_dir}/{partition}"),
            folder.files(None if overwrite_all else partition),
        )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Recursively read a CSV folder with the given schema. Empty strings are read as null."""
    reader = spark.read.schema(schema).options(
        **CSV_READ_OPTIONS, mode="FAILFAST", recursiveFileLookup=True
    )
    return reader.csv([path] if TableFolder(spark, path).has_files() else [])


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a folder with ``df`` as Snappy-compressed Parquet and return the written data."""
    folder = TableFolder(df.sparkSession, path)
    folder.swap(df.write.option("compression", "snappy").parquet, folder.files())
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def _csv_writer(df: DataFrame) -> DataFrameWriter:
    # Without quoting, a null in a single-column row would be written as a blank line, which readers skip.
    quote_all = len(df.columns) == 1
    return df.write.options(
        **_CSV_OPTIONS, quoteAll=quote_all, maxRecordsPerFile=_CSV_MAX_ROWS_PER_FILE
    )
