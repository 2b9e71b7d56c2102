"""Read per-station history files for import into a lake."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnan,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    substring_index,
    url_decode,
    when,
)

from skyledger.batch import Batch
from skyledger.functions.parsing import leading_date
from skyledger.operators.dedup import drop_null_dates
from skyledger.schemas import READING_KEY
from skyledger.session import durable
from skyledger.sinks.exports import CSV_READ_OPTIONS

_SUFFIX = "_weather_data.parquet"
_CSV_NAME = r"/([^/]*)_weather_data\.csv\z"
_CSV_FOLDER = r"/station_id=([^/]*)/[^/]*\z"
# The partition directory value that Spark writes for an empty string.
_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_station_files(spark: SparkSession, folder: str) -> DataFrame:
    """The dated readings in files named ``<station>_weather_data.parquet``.

    Each holds one row per ``date`` (as text) and ``type``, with a ``value`` in standard units that is null or
    NaN where it is missing.
    """
    raw_df = spark.read.schema("date string, type string, value double").parquet(
        folder, pathGlobFilter=f"*{_SUFFIX}"
    )
    readings_df = raw_df.select(
        substring_index("_metadata.file_name", _SUFFIX, 1).alias("station_id"),
        leading_date(col("date")).alias("date"),
        col("type").alias("datatype"),
        when(~isnan("value"), col("value")).alias("value"),
    )
    return drop_null_dates(readings_df)


def read_station_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the CSV files below ``folder`` that have the header ``date,type,value`` and belong to a station.

    Only the path names the station: ``<station>_weather_data.csv``, or a file in a folder ``station_id=<station>``.
    Other files are passed over. ``line_no`` counts a station's lines from 1, through its files in order of their
    paths. A date or value that cannot be read is null, and values are in standard units already.
    """
    options = {
        name: setting for name, setting in CSV_READ_OPTIONS.items() if name != "lineSep"
    }
    reader = spark.read.schema("date string, type string, value string").options(
        **options, enforceSchema=False
    )
    path = col("_metadata.file_path")
    raw_df = reader.csv(folder, recursiveFileLookup=True, pathGlobFilter="*.csv")
    value = col("value").try_cast("double")
    lines_df = raw_df.filter(path.rlike(f"{_CSV_NAME}|{_CSV_FOLDER}")).select(
        path,
        leading_date(col("date")).alias("date"),
        coalesce("type", lit("")).alias("datatype"),
        when(~isnan(value), value).alias("value"),
    )
    # A multiline CSV file is read in order by a single task, so the generated IDs follow line order.
    return _add_line_numbers(
        durable(lines_df.withColumn("row", monotonically_increasing_id()))
    )


def _add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add ``station_id``, parsed once per file, and ``line_no``, using per-file offsets to avoid sorting the lines."""
    file_stats_df = lines_df.groupBy("file_path").agg(
        F.min("row").alias("first"), count("*").alias("size")
    )
    files_df = file_stats_df.withColumn(
        "station_id", _extract_station_id(col("file_path"))
    )
    lines_before = F.sum("size").over(
        Window.partitionBy("station_id").orderBy("file_path")
    ) - col("size")
    offsets = Batch.of(
        files_df.select(
            "file_path", "station_id", (lines_before - col("first") + 1).alias("shift")
        )
    )
    joined_df = lines_df.join(offsets.lookup("*"), "file_path")
    return joined_df.select(
        *READING_KEY, "value", (col("row") + col("shift")).alias("line_no")
    )


def _extract_station_id(path: Column) -> Column:
    partition_value = _unescape(_unescape(regexp_extract(path, _CSV_FOLDER, 1)))
    station_id = when(
        path.rlike(_CSV_NAME), _unescape(regexp_extract(path, _CSV_NAME, 1))
    )
    return station_id.when(partition_value == _EMPTY_PARTITION, "").otherwise(
        partition_value
    )


def _unescape(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))
