"""Read the manually maintained CSV sheet of thresholds in imperial units."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    input_file_name,
    monotonically_increasing_id,
    row_number,
    struct,
)

from skyledger.rules import DEFAULT_THRESHOLD_SHEET
from skyledger.schemas import INPUT_SCHEMAS
from skyledger.sinks.exports import CSV_READ_OPTIONS


def get_default_threshold_sheet(spark: SparkSession) -> DataFrame:
    """Return the default threshold sheet, for use when no custom sheet is provided."""
    rows = [(line_no, *row) for line_no, row in enumerate(DEFAULT_THRESHOLD_SHEET, 1)]
    return spark.createDataFrame(rows, INPUT_SCHEMAS["imperial_thresholds"])


def read_threshold_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a sheet with the header ``datatype,threshold,unit``, dropping lines without a datatype.

    Lines are numbered in file order unless the sheet has a ``line_no`` column. A non-numeric threshold
    becomes null. Sheets may be edited on any platform, so the line separator is auto-detected.
    """
    options = {
        name: value for name, value in CSV_READ_OPTIONS.items() if name != "lineSep"
    }
    # A multiline CSV file is read in order by a single task. Sheets are small, so an unpartitioned window is fine.
    sort_key = struct(input_file_name(), monotonically_increasing_id())
    sheet_df = spark.read.options(**options).csv(path).withColumn("place", sort_key)
    line_no = (
        col("line_no")
        if "line_no" in sheet_df.columns
        else row_number().over(Window.orderBy("place"))
    )
    return sheet_df.filter(col("datatype") != "").select(
        line_no.try_cast("bigint").alias("line_no"),
        "datatype",
        col("threshold").try_cast("double").alias("threshold"),
        "unit",
    )
