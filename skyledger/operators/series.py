"""Per-series operations: summary statistics, array packing, gap handling and record-breaking values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    inline,
    isnull,
    lag,
    lead,
    lit,
    sequence,
    shiftright,
    sort_array,
    struct,
    unix_date,
    when,
)

from skyledger.functions.numbers import six_decimals
from skyledger.functions.thresholds import signed_severity
from skyledger.operators.signals import series_window
from skyledger.schemas import READING_KEY, SERIES_KEY


def summarize_series(readings: DataFrame) -> DataFrame:
    """Return the date range, row count, null count and value range of each series."""
    return readings.groupBy(*SERIES_KEY).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        count("*").alias("reading_count"),
        count_if(isnull("value")).alias("null_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def aggregate_station_totals(readings: DataFrame, **conditions: Column) -> DataFrame:
    """Return each station's ``first_date``, plus ``<name>_rows`` and ``<name>_days`` counts for each named condition.

    Distinct days are counted with 64-bit bitmaps, which shuffles 64 times fewer rows than a distinct count would.
    """
    day_bit = expr("shiftleft(1L, unix_date(date) & 63)")
    bitmaps = readings.groupBy("station_id", shiftright(unix_date("date"), 6)).agg(
        F.min("date").alias("first_date"),
        *[
            count_if(condition).alias(f"{name}_rows")
            for name, condition in conditions.items()
        ],
        *[
            bit_or(when(condition, day_bit).otherwise(0)).alias(f"{name}_days")
            for name, condition in conditions.items()
        ],
    )
    return bitmaps.groupBy("station_id").agg(
        F.min("first_date").alias("first_date"),
        *[F.sum(f"{name}_rows").alias(f"{name}_rows") for name in conditions],
        *[
            F.sum(bit_count(f"{name}_days")).alias(f"{name}_days")
            for name in conditions
        ],
    )


def pack_series(readings: DataFrame) -> DataFrame:
    """Collect each series into one row with parallel date and value arrays, sorted by date and preserving nulls.

    ``readings`` must have one row per key, so each array holds at most one element per calendar day.
    """
    points = sort_array(collect_list(struct("date", "value"))).alias("points")
    packed = readings.groupBy(*SERIES_KEY).agg(points)
    return packed.select(
        *SERIES_KEY,
        col("points.date").alias("series_dates"),
        col("points.value").alias("series_values"),
    )


def unpack_series(packed: DataFrame) -> DataFrame:
    """Explode packed series back into one row per reading."""
    points = inline(arrays_zip("series_dates", "series_values")).alias("date", "value")
    return packed.select(*SERIES_KEY, points).select(*READING_KEY, "value")


def find_gaps(values: DataFrame) -> DataFrame:
    """Return the ranges of missing dates between consecutive values of each series."""
    with_next_date = values.withColumn("next_date", lead("date").over(series_window()))
    gaps = with_next_date.select(
        *SERIES_KEY,
        date_add("date", 1).alias("gap_start"),
        date_sub("next_date", 1).alias("gap_end"),
        (datediff("next_date", "date") - 1).alias("missing_days"),
    )
    return gaps.filter(col("missing_days") > 0)


def interpolate_gaps(values: DataFrame, max_days: int = 3) -> DataFrame:
    """Fill gaps of up to ``max_days`` by linear interpolation, flagging the added rows with ``is_filled``."""
    window = series_window()
    with_deltas = values.withColumns(
        {
            "span": datediff(lead("date").over(window), "date"),
            "rise": lead("value").over(window) - col("value"),
        }
    )
    days_to_fill = when(col("span") <= max_days + 1, col("span") - 1).otherwise(0)
    exploded = with_deltas.withColumn("step", explode(sequence(lit(0), days_to_fill)))
    is_filled = col("step") > 0
    interpolated_value = six_decimals(
        col("value") + col("rise") * col("step") / col("span")
    )
    return exploded.select(
        "station_id",
        date_add("date", "step").alias("date"),
        "datatype",
        when(is_filled, interpolated_value).otherwise(col("value")).alias("value"),
        is_filled.alias("is_filled"),
    )


def find_record_breaking_values(values: DataFrame) -> DataFrame:
    """Return the values more severe than all earlier values in their series, each with the previous record."""
    window = series_window()
    severity = signed_severity(col("value"))
    with_prior_max = values.withColumn(
        "standing",
        F.max(severity).over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    record_values = with_prior_max.filter(
        col("standing").isNull() | (severity > col("standing"))
    )
    return record_values.select(
        *READING_KEY,
        "value",
        lag("value").over(window).alias("previous_record"),
        lag("date").over(window).alias("previous_date"),
    ).dropna(subset="previous_date")
