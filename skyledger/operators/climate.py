"""Per-station climate aggregates: monthly and winter summaries, normals and percentiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_if,
    dayofmonth,
    desc,
    last_day,
    month,
    rank,
    stddev_samp,
    trunc,
    try_divide,
    when,
    year,
)

from skyledger.functions.dates import season
from skyledger.functions.numbers import exact_mean, exact_sum, six_decimals
from skyledger.functions.thresholds import signed_severity, is_extreme, low_is_worse
from skyledger.rules import DEFAULT_RULES, Rules
from skyledger.schemas import READING_KEY, SERIES_KEY, TEMPERATURE_DATATYPES

# Air temperatures outside this range, in degrees Celsius, are instrument faults.
PLAUSIBLE_TEMPERATURE_RANGE = (-90.0, 60.0)
MIN_DAYS_PER_YEAR = 300


def filter_temperatures(readings: DataFrame) -> DataFrame:
    """Return the maximum and minimum temperature readings, including outliers."""
    return readings.filter(col("datatype").isin(*TEMPERATURE_DATATYPES))


def filter_plausible_temperatures(readings: DataFrame) -> DataFrame:
    """Return the maximum and minimum temperature readings within the plausible range."""
    return filter_temperatures(readings).filter(
        col("value").between(*PLAUSIBLE_TEMPERATURE_RANGE)
    )


def summarise_complete_years(
    readings: DataFrame, min_days: int = MIN_DAYS_PER_YEAR
) -> DataFrame:
    """Compute each series' ``mean`` and ``maximum`` for calendar years with at least ``min_days`` values."""
    annual_stats = readings.groupBy(*SERIES_KEY, year("date").alias("year")).agg(
        count("value").alias("days"),
        exact_mean(col("value")).alias("mean"),
        F.max("value").alias("maximum"),
    )
    return annual_stats.filter(col("days") >= min_days).drop("days")


def summarise_months(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate readings to one row per series and calendar month."""
    value = col("value")
    monthly_stats = readings.groupBy(
        *SERIES_KEY, trunc("date", "month").alias("month_start")
    ).agg(
        count("*").cast("int").alias("day_count"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        six_decimals(exact_mean(value)).alias("mean_value"),
        six_decimals(exact_sum(value)).alias("total_value"),
        count_if(is_extreme(rules)).cast("int").alias("extreme_days"),
    )
    return monthly_stats.withColumn(
        "is_complete", col("day_count") == dayofmonth(last_day("month_start"))
    )


def summarise_winters(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate cold and snow per station and winter, and rank each station's winters by extreme cold days.

    ``winter_year`` is the year in which the winter's January falls.
    """
    datatypes = ("TMIN", "SNOW", "SNWD")
    tmin, snow, depth = (
        when(col("datatype") == datatype, col("value")) for datatype in datatypes
    )
    winter_readings = readings.filter(
        col("datatype").isin(*datatypes) & (season("date") == "Winter")
    )
    winter_stats = winter_readings.groupBy(
        "station_id", year(add_months("date", 1)).alias("winter_year")
    ).agg(
        count(tmin).cast("int").alias("tmin_days"),
        count_if(tmin.isNotNull() & is_extreme(rules)).cast("int").alias("cold_days"),
        F.min(tmin).alias("lowest_tmin"),
        six_decimals(exact_sum(snow)).alias("snow_total"),
        F.max(depth).alias("max_depth"),
    )
    rank_window = Window.partitionBy("station_id").orderBy(desc("cold_days"))
    return winter_stats.withColumn("cold_rank", rank().over(rank_window))


def compute_anomalies(readings: DataFrame) -> DataFrame:
    """Compare each value with its ``normal``: the series mean for that calendar month across all years."""
    month_window = Window.partitionBy(*SERIES_KEY, "month")
    value = col("value")
    with_normals = readings.withColumn("month", month("date")).withColumns(
        {
            "normal": avg(value * 10).over(month_window) / 10,
            "spread": stddev_samp(value).over(month_window),
            "varies": F.min(value).over(month_window) < F.max(value).over(month_window),
        }
    )
    anomaly = value - col("normal")
    return with_normals.select(
        *READING_KEY,
        "value",
        six_decimals(col("normal")).alias("normal"),
        six_decimals(anomaly).alias("anomaly"),
        when(col("varies"), six_decimals(try_divide(anomaly, col("spread")))).alias(
            "z_score"
        ),
    )


def compute_percentile_thresholds(
    readings: DataFrame, percentile: int = 99, min_values: int = 100
) -> DataFrame:
    """Compute the nearest-rank ``percentile``, ordered by severity, of each series with at least ``min_values`` values.

    The percentile is exact. A series has only a few hundred distinct values, so it is computed from a histogram.
    """
    histogram = readings.groupBy(*SERIES_KEY, "value").count()
    severity_window = Window.partitionBy(*SERIES_KEY).orderBy(
        signed_severity(col("value"))
    )
    full_window = severity_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_counts = histogram.withColumns(
        {
            "reached": F.sum("count").over(severity_window),
            "value_count": F.sum("count").over(full_window),
        }
    )
    total = col("value_count")
    cumulative = col("reached")
    is_cutoff = (cumulative * 100 >= total * percentile) & (
        (cumulative - col("count")) * 100 < total * percentile
    )
    return with_counts.filter((total >= min_values) & is_cutoff).select(
        *SERIES_KEY,
        "value_count",
        col("value").alias("threshold"),
        when(low_is_worse(), "below").otherwise("above").alias("condition"),
        (total - cumulative).alias("breaches"),
    )
