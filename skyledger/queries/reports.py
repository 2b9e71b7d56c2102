"""Dashboard metrics and rankings."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.dates import decade, season
from skyledger.operators import reports
from skyledger.queries.inputs import (
    Inputs,
    read_network,
    read_events,
    read_star_schema,
    read_non_null_readings,
)
from skyledger.rules import Rules


def hottest_days(
    spark: SparkSession, inputs: Inputs, rules: Rules | None = None
) -> DataFrame:
    """Return the 20 hottest extreme days on record across all stations."""
    return reports.hottest(read_events(spark, inputs, rules))


def extreme_cold_days_by_decade(
    spark: SparkSession, inputs: Inputs, rules: Rules | None = None
) -> DataFrame:
    """Count extreme cold days per decade from the fact table and date dimension."""
    return reports.cold_days_by_decade(*read_star_schema(spark, inputs, rules))


def extremes_by_decade(
    spark: SparkSession, inputs: Inputs, rules: Rules | None = None
) -> DataFrame:
    """Count extreme events per decade across all datatypes."""
    return reports.count_events(
        read_events(spark, inputs, rules), decade("date").alias("decade")
    )


def extremes_by_season(
    spark: SparkSession, inputs: Inputs, rules: Rules | None = None
) -> DataFrame:
    """Return the count and share of extreme events per season."""
    return reports.event_shares(
        read_events(spark, inputs, rules), season("date").alias("season")
    )


def extremes_by_datatype(
    spark: SparkSession, inputs: Inputs, rules: Rules | None = None
) -> DataFrame:
    """Return the count and share of extreme events per datatype."""
    return reports.event_shares(read_events(spark, inputs, rules), "datatype")


def annual_mean_temperatures(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the mean daily maximum and minimum temperature per year."""
    return reports.annual_temperatures(read_non_null_readings(spark, inputs))


def extremes_cube(
    spark: SparkSession, inputs: Inputs, rules: Rules | None = None
) -> DataFrame:
    """Count extreme events by region, decade and datatype, including all subtotals."""
    return reports.event_cube(
        read_events(spark, inputs, rules), read_network(spark, inputs)
    )


def state_worst_days(
    spark: SparkSession, inputs: Inputs, rules: Rules | None = None
) -> DataFrame:
    """Return the 20 most severe extreme readings per state and datatype."""
    return reports.worst_by_state(
        read_events(spark, inputs, rules), read_network(spark, inputs)
    )
