"""Time series, extreme weather episode and climate summary queries over the current readings."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import climate, days, episodes, neighbours, series
from skyledger.operators.dedup import pivot_latest_readings
from skyledger.queries.inputs import (
    Inputs,
    read_input_table,
    read_network,
    read_events,
    read_current_readings,
    read_non_null_readings,
)
from skyledger.rules import DEFAULT_RULES, Rules
from skyledger.schemas import DOCUMENTED_DATATYPES


def series_range(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the date range, reading count and value range of each series."""
    return series.summarize_series(read_current_readings(spark, inputs))


def group_series(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Collect each series into one row of date and value arrays, for tools that process whole series."""
    return series.pack_series(read_current_readings(spark, inputs))


def series_gaps(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the gaps in each series as date ranges to refetch."""
    return series.find_gaps(read_non_null_readings(spark, inputs))


def fill_short_gaps(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Fill gaps of up to three days in the temperature series by linear interpolation."""
    return series.interpolate_gaps(_read_temperatures(spark, inputs))


def record_breaking_days(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the days on which a series broke its previous all-time record."""
    return series.find_record_breaking_values(read_non_null_readings(spark, inputs))


def extreme_spells(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return heat waves, cold snaps and snow spells with their length and peak value."""
    return episodes.find_spells(read_non_null_readings(spark, inputs), rules)


def state_outbreaks(
    spark: SparkSession, inputs: Inputs, rules: Rules | None = None
) -> DataFrame:
    """Group consecutive extreme days across each state's stations into outbreaks, with dates and station counts."""
    return episodes.find_outbreaks(
        read_events(spark, inputs, rules), read_network(spark, inputs)
    )


def compound_extreme_days(
    spark: SparkSession, inputs: Inputs, rules: Rules | None = None
) -> DataFrame:
    """Return station-days that are extreme in multiple datatypes, such as extreme cold with heavy snow."""
    return episodes.find_compound_event_days(read_events(spark, inputs, rules))


def weather_before_extremes(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each extreme event with prior-week aggregates and the days since the station's last event of that type."""
    readings_log = read_input_table(spark, inputs, "readings")
    return days.build_event_context(
        pivot_latest_readings(readings_log, days.get_context_datatypes(rules)), rules
    )


def daily_feature_table(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return one row per station-day, with rolling features over seven calendar days so gaps don't widen the window."""
    return days.build_weekly_features(
        pivot_latest_readings(
            read_input_table(spark, inputs, "readings"), DOCUMENTED_DATATYPES
        )
    )


def monthly_summaries(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate readings by station, datatype and month."""
    return climate.summarise_months(read_non_null_readings(spark, inputs), rules)


def winter_summaries(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate each station's winters (December to February) and rank them by number of extreme cold days."""
    return climate.summarise_winters(read_non_null_readings(spark, inputs), rules)


def daily_anomalies(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each temperature's anomaly relative to its station's mean for that calendar month."""
    return climate.compute_anomalies(_read_temperatures(spark, inputs))


def percentile_thresholds(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute a 99th-percentile threshold per series, since fixed thresholds do not suit every climate."""
    return climate.compute_percentile_thresholds(read_non_null_readings(spark, inputs))


def neighbour_agreement(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare temperatures between each pair of stations at the same site."""
    return neighbours.compare_station_pairs(
        _read_temperatures(spark, inputs), read_input_table(spark, inputs, "stations")
    )


def site_agreement(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare each station's temperatures with the mean of the other stations at its site. Scales to any site size."""
    return neighbours.compare_with_site(
        _read_temperatures(spark, inputs), read_input_table(spark, inputs, "stations")
    )


def _read_temperatures(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return climate.filter_temperatures(read_non_null_readings(spark, inputs))
