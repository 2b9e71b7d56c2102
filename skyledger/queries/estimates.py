"""Approximate aggregations and fitted models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.models import (
    breaks,
    clusters,
    forecasts,
    network_index,
    return_levels,
    trends,
)
from skyledger.operators import sketches
from skyledger.operators.climate import (
    summarise_complete_years,
    filter_plausible_temperatures,
)
from skyledger.operators.dedup import current_readings
from skyledger.plans.coverage import CoverageStore
from skyledger.queries.inputs import Inputs, read_input_table, read_non_null_readings
from skyledger.rules import DEFAULT_RULES, Rules
from skyledger.session import scratch_folder

TRAINING_CUTOFF = date(2015, 1, 1)


def approx_value_quantiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the median and tail quantiles per datatype and decade, for comparison with the thresholds."""
    return sketches.estimate_decade_quantiles(read_non_null_readings(spark, inputs))


def approx_coverage(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate distinct stations and station-days in the readings log per year and decade, from stored sketches."""
    store = CoverageStore(spark, f"{scratch_folder(spark, 'tables')}/coverage")
    store.extend(read_input_table(spark, inputs, "readings"))
    return store.estimates()


def approx_busiest_stations(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find the most frequent stations in the readings log, to identify those that are fetched repeatedly."""
    return sketches.find_frequent_stations(read_input_table(spark, inputs, "readings"))


def temperature_trends(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Fit a long-term linear trend to each station's annual mean temperatures."""
    return trends.fit_linear_trends(
        summarise_complete_years(_read_plausible_temperatures(spark, inputs))
    )


def seasonal_cycle_fit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Fit a smooth annual temperature cycle per station, as a baseline for each day of the year."""
    return trends.fit_seasonal_cycles(_read_plausible_temperatures(spark, inputs))


def network_temperature_index(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute a yearly network temperature index that controls for stations opening and closing."""
    return network_index.fit_year_effects(
        summarise_complete_years(_read_plausible_temperatures(spark, inputs))
    )


def rainfall_return_levels(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate each station's 10-year and 100-year daily rainfall return levels from its annual maxima."""
    rainfall = read_non_null_readings(spark, inputs).filter(
        (col("datatype") == "PRCP") & (col("value") >= 0)
    )
    return return_levels.fit_gumbel_return_levels(summarise_complete_years(rainfall))


def next_day_extreme_model(
    spark: SparkSession,
    inputs: Inputs,
    cutoff: date = TRAINING_CUTOFF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict the probability of a next-day extreme, training before ``cutoff`` and scoring from ``cutoff`` onward."""
    return forecasts.forecast_extremes(
        read_non_null_readings(spark, inputs), cutoff, rules
    )


def next_day_tmax_forecast(
    spark: SparkSession, inputs: Inputs, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast the next day's maximum temperature, training before ``cutoff`` and predicting from ``cutoff`` onward."""
    tmax_readings = _read_plausible_temperatures(spark, inputs).filter(
        col("datatype") == "TMAX"
    )
    return forecasts.forecast_values(tmax_readings, cutoff).drop("datatype")


def climate_clusters(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Cluster stations by temperature profile, so that each cluster can share a set of thresholds."""
    return clusters.cluster_profiles(
        clusters.build_temperature_profiles(_read_plausible_temperatures(spark, inputs))
    )


def station_break_detection(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Detect level shifts in each station's temperature relative to its neighbours, and adjust its trend."""
    return breaks.detect_breaks(
        _read_plausible_temperatures(spark, inputs),
        read_input_table(spark, inputs, "stations"),
    )


def archive_break_detection(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Detect level shifts in the archived monthly means transcribed from older stations' ledgers."""
    archive = read_input_table(spark, inputs, "monthly_archive").withColumnRenamed(
        "month_start", "date"
    )
    latest_readings = filter_plausible_temperatures(
        current_readings(archive, "archive_seq")
    )
    monthly_means = latest_readings.withColumnsRenamed(
        {"date": "month", "value": "mean"}
    )
    return breaks.detect_monthly_breaks(
        monthly_means, read_input_table(spark, inputs, "stations")
    )


def _read_plausible_temperatures(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return filter_plausible_temperatures(read_non_null_readings(spark, inputs))
