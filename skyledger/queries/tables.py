"""Dimension, fact, event and signal tables, rebuilt from the full history."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import events, signals, star
from skyledger.queries.inputs import (
    Inputs,
    read_input_table,
    read_network,
    read_events,
    read_current_readings,
)
from skyledger.rules import DEFAULT_RULES, Rules


def dim_date(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build the date dimension, sorted by date, with keys that are stable across loads."""
    return star.build_dim_date(read_input_table(spark, inputs, "readings")).orderBy(
        "date"
    )


def dim_location(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build the location dimension, with the state and region of each location."""
    return star.build_dim_location(read_network(spark, inputs))


def fact_weather_observations(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the fact table: one row per current reading, with stable keys and an ``is_extreme`` flag."""
    return star.build_facts(
        read_current_readings(spark, inputs),
        read_input_table(spark, inputs, "stations"),
        rules,
    )


def extreme_events(
    spark: SparkSession, inputs: Inputs, rules: Rules | None = None
) -> DataFrame:
    """Return the current readings that breach a threshold, with the threshold and the breach direction."""
    return read_events(spark, inputs, rules)


def station_rule_events(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Detect extreme events and score their severity using each station's own rule set."""
    stations = read_input_table(spark, inputs, "stations")
    rule_sets = read_input_table(spark, inputs, "threshold_rules")
    return events.detect_events_by_station_rules(
        read_current_readings(spark, inputs), stations, rule_sets
    )


def weather_signals(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute per-series features: rolling averages, deviation, extreme flag, severity and streak length."""
    return signals.derive_signals(read_current_readings(spark, inputs), rules)
