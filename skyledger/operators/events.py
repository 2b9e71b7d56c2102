"""Detect readings that breach a threshold."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from skyledger.functions.thresholds import bound, has_rule, is_extreme, severity
from skyledger.rules import DEFAULT_RULES, Rules
from skyledger.schemas import READING_KEY, SERIES_KEY
from skyledger.session import broadcast_if_small


def flag_extremes(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``is_extreme``, which is false for null values and for datatypes without a rule."""
    return readings.withColumn("is_extreme", is_extreme(rules))


def detect_events(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Filter to extreme readings, adding the breached ``threshold`` and the ``condition`` (above or below)."""
    monitored = readings.filter(has_rule(rules))
    return _filter_threshold_breaches(
        monitored.withColumns({side: bound(rules, side) for side in ("above", "below")})
    )


def detect_events_from_rule_table(
    readings: DataFrame, rule_table: DataFrame
) -> DataFrame:
    """Detect events using a rule table with the columns ``datatype, above, below``."""
    events = _filter_threshold_breaches(
        readings.join(broadcast_if_small(rule_table), "datatype")
    )
    return events.select(*readings.columns, "threshold", "condition")


def detect_events_by_station_rules(
    readings: DataFrame, stations: DataFrame, rule_sets: DataFrame
) -> DataFrame:
    """Detect and score events using the rule set assigned to each station.

    A rule may set both an upper and a lower threshold. Severity is scored relative to the series' most extreme
    value on the breached side. That value is itself an event, so the window only needs to process events.
    """
    with_rule_set = readings.join(
        stations.select("station_id", "rule_set"), "station_id"
    )
    events = _filter_threshold_breaches(
        with_rule_set.join(broadcast_if_small(rule_sets), ["rule_set", "datatype"])
    )
    window = Window.partitionBy(*SERIES_KEY)
    above, below = (
        when(col("condition") == side, col("threshold")) for side in ("above", "below")
    )
    score = severity(
        col("value"),
        above,
        below,
        F.max("value").over(window),
        F.min("value").over(window),
    )
    return events.select(
        *READING_KEY,
        "value",
        "rule_set",
        "threshold",
        "condition",
        score.alias("severity_score")
    )


def compute_event_changes(
    existing: DataFrame, batch: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the events added, revised or removed by upserting ``batch`` into the ``existing`` readings."""
    old_values = existing.filter(has_rule(rules)).select(
        *READING_KEY, col("value").alias("old_value")
    )
    new_values = batch.filter(has_rule(rules)).select(
        *READING_KEY, col("value").alias("new_value")
    )
    old_is_extreme = is_extreme(rules, "old_value")
    new_is_extreme = is_extreme(rules, "new_value")
    change_type = (
        when(new_is_extreme & ~old_is_extreme, "added")
        .when(old_is_extreme & ~new_is_extreme, "removed")
        .when(old_is_extreme & (col("old_value") != col("new_value")), "revised")
    )
    joined = new_values.join(old_values, READING_KEY, "left")
    return joined.select(
        *READING_KEY, change_type.alias("change"), "old_value", "new_value"
    ).dropna(subset="change")


def _filter_threshold_breaches(df: DataFrame) -> DataFrame:
    """Keep rows that breach their ``above`` or ``below`` threshold. If both are breached, ``above`` takes precedence."""
    is_above = col("value") > col("above")
    is_below = col("value") < col("below")
    breach_columns = {
        "threshold": when(is_above, col("above")).otherwise(col("below")),
        "condition": when(is_above, "above").otherwise("below"),
    }
    return (
        df.filter(is_above | is_below)
        .withColumns(breach_columns)
        .drop("above", "below")
    )
