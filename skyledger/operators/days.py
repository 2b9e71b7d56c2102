"""Daily window features that combine several of a station's datatypes.

The input comes from ``dedup.pivot_latest_readings``, so each window partition has at most one row per calendar day.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    inline_outer,
    lit,
    struct,
    unix_date,
    when,
)

from skyledger.functions.numbers import six_decimals
from skyledger.functions.thresholds import breaches
from skyledger.rules import DEFAULT_RULES, Rule, Rules
from skyledger.schemas import DOCUMENTED_DATATYPES, READING_KEY

WEEK_DAYS = 7
CONTEXT_DATATYPES = ("TMAX", "TMIN", "PRCP")


def build_weekly_features(station_days: DataFrame) -> DataFrame:
    """Return one column per documented datatype, plus the trailing 7-day mean TMAX and total PRCP."""
    measurements = [_get_measurement(datatype) for datatype in DOCUMENTED_DATATYPES]
    week_window = _station_day_window().rangeBetween(1 - WEEK_DAYS, Window.currentRow)
    features = {
        "tmax_7d_avg": avg(_get_measurement("TMAX")).over(week_window),
        "prcp_7d_total": F.sum(_get_measurement("PRCP")).over(week_window),
    }
    observed_days = _with_day_number(station_days).filter(
        coalesce(*measurements).isNotNull()
    )
    return observed_days.withColumns(features).select(
        "station_id",
        "date",
        *[
            column.alias(datatype.lower())
            for column, datatype in zip(measurements, DOCUMENTED_DATATYPES)
        ],
        *[six_decimals(col(name)).alias(name) for name in features],
    )


def get_context_datatypes(rules: Rules = DEFAULT_RULES) -> list[str]:
    """Return the datatypes that ``build_event_context`` requires in its input."""
    return list(dict.fromkeys([*CONTEXT_DATATYPES, *rules]))


def build_event_context(
    station_days: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each event with the prior seven days' weather and the days since the last event in its series."""
    station_window = _station_day_window()
    prior_week_window = station_window.rangeBetween(-WEEK_DAYS, -1)
    history_window = station_window.rowsBetween(Window.unboundedPreceding, -1)
    context = {
        "prior_tmax_avg": avg(_get_measurement("TMAX")).over(prior_week_window),
        "prior_tmin_avg": avg(_get_measurement("TMIN")).over(prior_week_window),
        "prior_prcp_total": F.sum(_get_measurement("PRCP")).over(prior_week_window),
    }

    def build_candidate(datatype: str, rule: Rule) -> Column:
        is_breach = breaches(
            _get_measurement(datatype), lit(rule.above), lit(rule.below)
        )
        previous_event_day = F.max(when(is_breach, col("day_no"))).over(history_window)
        return struct(
            lit(datatype).alias("datatype"),
            _get_measurement(datatype).alias("value"),
            is_breach.alias("is_extreme"),
            (col("day_no") - previous_event_day).alias("days_since_previous"),
        )

    candidates = array(
        *[build_candidate(datatype, rule) for datatype, rule in rules.items()]
    )
    with_context = _with_day_number(station_days).withColumns(
        {**context, "candidates": candidates}
    )
    events = with_context.select(
        "station_id", "date", *context, inline_outer("candidates")
    ).filter("is_extreme")
    return events.select(
        *READING_KEY,
        "value",
        *[six_decimals(col(name)).alias(name) for name in context],
        "days_since_previous",
    )


def _get_measurement(datatype: str) -> Column:
    return col("measured")[datatype]


def _with_day_number(station_days: DataFrame) -> DataFrame:
    return station_days.withColumn("day_no", unix_date("date"))


def _station_day_window() -> WindowSpec:
    return Window.partitionBy("station_id").orderBy("day_no")
