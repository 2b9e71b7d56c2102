"""Group extreme weather into episodes: station-level spells, state-level outbreaks and compound event days."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    isnull,
    lead,
    max_by,
    row_number,
    sort_array,
    struct,
    unix_date,
    when,
)

from skyledger.functions.thresholds import signed_severity, has_rule, is_extreme
from skyledger.operators.groups import with_group_aggregates
from skyledger.operators.signals import series_window
from skyledger.operators.star import StationNetwork
from skyledger.rules import DEFAULT_RULES, Rules
from skyledger.schemas import SERIES_KEY


def find_spells(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per run of extreme values in a series. A normal value ends a run; a missing day does not."""
    window = series_window()
    is_breach = is_extreme(rules)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    annotated = readings.filter(has_rule(rules)).withColumns(
        {
            "last_normal_date": F.max(when(~is_breach, col("date"))).over(
                running_window
            ),
            "is_latest": lead("date").over(window).isNull(),
        }
    )
    peak = F.min(
        struct((-signed_severity(col("value"))).alias("mildness"), "date", "value")
    )
    spells = annotated.filter(is_breach).groupBy(*SERIES_KEY, "last_normal_date")
    return spells.agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        count("*").cast("int").alias("extreme_days"),
        peak["value"].alias("peak_value"),
        peak["date"].alias("peak_date"),
        bool_or("is_latest").alias("is_open"),
    ).drop("last_normal_date")


def open_streaks(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """For each series with a rule, return its latest value and the streak of extremes since its last normal value.

    Each series is pre-aggregated map-side, so only extreme readings are shuffled as individual rows.
    """
    monitored = readings.filter(has_rule(rules))
    is_breach = is_extreme(rules)
    latest = monitored.groupBy(*SERIES_KEY).agg(
        F.max("date").alias("latest_date"),
        max_by("value", "date").alias("latest_value"),
        F.max(when(~is_breach, col("date"))).alias("last_normal_date"),
    )
    extreme_days = monitored.filter(is_breach).select(*SERIES_KEY, "date")
    streak_day = when(
        isnull("last_normal_date") | (col("date") > col("last_normal_date")),
        col("date"),
    )
    return (
        latest.join(extreme_days, SERIES_KEY, "left")
        .groupBy(*SERIES_KEY, "latest_date", "latest_value")
        .agg(
            count(streak_day).cast("int").alias("consecutive_days"),
            F.min(streak_day).alias("streak_start"),
        )
    )


def find_outbreaks(events: DataFrame, network: StationNetwork) -> DataFrame:
    """Return one row per state, datatype and run of consecutive days on which at least one station has an event.

    Runs are computed from daily aggregates, so a window partition has one row per day regardless of state size.
    Stations with an unknown state are excluded.
    """
    group_keys = ["state_name", "datatype"]
    state_events = events.join(network.places(), "station_id").select(
        *group_keys, "date", "station_id"
    )
    # Gaps and islands: date minus row number is constant across consecutive days, so it identifies the run.
    run_id = unix_date("date") - row_number().over(
        Window.partitionBy(*group_keys).orderBy("date")
    )
    station_count = count("station_id").alias("stations")
    with_runs = with_group_aggregates(
        state_events,
        [*group_keys, "date"],
        station_count,
        refine=lambda df: df.withColumn("run", run_id),
    )
    outbreaks = with_runs.groupBy(*group_keys, "run")
    return outbreaks.agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        count("*").alias("event_count"),
        count_distinct("station_id").alias("station_count"),
        F.max("stations").alias("peak_stations"),
    ).drop("run")


def find_compound_event_days(events: DataFrame) -> DataFrame:
    """Return station-days with events in two or more datatypes. A station-day has at most one event per rule."""
    station_days = events.groupBy("station_id", "date").agg(
        count("*").cast("int").alias("extreme_count"),
        array_join(sort_array(collect_list("datatype")), ",").alias("datatypes"),
    )
    return station_days.filter(col("extreme_count") >= 2)
