"""Detect level shifts in a station's series relative to its neighbours, e.g. after a relocation or instrument change.

Year-over-year differencing removes each station's baseline and seasonality, so neighbours can be added or removed
without introducing a step. Subtracting the site's median change then removes the shared weather signal. A persistent
shift appears in the residuals as twelve consecutive months with the same offset. Using the median attributes the
shift to the affected station without pairwise comparisons. If only two stations report, the shift appears in both
with opposite signs and cannot be attributed to either.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    greatest,
    inline_outer,
    isnotnull,
    lag,
    lit,
    median,
    month,
    percentile,
    regr_slope,
    rint,
    signum,
    sqrt,
    struct,
    trunc,
    try_divide,
    when,
    year,
)

from skyledger.functions.numbers import exact_mean, six_decimals
from skyledger.operators.groups import with_group_aggregates
from skyledger.schemas import SERIES_KEY
from skyledger.session import durable

_MIN_NOISE = 0.1
# Median absolute difference between two normally distributed values, in standard deviations.
_MEDIAN_STEP = 0.6745 * math.sqrt(2)


@dataclass(frozen=True)
class BreakThresholds:
    """Thresholds for monthly completeness and break detection.

    A month needs at least ``days_per_month`` values. A break needs data for ``months`` of its twelve months, and a
    magnitude of at least ``shift`` degrees and ``score`` standard errors.
    """

    days_per_month: int = 20
    months: int = 9
    shift: float = 0.5
    score: float = 5.0


def detect_breaks(
    temperatures: DataFrame,
    stations: DataFrame,
    thresholds: BreakThresholds = BreakThresholds(),
) -> DataFrame:
    """Aggregate daily values by month and run ``detect_monthly_breaks``. Months with too few values get a null mean."""
    mean = when(count("*") >= thresholds.days_per_month, exact_mean(col("value")))
    monthly_means = temperatures.groupBy(
        *SERIES_KEY, trunc("date", "month").alias("month")
    ).agg(mean.alias("mean"))
    return detect_monthly_breaks(monthly_means, stations, thresholds)


def detect_monthly_breaks(
    monthly_means: DataFrame,
    stations: DataFrame,
    thresholds: BreakThresholds = BreakThresholds(),
) -> DataFrame:
    """Return one row per break in each ``month``/``mean`` series, or one row with a null ``break_date`` if it has none.

    A break's ``status`` is ``break``, or ``either_of_two`` if the series had only one neighbour at the time. A series
    without breaks is ``steady``, or ``too_short`` or ``no_neighbours`` if detection was not possible.
    ``break_date`` is the first day of the first shifted month, and ``shift`` is the step size.
    ``compared_months`` counts the months that could be compared with neighbours. The adjusted trend is fitted after
    aligning earlier segments to the level of the latest one, using only the breaks attributed to this series.
    """
    flagged = _flag_breaks(
        _compare_to_site(durable(_year_over_year_changes(monthly_means, stations))),
        thresholds,
    )
    attributed_shift = when(col("break.status") == "break", col("break.shift"))
    later_shifts = F.sum(attributed_shift).over(
        _month_window(descending=True).rowsBetween(Window.unboundedPreceding, -1)
    )
    # Centre time within each calendar month so that seasonality does not bias the trend.
    calendar_month_window = Window.partitionBy(*SERIES_KEY, col("month_no") % 12)
    mean_month_no = avg(when(isnotnull("mean"), col("month_no"))).over(
        calendar_month_window
    )
    adjusted = flagged.withColumns(
        {
            "adjusted": col("mean") + coalesce(later_shifts, lit(0)),
            "decades": (col("month_no") - mean_month_no) / 120,
        }
    )
    series_status = when(count("change") < thresholds.months, "too_short").when(
        count("relative") < thresholds.months, "no_neighbours"
    )
    series_summary = adjusted.groupBy(*SERIES_KEY).agg(
        series_status.otherwise("steady").alias("verdict"),
        count("relative").cast("int").alias("compared_months"),
        collect_list("break").alias("breaks"),
        six_decimals(regr_slope("mean", "decades")).alias("raw_trend_per_decade"),
        six_decimals(regr_slope("adjusted", "decades")).alias(
            "adjusted_trend_per_decade"
        ),
    )
    exploded = series_summary.select("*", inline_outer("breaks")).withColumn(
        "status", coalesce("status", "verdict")
    )
    break_columns = "status", "compared_months", "break_date", "shift", "score"
    return exploded.select(
        *SERIES_KEY, *break_columns, "raw_trend_per_decade", "adjusted_trend_per_decade"
    )


def _year_over_year_changes(monthly_means: DataFrame, stations: DataFrame) -> DataFrame:
    indexed = monthly_means.withColumn("month_no", year("month") * 12 + month("month"))
    change = col("mean") - F.max("mean").over(_month_window().rangeBetween(-12, -12))
    # Round to hundredths of a degree to limit cardinality, which bounds the memory needed for a site's median.
    changes = indexed.withColumn("change", rint(change * 100) / 100)
    return changes.join(
        stations.select("station_id", "location_id"), "station_id", "left"
    )


def _compare_to_site(changes: DataFrame) -> DataFrame:
    aggregates = median("change").alias("usual"), count("change").alias("reporting")
    with_site_stats = with_group_aggregates(
        changes, ["location_id", "datatype", "month_no"], *aggregates, how="left"
    )
    # With two stations the median is their midpoint, so double the deviation to get the difference between them.
    scale = when(col("reporting") == 2, 2).when(col("reporting") > 2, 1)
    return with_site_stats.withColumn(
        "relative", scale * (col("change") - col("usual"))
    )


def _flag_breaks(residuals: DataFrame, thresholds: BreakThresholds) -> DataFrame:
    forward_window = _month_window().rangeBetween(Window.currentRow, 11)
    series_window = _month_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rolling_stats = residuals.withColumns(
        {
            "total": F.sum("relative").over(forward_window),
            "seen": count("relative").over(forward_window),
            "outvoted": count(when(col("reporting") > 2, col("relative"))).over(
                forward_window
            ),
            "leaning": F.sum(signum("relative")).over(forward_window),
            "step": F.abs(col("relative") - lag("relative").over(_month_window())),
        }
    )
    noise = greatest(
        percentile("step", 0.5).over(series_window) / _MEDIAN_STEP, lit(_MIN_NOISE)
    )
    num_months = col("seen")
    shift = try_divide("total", "seen")
    score = F.abs(shift) * sqrt(num_months) / noise
    # A single outlier month also moves the 12-month mean, so require nearly all residuals to have the same sign.
    is_persistent = (num_months >= thresholds.months) & (
        col("leaning") * signum(shift) >= num_months - 2
    )
    is_break = (
        _is_peak()
        & is_persistent
        & (F.abs(shift) >= thresholds.shift)
        & (score >= thresholds.score)
    )
    scored = rolling_stats.withColumns(
        {"is_break": is_break, "shift": shift, "score": score}
    )
    break_struct = struct(
        when(2 * col("outvoted") > num_months, "break")
        .otherwise("either_of_two")
        .alias("status"),
        col("month").alias("break_date"),
        *[six_decimals(col(name)).alias(name) for name in ("shift", "score")],
    )
    return scored.withColumn("break", when(col("is_break"), break_struct))


def _is_peak() -> Column:
    """Return whether the 12-month window starting at this month deviates more than any overlapping window."""
    magnitude = struct(F.abs("total").alias("size"), "month_no")
    return magnitude == F.max(magnitude).over(_month_window().rangeBetween(-11, 11))


def _month_window(descending: bool = False) -> WindowSpec:
    return Window.partitionBy(*SERIES_KEY).orderBy(
        desc("month_no") if descending else "month_no"
    )
