"""Time-series features, computed per station and datatype.

Window frames and streaks count rows with non-null values rather than calendar days, so a missing day neither
shrinks a rolling window nor ends a streak.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, least, lit, row_number, when

from skyledger.functions.numbers import six_decimals
from skyledger.functions.thresholds import bound, is_extreme, severity
from skyledger.operators.dedup import (
    drop_null_dates,
    keep_last,
    keep_last_sorted,
    drop_null_values,
)
from skyledger.operators.gathering import BY_SERIES, split_skewed_groups
from skyledger.rules import DEFAULT_RULES, Rules
from skyledger.schemas import READING_KEY, SERIES_KEY

SHORT_WINDOW_ROWS = 7
LONG_WINDOW_ROWS = 30
FEATURE_COLUMNS = [
    "rolling_avg_7d",
    "rolling_avg_30d",
    "deviation",
    "is_extreme",
    "severity_score",
    "consecutive_days",
]


def series_window(*extra_keys: Column | str) -> WindowSpec:
    """Return a date-ordered window partitioned by series and ``extra_keys``, with at most one row per calendar day."""
    return Window.partitionBy(*SERIES_KEY, *extra_keys).orderBy("date")


def trailing_mean(window: WindowSpec, window_size: int) -> Column:
    """Return the rolling mean of up to ``window_size`` non-null values, ending at the current row.

    Spark re-aggregates a sliding frame for every row, so the frame size is derived from the row number, not counted.
    """
    total = F.sum("value").over(window.rowsBetween(1 - window_size, Window.currentRow))
    return total / least(row_number().over(window), lit(window_size))


def with_streak(
    df: DataFrame, streak_column: str, window: WindowSpec, flag: Column
) -> DataFrame:
    """Add ``streak_column``: the row's 1-based position in its run of flagged rows, or 0 if it is not flagged."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = df.withColumn("row_no", row_number().over(window))
    last_unflagged_row = F.max(when(flag, 0).otherwise(col("row_no"))).over(
        running_window
    )
    return numbered.withColumn(streak_column, col("row_no") - last_unflagged_row).drop(
        "row_no"
    )


def derive_signals(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add rolling means, deviation, extreme flag, severity and streak to each reading with a non-null value.

    ``readings`` must have one row per key. All features share one shuffle and one sort.
    """
    window = series_window()
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_stats = drop_null_values(readings).withColumns(
        {
            "short_mean": trailing_mean(window, SHORT_WINDOW_ROWS),
            "long_mean": trailing_mean(window, LONG_WINDOW_ROWS),
            "highest": F.max("value").over(full_window),
            "lowest": F.min("value").over(full_window),
        }
    )
    value = col("value")
    extreme_flag = is_extreme(rules)
    score = severity(
        value,
        bound(rules, "above"),
        bound(rules, "below"),
        col("highest"),
        col("lowest"),
    )
    return with_streak(with_stats, "consecutive_days", window, extreme_flag).select(
        *readings.columns,
        six_decimals(col("short_mean")).alias("rolling_avg_7d"),
        six_decimals(col("long_mean")).alias("rolling_avg_30d"),
        six_decimals(value - col("short_mean")).alias("deviation"),
        extreme_flag.alias("is_extreme"),
        score.alias("severity_score"),
        "consecutive_days",
    )


def detect_feature_drift(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the current readings whose short rolling mean or streak differs between their load and the full history.

    Per-load features are carried through deduplication, so all steps share one shuffle by series. Only skewed
    series, with too many deliveries for one task, are reshuffled at each step.
    """
    deliveries = drop_null_dates(log).select(
        *READING_KEY, "load_id", "value", "ingest_seq"
    )
    row_count = log.count()
    skewed_rows, regular_rows = split_skewed_groups(deliveries, SERIES_KEY, row_count)
    drifted = _find_drifted_rows(
        BY_SERIES.spread(regular_rows, row_count), keep_last_sorted, rules
    )
    return drifted.unionByName(_find_drifted_rows(skewed_rows, keep_last, rules))


def _find_drifted_rows(
    log: DataFrame, deduplicate: Callable[..., DataFrame], rules: Rules
) -> DataFrame:
    deliveries = deduplicate(log, [*SERIES_KEY, "load_id", "date"], "ingest_seq")
    # Keep nulls because they may supersede a value, but partition them separately from the non-null values.
    load_window = series_window("load_id", "is_missing")
    load_features = _with_features(
        deliveries.withColumn("is_missing", isnull("value")), "load", load_window, rules
    )
    current = drop_null_values(
        deduplicate(load_features, BY_SERIES.order, "ingest_seq")
    )
    all_features = _with_features(current, "history", series_window(), rules)
    has_drift = (col("load_avg_7d") != col("history_avg_7d")) | (
        col("load_streak") != col("history_streak")
    )
    return all_features.filter(has_drift).select(
        *READING_KEY,
        "load_id",
        "load_avg_7d",
        "history_avg_7d",
        "load_streak",
        "history_streak",
    )


def _with_features(
    df: DataFrame, prefix: str, window: WindowSpec, rules: Rules
) -> DataFrame:
    mean_column = f"{prefix}_avg_7d"
    with_mean = df.withColumn(mean_column, trailing_mean(window, SHORT_WINDOW_ROWS))
    features = with_streak(with_mean, f"{prefix}_streak", window, is_extreme(rules))
    return features.withColumn(mean_column, six_decimals(col(mean_column)))
