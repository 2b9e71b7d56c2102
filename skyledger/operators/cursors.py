"""Track each station's high-water mark and plan its next load window."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    col,
    date_sub,
    datediff,
    least,
    lit,
    struct,
    to_json,
    when,
)

from skyledger.functions.parsing import parse_iso_date, json_object

# A station without a cursor starts on the first day on record, and one run loads at most ten years.
FIRST_DAY = date(1938, 1, 1)
WINDOW_YEARS = 10
CURSOR_FIELD = "last_run_date"


def resolve_cursors(
    stations: DataFrame, cursor_files: DataFrame, today: date
) -> DataFrame:
    """Return one row per station with its ``status`` and ``cursor_date``.

    The status is ``new`` if there is no saved cursor, ``corrupt`` (with a null date) if the cursor cannot be
    parsed, ``ahead`` if it is later than yesterday, ``backfill`` if catching up to yesterday takes more than
    one window, and ``incremental`` otherwise.
    """
    document = json_object(col("body"))
    saved = cursor_files.select(
        "station_id",
        struct(parse_iso_date(document[CURSOR_FIELD]).alias("day")).alias("saved"),
    )
    is_new = col("saved").isNull()
    cursor = col("saved.day")
    yesterday = _yesterday(today)
    status = (
        when(is_new, "new")
        .when(cursor.isNull(), "corrupt")
        .when(cursor > yesterday, "ahead")
        .when(_max_window_end(cursor) < yesterday, "backfill")
        .otherwise("incremental")
    )
    return stations.join(saved, "station_id", "left").select(
        "station_id",
        status.alias("status"),
        when(is_new, FIRST_DAY).otherwise(cursor).alias("cursor_date"),
    )


def plan_next_windows(cursors: DataFrame, today: date) -> DataFrame:
    """Return the next inclusive load window for each station with a valid cursor no later than yesterday.

    A window starts on the cursor date, so the last loaded day is fetched again in case it was incomplete.
    """
    cursor = col("cursor_date")
    yesterday = _yesterday(today)
    return cursors.filter(cursor <= yesterday).select(
        "station_id",
        cursor.alias("start_date"),
        least(_max_window_end(cursor), yesterday).alias("end_date"),
    )


def days_behind(today: date) -> Column:
    """Return the number of days from ``cursor_date`` to yesterday, negative if the cursor is ahead."""
    return datediff(_yesterday(today), col("cursor_date"))


def build_advanced_cursors(windows: DataFrame) -> DataFrame:
    """Build the JSON cursor documents that mark ``windows`` as loaded."""
    document = struct(col("end_date").cast("string").alias(CURSOR_FIELD))
    return windows.select("station_id", to_json(document).alias("body"))


def _max_window_end(start: Column) -> Column:
    return date_sub(add_months(start, 12 * WINDOW_YEARS), 1)


def _yesterday(today: date) -> Column:
    return lit(today - timedelta(days=1))
