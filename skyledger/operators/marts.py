"""Staging models over the stored tables, and the two marts that join them to the date dimension."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from skyledger.operators.dedup import drop_null_dates
from skyledger.operators.signals import FEATURE_COLUMNS
from skyledger.schemas import READING_KEY

CALENDAR_COLUMNS = ["year", "month", "day", "season", "is_weekend"]
STG_OBSERVATION_COLUMNS = (
    "station_id",
    "observation_id",
    "date_id",
    "location_id",
    "datatype",
    "value",
    "is_extreme",
)
STG_DATE_COLUMNS = ("date_id", "date", *CALENDAR_COLUMNS)
STG_SIGNAL_COLUMNS = (*READING_KEY, "value", *FEATURE_COLUMNS)


def stage_observations(facts: DataFrame) -> DataFrame:
    """Stage the fact table without ``date``, which downstream models get from the date dimension."""
    return facts.select(*STG_OBSERVATION_COLUMNS)


def stage_dates(dim_date: DataFrame) -> DataFrame:
    """Stage the date dimension, dropping rows with a null date."""
    return drop_null_dates(dim_date).select(*STG_DATE_COLUMNS)


def stage_signals(signals: DataFrame) -> DataFrame:
    """Stage the signal columns unchanged."""
    return signals.select(*STG_SIGNAL_COLUMNS)


def join_calendar(
    df: DataFrame, dates: DataFrame, join_key: str, how: str
) -> DataFrame:
    """Broadcast-join the date dimension, which has one narrow row per day regardless of the number of stations."""
    return df.join(broadcast(dates), join_key, how)


def select_extremes_mart(observations: DataFrame, dates: DataFrame) -> DataFrame:
    """Return extreme observations with calendar attributes, which are null for days missing from the dimension."""
    joined = join_calendar(observations.filter("is_extreme"), dates, "date_id", "left")
    return joined.select(
        "station_id", "observation_id", "datatype", "value", "date", *CALENDAR_COLUMNS
    )


def select_signals_mart(signals: DataFrame, dates: DataFrame) -> DataFrame:
    """Return all signals with calendar attributes. As in the extremes mart, ``date`` comes from the dimension."""
    joined = join_calendar(
        signals, dates.withColumn("calendar_date", col("date")), "date", "left"
    )
    return joined.withColumn("date", col("calendar_date")).select(
        *STG_SIGNAL_COLUMNS, *CALENDAR_COLUMNS
    )
