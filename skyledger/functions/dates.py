"""Calendar attributes and date-derived keys, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    dayofmonth,
    floor,
    get,
    lit,
    month,
    pmod,
    unix_seconds,
    weekday,
)

# Meteorological seasons of three months each; the first runs from December through February.
SEASONS = ("Winter", "Spring", "Summer", "Fall")

_SATURDAY = 5
_SECONDS_PER_DAY = 86_400


def date_id(date: Column | str) -> Column:
    """Return the date as a yyyyMMdd integer key, which is stable across loads."""
    return F.year(date) * 10_000 + month(date) * 100 + dayofmonth(date)


def observation_id(date: Column, datatype: Column) -> Column:
    """A key like ``2024-01-15_TMAX``, unique within a station and null without a date."""
    return concat(date.cast("string"), lit("_"), datatype)


def season(date: Column | str) -> Column:
    """Return the name of the date's meteorological season."""
    return get(lit(list(SEASONS)), (month(date) % 12 / 3).cast("int"))


def is_weekend(date: Column | str) -> Column:
    """Return true for Saturday and Sunday."""
    return weekday(date) >= _SATURDAY


def decade_of_year(year: Column) -> Column:
    """Round the year down to a multiple of ten."""
    return year - pmod(year, lit(10))


def decade(date: Column | str) -> Column:
    """Return the first year of the date's decade."""
    return decade_of_year(F.year(date))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def calendar_columns(date: Column | str) -> list[Column]:
    """Return the date dimension attributes used in reports: year, month, day, season and is_weekend."""
    return [
        F.year(date).alias("year"),
        month(date).alias("month"),
        dayofmonth(date).alias("day"),
        season(date).alias("season"),
        is_weekend(date).alias("is_weekend"),
    ]
