"""Filter readings by station, datatype and date range."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    broadcast,
    col,
    date_from_unix_date,
    explode,
    greatest,
    least,
    lit,
    sequence,
    split,
    transform,
    trim,
    unix_date,
    year,
)

from skyledger import session
from skyledger.batch import Batch
from skyledger.operators.dedup import current_readings
from skyledger.schemas import READING_KEY

_STATION_YEAR_KEY = ["station_id", "year"]
# The year join key is clamped to these bounds, so that an all-time request explodes into a limited number of rows.
_YEAR_KEY_BOUNDS = (1900, 2050)


def filter_date_range(
    readings: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return the readings from ``start`` to ``end``, inclusive. Both bounds are optional."""
    if start is not None:
        readings = readings.filter(col("date") >= start)
    if end is not None:
        readings = readings.filter(col("date") <= end)
    return readings


def filter_to_load_windows(readings: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the readings within their station's single load window, ``start_date`` to ``end_date`` inclusive."""
    matched = readings.join(
        windows.select("station_id", "start_date", "end_date"), "station_id"
    )
    return matched.filter(_in_date_range()).select(*readings.columns)


def get_station_date_ranges(readings: DataFrame) -> DataFrame:
    """Return each station's ``first_date`` and ``last_date``. Duplicate deliveries do not affect the result."""
    return readings.groupBy("station_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )


def get_requested_readings(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Return one row per request and matching current reading in ``log``.

    Joining on station alone would compare every reading of a hot station with every request for it. Instead,
    requests are exploded into one row per year, and the year is added to the join key.
    """
    station_requests = requests.filter(col("start_date") <= col("end_date")).select(
        "request_id",
        explode(array_distinct("station_ids")).alias("station_id"),
        transform(split("data_types", ","), lambda datatype: trim(datatype)).alias(
            "datatypes"
        ),
        "start_date",
        "end_date",
    )
    yearly_requests = station_requests.withColumn(
        "year", explode(sequence(_year_key("start_date"), _year_key("end_date")))
    )
    readings = current_readings(_prefilter_log(log, yearly_requests)).withColumn(
        "year", _year_key("date")
    )
    matches_datatype = col("datatypes").isNull() | array_contains(
        "datatypes", col("datatype")
    )
    return (
        readings.join(yearly_requests, _STATION_YEAR_KEY)
        .filter(_in_date_range() & matches_datatype)
        .select("request_id", *READING_KEY, "value")
    )


def _prefilter_log(log: DataFrame, yearly_requests: DataFrame) -> DataFrame:
    """Filter the log before it is shuffled for deduplication.

    The overall station and date bounds are pushed down to the scan. The remaining rows are then filtered by the
    requested range of each station and year, if those ranges are small enough to broadcast.
    """
    date_bounds = F.min("start_date").alias("start_date"), F.max("end_date").alias(
        "end_date"
    )
    ranges = Batch.of(yearly_requests.groupBy(*_STATION_YEAR_KEY).agg(*date_bounds))
    min_station, max_station, *epoch_days = ranges.rows.agg(
        F.min("station_id"), F.max("station_id"), *map(unix_date, date_bounds)
    ).first()
    min_date, max_date = (date_from_unix_date(lit(day)) for day in epoch_days)
    filtered_log = log.filter(
        col("station_id").between(min_station, max_station)
        & col("date").between(min_date, max_date)
    )
    if ranges.count > session.MAX_BROADCAST_ROWS:
        return filtered_log
    return (
        filtered_log.withColumn("year", _year_key("date"))
        .join(broadcast(ranges.rows), _STATION_YEAR_KEY)
        .filter(_in_date_range())
    )


def _year_key(date_column: str) -> Column:
    return least(
        greatest(year(date_column), lit(_YEAR_KEY_BOUNDS[0])), lit(_YEAR_KEY_BOUNDS[1])
    )


def _in_date_range() -> Column:
    return col("date").between(col("start_date"), col("end_date"))
