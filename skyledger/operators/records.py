"""Parse the feed's wide station-day records, whose values are strings in tenths of a unit, into typed readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    inline_outer,
    lit,
    max_by,
    struct,
    when,
)

from skyledger import session
from skyledger.batch import Batch
from skyledger.functions.parsing import leading_date, tenths_to_units
from skyledger.operators.pages import record_reject_reason
from skyledger.operators.selection import filter_to_load_windows
from skyledger.schemas import DOCUMENTED_DATATYPES, READING_KEY


def unpivot(
    records: DataFrame, datatypes: Sequence[str] = DOCUMENTED_DATATYPES
) -> DataFrame:
    """Unpivot records into one reading per non-null cell. An unparseable cell yields a null value."""
    value_columns = [col(datatype.lower()).alias(datatype) for datatype in datatypes]
    unpivoted = _with_parsed_date(records).unpivot(
        ["record_seq", "station_id", "date"], value_columns, "datatype", "text"
    )
    value = tenths_to_units(col("text")).alias("value")
    return unpivoted.filter(col("text").isNotNull()).select(
        "record_seq", *READING_KEY, value
    )


def get_latest_record_readings(
    records: DataFrame, datatypes: Sequence[str] = DOCUMENTED_DATATYPES
) -> DataFrame:
    """Return one reading per key, taken from the latest record of that station-day in which the cell is non-null.

    Records are deduplicated before unpivoting, so the shuffle has one row per station-day rather than per reading.
    """
    latest_cells = []
    for datatype in datatypes:
        cell = col(datatype.lower())
        value = max_by(tenths_to_units(cell), when(cell.isNotNull(), col("record_seq")))
        is_populated = bool_or(cell.isNotNull())
        latest_cells.append(
            struct(
                lit(datatype).alias("datatype"),
                value.alias("value"),
                is_populated.alias("filled"),
            )
        )
    valid_records = _with_parsed_date(records).dropna(subset=["station_id", "date"])
    station_days = valid_records.groupBy("station_id", "date").agg(
        array(*latest_cells).alias("cells")
    )
    return (
        station_days.select("station_id", "date", inline_outer("cells"))
        .filter("filled")
        .drop("filled")
    )


def get_record_readings_in_windows(records: DataFrame, windows: Batch) -> DataFrame:
    """Return the latest readings within each station's load window.

    If the windows are small enough to broadcast, records are filtered before the shuffle. Otherwise they are
    deduplicated first, so that a station-day with many duplicates does not skew the join.
    """
    if windows.count <= session.MAX_BROADCAST_ROWS:
        return get_latest_record_readings(
            filter_to_load_windows(_with_parsed_date(records), broadcast(windows.rows))
        )
    return filter_to_load_windows(get_latest_record_readings(records), windows.rows)


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the distinct records that lack a station ID or a valid date, with their rejection ``reason``."""
    reason = record_reject_reason(col("station_id"), leading_date(col("date_text")))
    return (
        records.withColumn("reason", reason)
        .filter(col("reason").isNotNull())
        .distinct()
    )


def _with_parsed_date(records: DataFrame) -> DataFrame:
    return records.withColumn("date", leading_date(col("date_text")))
