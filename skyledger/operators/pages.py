"""Parse the API's JSON pages into records, readings and rejects.

A page is valid if its status is 200 and its body is a JSON array of objects. Each object is one station-day:
``DATE``, ``STATION``, and any number of measurements in tenths.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    forall,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    to_json,
    when,
)

from skyledger.batch import Batch
from skyledger.functions.parsing import (
    parse_json_objects,
    leading_date,
    tenths_to_units,
)
from skyledger.operators.dedup import keep_last
from skyledger.schemas import DOCUMENTED_DATATYPES, READING_KEY
from skyledger.session import durable

# These keys identify a record; all other keys are measurements.
DATE_KEY = "DATE"
STATION_KEY = "STATION"

HTTP_OK = 200
PAGE_LEVEL_POSITION = -1


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate pages by ``page_id``. Only the bodies of duplicated pages are shuffled."""
    duplicate_ids = Batch.of(pages.groupBy("page_id").count().filter("count > 1"))
    if not duplicate_ids.count:
        return pages
    unique, duplicated = (
        pages.join(duplicate_ids.lookup("page_id"), "page_id", how)
        for how in ("left_anti", "left_semi")
    )
    return unique.unionByName(duplicated.dropDuplicates(["page_id"]))


def with_parsed_records(pages: DataFrame) -> DataFrame:
    """Add ``records`` if absent: the page's JSON objects as string maps, or null if the page is invalid."""
    if "records" in pages.columns:
        return pages
    parsed = pages.withColumn(
        "records", when(col("http_status") == HTTP_OK, parse_json_objects(col("body")))
    )
    return parsed.withColumn(
        "records", when(forall("records", isnotnull), col("records"))
    )


def parse_and_checkpoint_pages(pages: DataFrame) -> DataFrame:
    """Parse ``records`` and checkpoint the pages for reuse. The raw body is kept only for invalid pages."""
    return durable(
        with_parsed_records(pages).withColumn(
            "body", when(isnull("records"), col("body"))
        )
    )


def record_reject_reason(station_id: Column, date: Column) -> Column:
    """Return a record's reject reason, or null if it is valid. Unparseable measurements do not cause a reject."""
    return when(station_id.isNull(), "no_station").when(date.isNull(), "bad_date")


def explode_pages(pages: DataFrame) -> DataFrame:
    """Explode valid pages into one row per record, and emit one row at position -1 per invalid page.

    The columns are ``page_id, position, station_id, date, record, reason, payload``. The last two hold the
    reject reason and the offending content, and are null for valid records.
    """
    is_invalid = col("records").isNull()
    page_error = when(~col("http_status").eqNullSafe(HTTP_OK), "http_error").when(
        is_invalid, "bad_body"
    )
    entries = with_parsed_records(pages).select(
        "page_id",
        page_error.alias("page_fault"),
        when(is_invalid, col("body")).alias("bad_body"),
        "records",
    )
    entries = entries.select(
        "*", posexplode_outer("records").alias("position", "record")
    )
    entries = entries.filter(
        col("position").isNotNull() | col("page_fault").isNotNull()
    ).withColumns(
        {
            "station_id": col("record")[STATION_KEY],
            "date": leading_date(col("record")[DATE_KEY]),
        }
    )
    reason = coalesce(
        "page_fault", record_reject_reason(col("station_id"), col("date"))
    )
    return entries.select(
        "page_id",
        coalesce("position", lit(PAGE_LEVEL_POSITION)).alias("position"),
        "station_id",
        "date",
        "record",
        reason.alias("reason"),
        when(reason.isNotNull(), coalesce("bad_body", to_json("record"))).alias(
            "payload"
        ),
    )


def get_rejected_entries(entries: DataFrame) -> DataFrame:
    """Return the deduplicated invalid pages and records from the output of ``explode_pages``."""
    rejected = entries.filter(col("reason").isNotNull()).select(
        "page_id", "position", "reason", "payload"
    )
    return rejected.dropDuplicates(["page_id", "position"])


def extract_page_readings(entries: DataFrame) -> DataFrame:
    """Return one reading in standard units per record and measurement, including explicit nulls."""
    value = tenths_to_units(col("text")).alias("value")
    return _explode_measurements(entries).select(
        "page_id", "position", *READING_KEY, value
    )


def get_latest_page_readings(entries: DataFrame) -> DataFrame:
    """Return the latest reading per key from the valid records, ordered by page and then by position in the page."""
    valid_entries = entries.filter(col("reason").isNull())
    return keep_last(
        extract_page_readings(valid_entries), READING_KEY, "page_id", "position"
    )


def profile_measurement_keys(entries: DataFrame) -> DataFrame:
    """Count the records, stations, and integer, null and unparseable values for each measurement key."""
    raw_value = col("text")
    per_station = (
        _explode_measurements(entries)
        .groupBy("datatype", "station_id")
        .agg(
            count("*").alias("records"),
            count(tenths_to_units(raw_value)).alias("integers"),
            count_if(raw_value.isNull()).alias("nulls"),
        )
    )
    return per_station.groupBy("datatype").agg(
        F.sum("records").alias("record_count"),
        count("station_id").alias("station_count"),
        F.sum("integers").alias("integer_values"),
        F.sum("nulls").alias("null_values"),
        (F.sum("records") - F.sum("integers") - F.sum("nulls")).alias("other_values"),
        col("datatype").isin(*DOCUMENTED_DATATYPES).alias("documented"),
    )


def _explode_measurements(entries: DataFrame) -> DataFrame:
    fields = explode("record").alias("datatype", "text")
    exploded = entries.select("page_id", "position", "station_id", "date", fields)
    return exploded.filter(~col("datatype").isin(DATE_KEY, STATION_KEY))
