"""Timeliness and completeness metrics for ingested data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    isnull,
    unix_micros,
    when,
)

# A daily run loads yesterday and reloads the day before.
NORMAL_DELAY_DAYS = 2


def daily_arrivals(ingest_log: DataFrame) -> DataFrame:
    """Count rows, distinct stations, late rows, null dates and null values per ``load_day``."""
    return ingest_log.groupBy("load_day").agg(
        count("*").alias("arrivals"),
        count_distinct("station_id").alias("station_count"),
        count_if(datediff("load_day", "date") > NORMAL_DELAY_DAYS).alias("late_rows"),
        count_if(isnull("date")).alias("undated_rows"),
        count_if(isnull("value")).alias("null_values"),
    )


def find_overdue_requests(
    requests: DataFrame, responses: DataFrame, timeout_seconds: float
) -> DataFrame:
    """Return requests with no response within the timeout, as ``late`` (with ``delay_ms``) or ``unanswered``.

    Pages fetched before their request was sent do not count as responses.
    """
    delay = unix_micros("fetched_at") - unix_micros("requested_at")
    latencies = requests.join(responses, "request_id", "left").groupBy("request_id")
    latencies = latencies.agg(F.min(when(delay >= 0, delay)).alias("micros"))
    return latencies.filter(
        isnull("micros") | (col("micros") > timeout_seconds * 1_000_000)
    ).select(
        "request_id",
        when(isnull("micros"), "unanswered").otherwise("late").alias("status"),
        expr("micros div 1000").alias("delay_ms"),
    )
