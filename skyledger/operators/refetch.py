"""Find the station-days that must be refetched after failed or incomplete requests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count_if,
    date_add,
    date_sub,
    explode,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from skyledger.session import durable

_REQUEST_GROUP_KEY = ["station_id", "data_types"]


def find_refetch_windows(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the maximal date ranges covered by a failed request but no complete one, per station and ``data_types``.

    Any request that is not complete counts as failed. A complete request supersedes a failed one if it requested the
    same datatypes or all datatypes. ``outcomes`` comes from ``PagedFetches``. ``broken_requests`` counts the failed
    requests that overlap a range.

    Ranges are never exploded into days. A sweep line runs over daily counts of range starts and ends, pre-aggregated
    before the shuffle, so even a hot station has at most one row per calendar day in its window partition.
    """
    deltas = durable(
        _daily_request_deltas(
            requests.join(outcomes.select("request_id", "status"), "request_id")
        )
    )
    failed_datatype_groups = (
        deltas.filter(isnotnull("data_types") & (col("opened") > 0))
        .select(*_REQUEST_GROUP_KEY)
        .distinct()
    )
    all_datatype_deltas = deltas.filter(
        isnull("data_types") & (col("served") != 0)
    ).select("station_id", "day", "served")
    combined = deltas.unionByName(
        all_datatype_deltas.join(failed_datatype_groups, "station_id"),
        allowMissingColumns=True,
    )
    daily_deltas = combined.groupBy(*_REQUEST_GROUP_KEY, "day").agg(
        *[F.sum(name).alias(name) for name in ("opened", "closed", "served")]
    )

    day_window = Window.partitionBy(*_REQUEST_GROUP_KEY).orderBy("day")
    running_totals = daily_deltas.fillna(0).withColumns(
        {name: F.sum(name).over(day_window) for name in ("opened", "closed", "served")}
    )
    needs_refetch = (col("opened") > col("closed")) & (col("served") == 0)
    intervals = running_totals.withColumns(
        {
            "until": lead("day").over(day_window),
            "run": count_if(~needs_refetch).over(day_window),
        }
    )
    runs = intervals.filter(needs_refetch).groupBy(*_REQUEST_GROUP_KEY, "run")
    return runs.agg(
        F.min("day").alias("start_date"),
        date_sub(F.max("until"), 1).alias("end_date"),
        (F.max("opened") - F.min("closed")).alias("broken_requests"),
    ).drop("run")


def _daily_request_deltas(requests: DataFrame) -> DataFrame:
    """Count, per day, the failed requests ``opened`` and ``closed`` and the net change in complete ones (``served``)."""

    def make_boundary(day: Column, sign: int) -> Column:
        return struct(day.alias("day"), lit(sign).alias("sign"))

    station_id = explode(array_distinct(array_compact("station_ids"))).alias(
        "station_id"
    )
    station_requests = requests.filter(col("start_date") <= col("end_date")).select(
        "*", station_id
    )
    boundaries = station_requests.select(
        "*",
        inline(
            array(
                make_boundary(col("start_date"), 1),
                make_boundary(date_add("end_date", 1), -1),
            )
        ),
    )
    is_failed = col("status") != "complete"
    sign = col("sign")
    return boundaries.groupBy(*_REQUEST_GROUP_KEY, "day").agg(
        count_if(is_failed & (sign > 0)).alias("opened"),
        count_if(is_failed & (sign < 0)).alias("closed"),
        F.sum(when(is_failed, 0).otherwise(sign)).alias("served"),
    )
