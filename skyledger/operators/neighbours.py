"""Compare stations at the same site to detect biased or faulty instruments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    covar_pop,
    explode,
    lit,
    pmod,
    sequence,
    stddev_pop,
    try_divide,
    when,
)

from skyledger.functions.numbers import six_decimals
from skyledger.operators.groups import with_group_aggregates

STATIONS_PER_TILE = 128
_SITE_DAY_KEY = ["location_id", "datatype", "date"]


def get_stations_with_neighbours(stations: DataFrame) -> DataFrame:
    """Return stations that share a site with another station, with their ``location_id`` and ``site_size``."""
    station_sites = stations.select("station_id", "location_id").dropna()
    return with_group_aggregates(
        station_sites, ["location_id"], count("*").alias("site_size")
    ).filter("site_size > 1")


def compare_with_site(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Compare each station with the mean of the other stations at its site that reported on the same day.

    The leave-one-out mean subtracts the station's own value from the daily total. This avoids a pairwise
    self-join, so the cost is linear in the number of readings regardless of site size.
    """
    site_readings = readings.join(
        get_stations_with_neighbours(stations), "station_id"
    ).withColumn("tenths", col("value") * 10)
    agg_exprs = F.sum("tenths").alias("total"), count("*").alias("reporting")
    with_totals = with_group_aggregates(
        site_readings, _SITE_DAY_KEY, *agg_exprs
    ).filter("reporting > 1")
    neighbour_mean = (col("total") - col("tenths")) / (col("reporting") - 1)
    return with_totals.groupBy("station_id", "datatype").agg(
        *_agreement_metrics(col("tenths"), neighbour_mean)
    )


def compare_station_pairs(
    readings: DataFrame, stations: DataFrame, tile_stations: int = STATIONS_PER_TILE
) -> DataFrame:
    """Compare each pair of stations at a site over the days on which both have a value.

    Unlike ``compare_with_site``, the output is quadratic in site size. Only same-day readings are joined. Large
    sites are hashed into buckets of about ``tile_stations`` stations, and each pair of buckets gets its own join
    key, so no single task has to self-join an entire site.
    """
    n_buckets = ceil(col("site_size") / tile_stations).cast("int")
    bucketed = get_stations_with_neighbours(stations).withColumns(
        {"groups": n_buckets, "own": pmod(F.hash("station_id"), n_buckets)}
    )
    site_readings = readings.join(bucketed, "station_id")
    replicated = site_readings.withColumn(
        "other", explode(sequence(lit(0), col("groups") - 1))
    )

    def build_join_side(suffix: str, group_a_col: str, group_b_col: str) -> DataFrame:
        return replicated.select(
            *_SITE_DAY_KEY,
            col(group_a_col).alias("group_a"),
            col(group_b_col).alias("group_b"),
            col("station_id").alias(f"station_{suffix}"),
            (col("value") * 10).alias(f"tenths_{suffix}"),
        )

    pairs = build_join_side("a", "own", "other").join(
        build_join_side("b", "other", "own"), [*_SITE_DAY_KEY, "group_a", "group_b"]
    )
    grouped_pairs = pairs.filter(col("station_a") < col("station_b")).groupBy(
        "station_a", "station_b", "datatype"
    )
    return grouped_pairs.agg(*_agreement_metrics(col("tenths_a"), col("tenths_b")))


def _agreement_metrics(left: Column, right: Column) -> list[Column]:
    """Return aggregates for shared days, mean difference and Pearson correlation of two columns given in tenths."""
    both_vary = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    correlation = try_divide(
        covar_pop(left, right), stddev_pop(left) * stddev_pop(right)
    )
    return [
        count("*").alias("shared_days"),
        six_decimals(F.sum(left - right) / (count("*") * 10)).alias("mean_difference"),
        when(both_vary, six_decimals(correlation)).alias("correlation"),
    ]
