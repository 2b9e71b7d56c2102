"""Group stations whose temperatures run alike through the year, with k-means.

The search starts from equal groups in order of mean temperature, not from random centres. So reruns agree on
any cluster, and the result is never worse than that plain grouping.
"""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    from_json,
    get,
    lit,
    month,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from skyledger.functions.numbers import exact_mean, six_decimals
from skyledger.operators.ranking import with_global_rank
from skyledger.schemas import TEMPERATURE_DATATYPES
from skyledger.session import durable

DEFAULT_NUM_CLUSTERS = 4
# The search ends once no more than this share of the stations would still change cluster.
CONVERGENCE_TOLERANCE = 0.005
_DIMENSIONS = 12 * len(TEMPERATURE_DATATYPES)
_MAX_ITERATIONS = 300


@dataclass(frozen=True)
class _ClusterState:
    """The mean profile of each non-empty cluster, and how many stations changed cluster to form them."""

    centres: dict[int, list[float]]
    moved: int


def build_temperature_profiles(temperatures: DataFrame) -> DataFrame:
    """The 24 means by datatype and month of each station that has them all, and their ``mean_temperature``."""
    cells = temperatures.groupBy("station_id", "datatype", month("date").alias("month"))
    means = cells.agg(exact_mean(col("value")).alias("mean"))
    in_order = sort_array(collect_list(struct("datatype", "month", "mean")))
    profiles = means.groupBy("station_id").agg(in_order["mean"].alias("profile"))
    complete = profiles.filter(F.size("profile") == _DIMENSIONS)
    return complete.withColumn(
        "mean_temperature", _array_sum(col("profile")) / _DIMENSIONS
    )


def cluster_profiles(
    profiles: DataFrame, clusters: int = DEFAULT_NUM_CLUSTERS
) -> DataFrame:
    """Give each profile its ``cluster`` and its ``distance`` from that cluster's mean profile.

    Each step is one aggregation over the checkpointed profiles, and returns only the centres.
    """
    ranked = durable(
        with_global_rank(durable(profiles), "rank", "mean_temperature", "station_id")
    )
    stations = ranked.count()
    assignment = _initial_assignment(stations, clusters)
    centres = _update_centroids(ranked, assignment, assignment).centres
    for _ in range(_MAX_ITERATIONS):
        refilled = _reseed_empty_clusters(ranked, centres, clusters)
        improved = _nearest_centroid(refilled)["cluster"]
        grouping = _update_centroids(ranked, improved, assignment)
        if refilled == centres and grouping.moved <= stations * CONVERGENCE_TOLERANCE:
            break
        assignment, centres = improved, grouping.centres
    else:
        raise RuntimeError(f"the clusters did not settle in {_MAX_ITERATIONS} steps")
    own = F.filter(
        _squared_distances(centres), lambda entry: entry["cluster"] == col("cluster")
    )
    return ranked.withColumn("cluster", assignment).select(
        "station_id",
        six_decimals(col("mean_temperature")).alias("mean_temperature"),
        "cluster",
        six_decimals(sqrt(get(own, 0)["squared"])).alias("distance"),
    )


def _initial_assignment(stations: int, clusters: int) -> Column:
    """Cut the ranks into groups of near-equal size, the larger ones first."""
    size, larger = divmod(stations, clusters)
    last_ranks = [group * size + min(group, larger) for group in range(1, clusters)]
    return sum(((col("rank") > last).cast("int") for last in last_ranks), lit(0))


def _update_centroids(
    profiles: DataFrame, assignment: Column, previous: Column
) -> _ClusterState:
    assigned = profiles.select(
        "profile", assignment.alias("cluster"), previous.alias("previous")
    )
    # Decimal sums are exact in any order, so the centres do not depend on the partitioning.
    means = [
        f"double(avg(cast(profile[{index}] as decimal(18, 12))))"
        for index in range(_DIMENSIONS)
    ]
    groups = assigned.groupBy("cluster").agg(
        expr(f"array({', '.join(means)})").alias("centre"),
        count_if(col("cluster") != col("previous")).alias("moved"),
    )
    rows = groups.collect()
    return _ClusterState(
        {row.cluster: row.centre for row in rows}, sum(row.moved for row in rows)
    )


def _reseed_empty_clusters(
    profiles: DataFrame, centres: dict[int, list[float]], clusters: int
) -> dict[int, list[float]]:
    """Give an empty cluster the profile that lies farthest from all centres, unless every profile lies on one."""
    empty = [cluster for cluster in range(clusters) if cluster not in centres]
    if not empty or not centres:
        return centres
    gaps = profiles.withColumn("gap", _nearest_centroid(centres)["squared"])
    farthest = gaps.filter(col("gap") > 1e-18).orderBy(desc("gap"), "rank").first()
    return {**centres, empty[0]: farthest.profile} if farthest else centres


def _nearest_centroid(centres: dict[int, list[float]]) -> Column:
    return array_min(_squared_distances(centres))


def _squared_distances(centres: dict[int, list[float]]) -> Column:
    """The squared distance from the row's profile to each centre.

    The centres travel as one constant, so that every step runs the same generated code.
    """
    listed = json.dumps(
        [
            {"cluster": cluster, "point": point}
            for cluster, point in sorted(centres.items())
        ]
    )

    def measure(centre: Column) -> Column:
        squares = zip_with(
            "profile", centre["point"], lambda own, mean: (own - mean) * (own - mean)
        )
        return struct(
            _array_sum(squares).alias("squared"), centre["cluster"].alias("cluster")
        )

    return transform(
        from_json(lit(listed), "array<struct<cluster: int, point: array<double>>>"),
        measure,
    )


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0.0), lambda total, number: total + number)
