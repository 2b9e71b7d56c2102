"""Attach group-level aggregates to rows, using a salted join to handle skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, explode, pmod

NUM_SALT_BUCKETS = 1024


def with_group_aggregates(
    df: DataFrame,
    group_keys: Sequence[str],
    *agg_exprs: Column,
    refine: Callable[[DataFrame], DataFrame] = lambda groups: groups,
    how: str = "inner",
) -> DataFrame:
    """Compute ``agg_exprs`` by ``group_keys``, filter or extend the result with ``refine``, and join it back to ``df``.

    The join is salted. Each station hashes to a salt bucket (``lane``), and a group's aggregates are replicated only
    to the buckets in which it has rows. A large group is therefore spread over many tasks, while a small one is
    replicated at most once per station.
    """
    salted = df.withColumn("lane", pmod(F.hash("station_id"), NUM_SALT_BUCKETS))
    aggregates = refine(
        salted.groupBy(*group_keys).agg(*agg_exprs, collect_set("lane").alias("lane"))
    )
    return salted.join(
        aggregates.withColumn("lane", explode("lane")), [*group_keys, "lane"], how
    ).drop("lane")
