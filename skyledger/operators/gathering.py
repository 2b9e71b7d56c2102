"""Partitioning strategies that let all downstream steps reuse a single shuffle."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyledger.batch import Batch
from skyledger.schemas import SERIES_KEY

# Target partition size, small enough for a task to sort several times without spilling.
ROWS_PER_TASK = 1_000_000
# Skew threshold: a group of roughly this many rows or more would make its task a straggler.
CROWDED_ROWS = 250_000
_SAMPLED_PER_CROWD = 25


@dataclass(frozen=True)
class PartitionStrategy:
    """Defines how rows are partitioned and sorted.

    ``spread`` repartitions a DataFrame given its row count, co-locating rows with the same ``group`` values.
    Each partition is sorted by ``order``: the row keys, plus any columns that ``spread`` derives from them.
    """

    group: Sequence[str]
    order: Sequence[str]
    spread: Callable[[DataFrame, int], DataFrame]


def _repartition_by_series(rows: DataFrame, n_rows: int) -> DataFrame:
    n_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_rows / ROWS_PER_TASK),
    )
    return rows.repartition(n_partitions, *SERIES_KEY)


BY_SERIES = PartitionStrategy(SERIES_KEY, [*SERIES_KEY, "date"], _repartition_by_series)


def split_skewed_groups(
    rows: DataFrame, group: Sequence[str], n_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into ``(skewed, non_skewed)`` by sampled group size. Each group goes entirely to one side."""
    if n_rows > CROWDED_ROWS:
        sample_counts = (
            rows.select(*group)
            .sample(_SAMPLED_PER_CROWD / CROWDED_ROWS, 0)
            .groupBy(*group)
            .count()
        )
        skewed_groups = Batch.of(
            sample_counts.filter(col("count") >= _SAMPLED_PER_CROWD)
        )
        if skewed_groups.count:
            skewed_keys = skewed_groups.lookup(*group)
            return rows.join(skewed_keys, list(group), "left_semi"), rows.join(
                skewed_keys, list(group), "left_anti"
            )
    return rows.limit(0), rows
