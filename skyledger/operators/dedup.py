"""Deduplicate the ingest log to the latest version of each reading.

Deduplication uses aggregations, so duplicates are combined map-side before the shuffle and a hot key does not
overload a single task. Afterwards a series has at most one row per calendar day, which bounds the size of the
per-series window partitions in the other operators.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, lit, max_by, row_number, struct, when

from skyledger.operators.gathering import PartitionStrategy, split_skewed_groups
from skyledger.schemas import READING_KEY

_MIN_SEQUENCE = -(2**63)


def keep_last(
    rows: DataFrame,
    keys: Sequence[str],
    sequence: str,
    position: str | None = None,
    gathering: PartitionStrategy | None = None,
) -> DataFrame:
    """Keep the entire row with the highest ``sequence`` per key, even if its other columns are null.

    ``sequence`` is an integer column in which null ranks lowest. ``position`` is an optional non-null 32-bit
    tiebreaker column.

    If ``gathering`` is given, the same shuffle also partitions the rows for the next step. This triggers an
    eager count, and only skewed groups are deduplicated before that shuffle.
    """
    if gathering:
        n_rows = rows.count()
        skewed, non_skewed = split_skewed_groups(rows, gathering.group, n_rows)
        partitioned = gathering.spread(
            non_skewed.unionByName(keep_last(skewed, keys, sequence, position)), n_rows
        )
        return keep_last_sorted(
            partitioned, gathering.order, sequence, position
        ).select(*rows.columns)
    # A single fixed-width sort key lets Spark use hash aggregation and prune unused columns.
    sort_key = _dedup_sort_key(sequence, position)
    value_columns = [name for name in rows.columns if name not in keys]
    return (
        rows.groupBy(*keys)
        .agg(*[max_by(name, sort_key).alias(name) for name in value_columns])
        .select(*rows.columns)
    )


def keep_last_sorted(
    rows: DataFrame, keys: Sequence[str], sequence: str, position: str | None = None
) -> DataFrame:
    """Like ``keep_last``, for rows already partitioned by a subset of ``keys``. Leaves each partition sorted by key."""
    recency_window = Window.partitionBy(*keys).orderBy(
        _dedup_sort_key(sequence, position).desc()
    )
    return (
        rows.withColumn("recency", row_number().over(recency_window))
        .filter("recency = 1")
        .drop("recency")
    )


def drop_null_dates(rows: DataFrame) -> DataFrame:
    """Drop rows with a null ``date``."""
    return rows.filter(col("date").isNotNull())


def drop_null_values(rows: DataFrame) -> DataFrame:
    """Drop rows with a null ``value``."""
    return rows.filter(col("value").isNotNull())


def current_readings(
    ingest_log: DataFrame,
    sequence: str = "ingest_seq",
    gathering: PartitionStrategy | None = None,
) -> DataFrame:
    """Return the latest value for each station, date and datatype, even if that value is null."""
    if gathering:
        readings = drop_null_dates(ingest_log).select(*READING_KEY, "value", sequence)
        return keep_last(readings, READING_KEY, sequence, gathering=gathering).drop(
            sequence
        )
    return (
        drop_null_dates(ingest_log)
        .groupBy(*READING_KEY)
        .agg(max_by("value", sequence).alias("value"))
    )


def pivot_latest_readings(ingest_log: DataFrame, datatypes: Sequence[str]) -> DataFrame:
    """Return one row per station-day, with the latest value of each of ``datatypes`` in the ``measured`` struct.

    Deduplicating and pivoting in one aggregation shuffles one row per day instead of one per reading.
    """
    latest_values = [
        max_by("value", when(col("datatype") == datatype, col("ingest_seq"))).alias(
            datatype
        )
        for datatype in datatypes
    ]
    readings = drop_null_dates(ingest_log).filter(col("datatype").isin(list(datatypes)))
    return readings.groupBy("station_id", "date").agg(
        struct(*latest_values).alias("measured")
    )


def upsert_rows(
    existing: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    replaced_keys: DataFrame | None = None,
) -> DataFrame:
    """Upsert ``batch`` into ``existing``, aligning columns by name and filling missing ones with null.

    Existing rows are dropped if their key is in ``replaced_keys``, which defaults to the batch itself.
    """
    replaced_keys = batch if replaced_keys is None else replaced_keys
    unchanged = existing.join(replaced_keys.select(*keys), list(keys), "left_anti")
    return unchanged.unionByName(batch, allowMissingColumns=True)


def _dedup_sort_key(sequence: str, position: str | None) -> Column:
    sort_key = coalesce(col(sequence), lit(_MIN_SEQUENCE))
    return (
        sort_key
        if position is None
        else sort_key.cast("decimal(19, 0)") * 2**32 + col(position)
    )
