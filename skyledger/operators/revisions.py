"""Reconstruct the revision history (SCD Type 2) of each reading from the log."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dense_rank,
    isnull,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    when,
)

from skyledger.operators.dedup import drop_null_dates
from skyledger.operators.ranking import assign_range_partitions
from skyledger.schemas import READING_KEY
from skyledger.session import broadcast_if_small, durable

MAX_WINDOW_ROWS = 200_000
_SAMPLES_PER_FULL_WINDOW = 200


def build_version_history(
    log: DataFrame, max_window_rows: int = MAX_WINDOW_ROWS
) -> DataFrame:
    """Return one row per reading and run of consecutive deliveries with the same value, with its validity interval.

    The number of deliveries per reading is unbounded. Most keys use a single window partition; hot keys with roughly
    ``max_window_rows`` deliveries or more are split into chunks first. Both paths produce the same rows.
    """
    deliveries = drop_null_dates(log).select(
        *READING_KEY, "ingest_seq", "value", "loaded_at"
    )
    hot_keys = durable(_estimate_hot_keys(deliveries, max_window_rows))
    hot_key_count = hot_keys.count()
    if not hot_key_count:
        return _build_versions_by_group(deliveries, READING_KEY)
    hot_keys = broadcast_if_small(hot_keys, hot_key_count)
    regular_versions = _build_versions_by_group(
        deliveries.join(hot_keys, READING_KEY, "left_anti"), READING_KEY
    )
    return regular_versions.unionByName(
        _build_versions_chunked(deliveries.join(hot_keys, READING_KEY, "left_semi"))
    )


def get_readings_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the readings at ``as_of``, given the output of ``build_version_history``."""
    visible_versions = history.filter(col("valid_from") <= as_of)
    return visible_versions.groupBy(*READING_KEY).agg(
        max_by("value", "version").alias("value")
    )


def _estimate_hot_keys(deliveries: DataFrame, max_window_rows: int) -> DataFrame:
    """Estimate from a sample which keys have at least half of ``max_window_rows`` deliveries.

    The estimate only selects each key's code path; every row is still processed.
    """
    fraction = min(1.0, _SAMPLES_PER_FULL_WINDOW / max_window_rows)
    counts = (
        deliveries.select(*READING_KEY)
        .sample(fraction, seed=0)
        .groupBy(*READING_KEY)
        .count()
    )
    return counts.filter(col("count") >= fraction * max_window_rows / 2).drop("count")


def _build_versions_by_group(
    deliveries: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    ingest_window = Window.partitionBy(*group_keys).orderBy("ingest_seq")
    full_window = ingest_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_first = row_number().over(ingest_window) == 1
    # Duplicates of a delivery share its rank and value, so they are not counted and do not start a new version.
    ranked = deliveries.withColumns(
        {
            "rank": dense_rank().over(ingest_window),
            "is_start": is_first
            | ~col("value").eqNullSafe(lag("value").over(ingest_window)),
        }
    )
    version_starts = ranked.withColumn(
        "last_rank", F.max("rank").over(full_window)
    ).filter("is_start")
    next_rank = coalesce(lead("rank").over(ingest_window), col("last_rank") + 1)
    return version_starts.select(
        *group_keys,
        row_number().over(ingest_window).alias("version"),
        "value",
        (next_rank - col("rank")).cast("bigint").alias("deliveries"),
        col("loaded_at").alias("valid_from"),
        lead("loaded_at").over(ingest_window).alias("valid_to"),
    )


def _build_versions_chunked(deliveries: DataFrame) -> DataFrame:
    """Build versions within evenly sized chunks of each key, then merge them across chunk boundaries.

    Only the first and last version of a chunk can extend into another chunk, so only those two go through a window
    over the whole key. Interior versions only need an offset added to their version numbers.
    """
    chunk_key = [*READING_KEY, "range_no"]
    local_versions = _build_versions_by_group(
        assign_range_partitions(deliveries.distinct(), *READING_KEY, "ingest_seq"),
        chunk_key,
    )
    local_versions = durable(
        local_versions.withColumnRenamed("version", "local_version")
    )
    is_chunk_start = col("local_version") == 1
    is_boundary = is_chunk_start | isnull("valid_to")

    key_window = Window.partitionBy(*READING_KEY).orderBy("range_no", "local_version")
    is_continuation = (row_number().over(key_window) > 1) & col("value").eqNullSafe(
        lag("value").over(key_window)
    )
    boundary_columns = {
        "step": when(is_chunk_start, (~is_continuation).cast("int")).otherwise(
            col("local_version") - 1
        ),
        "valid_to": coalesce("valid_to", lead("valid_from").over(key_window)),
    }
    boundaries = (
        local_versions.filter(is_boundary)
        .withColumns(boundary_columns)
        .withColumn("version", F.sum("step").over(key_window).cast("int"))
    )
    merged_boundaries = boundaries.groupBy(*READING_KEY, "version", "value").agg(
        F.sum("deliveries").alias("deliveries"),
        min_by("valid_from", "range_no").alias("valid_from"),
        max_by("valid_to", "range_no").alias("valid_to"),
    )

    offsets = boundaries.filter(is_chunk_start).select(
        *chunk_key, (col("version") - 1).alias("shift")
    )
    interior_versions = local_versions.filter(~is_boundary).join(
        broadcast_if_small(offsets), chunk_key
    )
    renumbered = interior_versions.withColumn(
        "version", col("local_version") + col("shift")
    )
    return merged_boundaries.union(renumbered.select(*merged_boundaries.columns))
