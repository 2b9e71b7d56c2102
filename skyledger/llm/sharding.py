"""Assign documents to shards of nearly equal size by range partitioning on sampled splitters.

This is the partitioning step of a sample sort. Keys are sampled with probability proportional to size, the sample
quantiles become splitters, and the size of each resulting range is computed exactly. Oversized ranges are sampled
and subdivided in the same way. There are many more ranges than shards, and each shard is a contiguous run of
ranges, so no task has to hold or number a whole shard.

The sort key has three parts: a text hash, an id hash and a unique row id. A range is split on the first part in
which its rows differ. Identical texts therefore stay together unless they alone exceed the range size limit, and
even a row duplicated a billion times can be spread across ranges.
"""

import math
from bisect import bisect_right
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    greatest,
    left,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    xxhash64,
)

from skyledger.llm.frames import (
    expand_struct,
    deterministic_uniform,
    unwrap_rows,
    wrap_rows,
)
from skyledger.llm.text import apply_text_udf
from skyledger.session import durable

# A range is at most twice its target size, so a shard is within 1% of its target, or one document if that is larger.
RANGES_PER_SHARD = 256
ROWS_PER_RANGE = 1_000_000
# Caps the splitters and samples that are collected and broadcast, which also caps the number of shards.
MAX_RANGES = 200_000
SAMPLES_PER_RANGE = 4

_KEY_PART_CHARS = 16
_MAX_KEY_SENTINEL = "~"


def text_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null), plus one for the record terminator."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    size: Column | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Add a zero-based ``shard`` number and ``slot``, a contiguous zero-based row index within the shard.

    Requires ``doc_id``. Shards are balanced by ``size`` (default ``text_size()``); sizes that are null or below 1
    count as 1. Rows with the same ``group`` (default ``text``) get adjacent slots. Otherwise the order is
    pseudorandom but deterministic across runs. Rows with the same group and id are ordered arbitrarily. Shards may
    be empty if there are few rows or their sizes are highly skewed. See the package docstring for the handling of
    null ids, extra columns and empty tables.
    """
    if not 0 < n_shards <= MAX_RANGES // 2:
        raise ValueError(f"n_shards must lie in 1..{MAX_RANGES // 2}")
    key_parts = (
        xxhash64(col("text") if group is None else group),
        xxhash64("doc_id"),
        monotonically_increasing_id(),
    )
    key = concat(*(lpad(F.hex(part), _KEY_PART_CHARS, "0") for part in key_parts))
    weight = greatest((text_size() if size is None else size).cast("long"), lit(1))
    # Checkpoint because monotonically_increasing_id() is not stable across recomputation.
    keyed_rows = durable(wrap_rows(docs, key.alias("key"), weight.alias("size")))

    n_rows, total_size = keyed_rows.agg(
        count("*"), coalesce(F.sum("size"), lit(0))
    ).first()
    target_size = total_size / min(
        max(n_shards * RANGES_PER_SHARD, math.ceil(n_rows / ROWS_PER_RANGE)), MAX_RANGES
    )
    splitters = []
    while True:
        rows_with_range = _with_range(keyed_rows, splitters)
        range_stats = _collect_range_stats(rows_with_range)
        oversized = range_stats.filter(
            (range_stats["size"].to_numpy() > 2 * target_size)
            & (range_stats["n_rows"].to_numpy() > 1)
        )
        if not len(oversized):
            break
        splitters = sorted(
            {
                *splitters,
                *_sample_splitters(
                    rows_with_range, oversized, target_size, seed=len(splitters)
                ),
            }
        )

    assignments = broadcast(
        docs.sparkSession.createDataFrame(
            _assign_ranges_to_shards(range_stats, n_shards)
        )
    )
    row_number = F.row_number().over(Window.partitionBy("range_no").orderBy("key"))
    return unwrap_rows(
        rows_with_range.join(assignments, "range_no"),
        "shard",
        (col("first_slot") + row_number - 1).alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned into ``shard=<n>`` directories. Reading files in name order yields rows in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(str(path))


def _with_range(keyed_rows: DataFrame, splitters: list[str]) -> DataFrame:
    """Add ``range_no``, the number of splitters less than or equal to the row's key."""
    find_ranges = partial(
        _find_range_numbers, keyed_rows.sparkSession.sparkContext.broadcast(splitters)
    )
    return keyed_rows.select(
        "*", expand_struct(apply_text_udf(find_ranges, "range_no long", "key"))
    )


def _find_range_numbers(splitters: Broadcast, keys: pa.Array) -> dict:
    return {
        "range_no": np.array(
            list(map(partial(bisect_right, splitters.value), keys.to_pylist()))
        )
    }


def _collect_range_stats(rows_with_range: DataFrame) -> pa.Table:
    key_bounds = F.min("key").alias("low"), F.max("key").alias("high")
    range_stats = rows_with_range.groupBy("range_no").agg(
        F.sum("size").alias("size"), count("*").alias("n_rows"), *key_bounds
    )
    return range_stats.toArrow().sort_by("range_no")


def _sample_splitters(
    rows_with_range: DataFrame, oversized: pa.Table, target_size: float, seed: int
) -> list[str]:
    """Sample the keys of oversized ranges, weighted by size, and return splitters about ``target_size`` apart."""
    key_bounds = list(zip(oversized["low"].to_pylist(), oversized["high"].to_pylist()))
    prefix_lengths = [
        next(
            n
            for n in range(_KEY_PART_CHARS, len(low) + 1, _KEY_PART_CHARS)
            if low[:n] != high[:n]
        )
        for low, high in key_bounds
    ]
    ranges_to_split = rows_with_range.sparkSession.createDataFrame(
        pa.table({"range_no": oversized["range_no"], "length": prefix_lengths})
    )
    by_prefix = rows_with_range.join(broadcast(ranges_to_split), "range_no").groupBy(
        left("key", "length").alias("key")
    )
    sample_weight = target_size / SAMPLES_PER_RANGE
    prefix_sizes = by_prefix.agg(F.sum("size").alias("size"))
    sample = (
        prefix_sizes.filter(
            deterministic_uniform("key", lit(seed)) * sample_weight < col("size")
        )
        .toArrow()
        .sort_by("key")
    )

    sizes = sample["size"].to_numpy()
    is_quantile = (
        np.diff(np.cumsum(np.maximum(sizes, sample_weight)) // target_size, prepend=0)
        > 0
    )
    # A key that fills a whole range also gets an upper bound. Splitting at each range's max key guarantees progress.
    upper_bounds = [
        key + _MAX_KEY_SENTINEL
        for key in sample["key"].filter(sizes > target_size).to_pylist()
    ]
    return [
        *sample["key"].filter(is_quantile).to_pylist(),
        *upper_bounds,
        *(high[:n] for (_, high), n in zip(key_bounds, prefix_lengths)),
    ]


def _assign_ranges_to_shards(range_stats: pa.Table, n_shards: int) -> pa.Table:
    """Assign each range to the shard that contains its midpoint, and compute its first slot in that shard."""
    sizes = range_stats["size"].to_numpy()
    n_rows = range_stats["n_rows"].to_numpy()
    shards = np.minimum(
        (np.cumsum(sizes) - sizes / 2) * n_shards // max(sizes.sum(), 1), n_shards - 1
    ).astype(np.int32)
    row_offsets = np.cumsum(n_rows) - n_rows
    first_slots = row_offsets - row_offsets[np.searchsorted(shards, shards)]
    return pa.table(
        {
            "range_no": range_stats["range_no"],
            "shard": shards,
            "first_slot": first_slots,
        }
    )
