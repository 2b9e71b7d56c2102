"""Approximate prefilters that prune a large table before a join whose other side is too large to broadcast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_and,
    broadcast,
    call_function,
    col,
    isnotnull,
    isnull,
    lit,
    pmod,
    shiftright,
    unix_date,
    when,
    xxhash64,
)

# Caps the broadcast size. Hash collisions only cause false positives, which the exact join removes.
SLOTS = 1_000_000


def split_by_key_bitmap(
    rows: DataFrame,
    wanted: DataFrame,
    keys: Sequence[str],
    date_column: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without a shuffle, into possible matches with ``wanted`` on ``keys`` and definite non-matches.

    The keys of ``wanted`` are broadcast as a bitmap with 64 bits per slot. If ``date_column`` is one of the keys, each
    slot covers 64 days of the first non-date key, so that a station's consecutive dates occupy few slots.
    """
    if date_column in keys:
        bit_position = unix_date(col(date_column).cast("date"))
        slot_hash = xxhash64(
            *[key for key in keys if key != date_column][:1],
            shiftright(bit_position, 6),
        )
    else:
        bit_position = F.hash(*keys)
        slot_hash = xxhash64(*keys)
    slot = pmod(slot_hash, lit(SLOTS))
    bit_mask = call_function("shiftleft", lit(1).cast("long"), pmod(bit_position, 64))
    # Cast the keys first: equal values only hash identically if they have the same data type.
    typed_keys = wanted.select(
        *[col(key).try_cast(rows.schema[key].dataType).alias(key) for key in keys]
    )
    bitmap = typed_keys.groupBy(slot.alias("sieve_slot")).agg(
        bit_or(bit_mask).alias("sieve_bits")
    )
    might_match = (slot == col("sieve_slot")) & (
        col("sieve_bits").bitwiseAND(bit_mask) != 0
    )
    # Use semi and anti joins: Spark would push a downstream semi join below an inner or outer join.
    return rows.join(broadcast(bitmap), might_match, "left_semi"), rows.join(
        broadcast(bitmap), might_match, "left_anti"
    )


def prefilter_by_start_date(
    rows: DataFrame, start_dates: DataFrame, key: str, date_column: str
) -> DataFrame:
    """Return the ``rows`` that may fall on or after the ``since`` date for their ``key`` in ``start_dates``.

    A null ``since`` matches all dates.
    """
    slot = pmod(xxhash64(col(key).try_cast(rows.schema[key].dataType)), lit(SLOTS))
    min_start_date = when(bool_and(isnotnull("since")), F.min("since"))
    slot_start_dates = start_dates.groupBy(slot.alias("sieve_slot")).agg(
        min_start_date.alias("sieve_since")
    )
    is_in_range = isnull("sieve_since") | (col(date_column) >= col("sieve_since"))
    return rows.join(
        broadcast(slot_start_dates),
        (slot == col("sieve_slot")) & is_in_range,
        "left_semi",
    )
