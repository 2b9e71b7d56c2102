"""Join helpers for skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from skyledger import session

ROWS_PER_LANE = 256
# Caps the broadcast size. Any key outside the most frequent ones accounts for under 1/100,000 of the rows.
MAX_CROWDED_KEYS = 100_000
MAX_LANES = 8192


def find_skewed_keys(key_counts: DataFrame) -> DataFrame:
    """Given row counts per key, return the keys that need salting and their number of salt buckets (``lanes``)."""
    skewed_keys = key_counts.toDF("crowded_key", "rows").filter(
        col("rows") > ROWS_PER_LANE
    )
    n_salt_buckets = least(ceil(col("rows") / ROWS_PER_LANE), lit(MAX_LANES))
    top_keys = skewed_keys.orderBy(desc("rows"), "crowded_key").limit(MAX_CROWDED_KEYS)
    return top_keys.select("crowded_key", n_salt_buckets.alias("lanes"))


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: list[str],
    salt: Column | str,
    how: str = "inner",
    crowded: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, which may be skewed on ``on[0]``, to a ``table`` with few rows per key.

    Rows with a skewed key are spread across salt buckets by hashing ``salt``, and the table's rows for that key are
    replicated to every bucket. If the counts are already known, pass the result of ``find_skewed_keys`` as ``crowded``.
    """
    crowded = (
        find_skewed_keys(rows.groupBy(on[0]).count()) if crowded is None else crowded
    )

    def with_bucket_count(df: DataFrame) -> DataFrame:
        joined = df.join(
            broadcast(crowded), col(on[0]).eqNullSafe(col("crowded_key")), "left"
        )
        return joined.drop("crowded_key").fillna({"lanes": 1})

    salted = (
        with_bucket_count(rows)
        .withColumn("lane", pmod(xxhash64(salt), "lanes"))
        .drop("lanes")
    )
    replicated = (
        with_bucket_count(table)
        .withColumn("lane", explode(sequence(lit(0), col("lanes") - 1)))
        .drop("lanes")
    )
    return salted.join(replicated, [*on, "lane"], how).drop("lane")


def lookup_join(
    rows: DataFrame, table: DataFrame, max_table_rows: int, key: str, salt: Column | str
) -> DataFrame:
    """Left-join a narrow lookup ``table``, using a broadcast join if ``max_table_rows`` is small, else a salted join."""
    if max_table_rows <= session.MAX_BROADCAST_ROWS:
        return rows.join(broadcast(table), key, "left")
    return salted_join(rows, table, [key], salt, "left")
