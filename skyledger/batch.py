"""A checkpointed DataFrame for reuse across steps, with row counts and key and date statistics for data skipping."""

from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    col,
    collect_set,
    count_if,
    lit,
    spark_partition_id,
    unix_date,
    xxhash64,
    year,
)

from skyledger.session import broadcast_if_small, durable, small_splits

# Batches up to this size list their keys explicitly, which lets a scan skip more data than a min/max range.
MAX_LISTED_KEYS = 1000
# Batches up to this size are coalesced to one partition, so Spark can group and join them without a shuffle.
ONE_TASK_ROWS = 2000


@dataclass(frozen=True)
class Batch:
    """Checkpointed ``rows`` that survive executor loss and changes to their source tables.

    ``is_laid_out`` means the rows are range-partitioned by year and station, matching a table's file layout.
    """

    rows: DataFrame
    count: int
    tallies: dict[str, int]
    is_laid_out: bool = False
    _reaches: dict[tuple, list[Row]] = field(default_factory=dict, repr=False)

    @classmethod
    def of(cls, rows: "DataFrame | Batch", **conditions: Column) -> "Batch":
        """Checkpoint ``rows`` and count the matches for each condition in one pass. A batch is returned unchanged."""
        if isinstance(rows, Batch):
            return rows
        observation = Observation()
        metrics = [count_if(cond).alias(name) for name, cond in conditions.items()]
        with small_splits(rows.sparkSession):
            checkpointed_df = durable(
                rows.observe(observation, F.count("*").alias("count"), *metrics)
            )
        counts = dict(observation.get)
        count = counts.pop("count")
        return cls(
            checkpointed_df.coalesce(1) if count <= ONE_TASK_ROWS else checkpointed_df,
            count,
            counts,
        )

    def as_laid_out(self) -> "Batch":
        """Mark the batch as ready to write to a table without repartitioning."""
        return replace(self, is_laid_out=True)

    def select(self, *columns: Column | str) -> "Batch":
        """Project the batch onto ``columns`` without checkpointing again."""
        return replace(self, rows=self.rows.select(*columns), _reaches={})

    def derive_in_place(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply a transform that shuffles rows and preserves their columns, then restore the original partitioning.

        Repartitioning by range instead would make Spark run the whole transform a second time to sample boundaries.
        """
        result_df = transform(self.rows.withColumn("home", spark_partition_id()))
        return result_df.repartitionById(
            max(self.rows.rdd.getNumPartitions(), 1), "home"
        ).drop("home")

    def lookup(self, *columns: str) -> DataFrame:
        """Select narrow columns for the small side of a join, with a broadcast hint if the batch is small enough."""
        return broadcast_if_small(self.rows.select(*columns), self.count)

    def lists_keys(self) -> bool:
        """Return whether ``reach`` lists every key rather than only the minimum and maximum."""
        return self.count <= MAX_LISTED_KEYS

    def reach(self, key: str | None, date: str | None) -> list[Row]:
        """Return statistics per ``year`` of ``date``: the row count (``rows``), ``keys``, and min and max ``days``.

        Days are counted from the Unix epoch. If ``date`` is None or its value is null, the year and days are null.
        """
        if (key, date) not in self._reaches:
            day, key_col = (
                col(name) if name else lit(None).cast("date") for name in (date, key)
            )
            keys = (
                collect_set(key_col)
                if self.lists_keys()
                else array_compact(array(F.min(key_col), F.max(key_col)))
            )
            day_range = array(unix_date(F.min(day)), unix_date(F.max(day)))
            by_year = self.rows.groupBy(year(day).alias("year"))
            stats_df = by_year.agg(
                F.count("*").alias("rows"), keys.alias("keys"), day_range.alias("days")
            )
            self._reaches[key, date] = stats_df.collect()
        return self._reaches[key, date]

    def digest(self) -> str:
        """Return a short hexadecimal content hash that is independent of row order."""
        checksum = self.rows.agg(bit_xor(xxhash64(*self.rows.columns))).first()[0] or 0
        return f"{checksum % 2**64:016x}"
