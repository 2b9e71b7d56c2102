"""Global ordering and ranking that avoid the single-task bottleneck of an unpartitioned window."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    row_number,
    spark_partition_id,
)

from skyledger.session import durable


def assign_range_partitions(df: DataFrame, *order_by: str) -> DataFrame:
    """Split the rows into evenly sized range partitions by ``order_by`` and add the partition ID as ``range_no``.

    The result is checkpointed because Spark may choose different range boundaries on recomputation.
    """
    return durable(
        df.repartitionByRange(*order_by).withColumn("range_no", spark_partition_id())
    )


def with_global_rank(df: DataFrame, rank_column: str, *order_by: str) -> DataFrame:
    """Add a 1-based global rank as ``rank_column``. The ``order_by`` columns must have no ties.

    Rows are numbered within each range partition, then offset by the row count of all preceding partitions.
    """
    partitioned = assign_range_partitions(df, *order_by)
    preceding_window = Window.orderBy("range_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy("range_no")
        .count()
        .select(
            "range_no",
            coalesce(F.sum("count").over(preceding_window), lit(0)).alias(
                "rows_before"
            ),
        )
    )
    local_rank = row_number().over(Window.partitionBy("range_no").orderBy(*order_by))
    # Safe to broadcast: the offsets have one row per shuffle partition, regardless of input size.
    with_offsets = partitioned.join(broadcast(offsets), "range_no")
    return with_offsets.select(
        *df.columns, (col("rows_before") + local_rank).alias(rank_column)
    )
