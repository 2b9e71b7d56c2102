"""Register Parquet folders as external tables in the session's current database."""

import json
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.sinks.exports import write_snapshot
from skyledger.sinks.folders import TableFolder


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_cols: Sequence[str] = (),
    description: str | None = None,
) -> None:
    """Register a Parquet folder as the external table ``name``, optionally partitioned by integer ``partition_cols``.

    Replaces any temporary view or external table with that name. Raises ``ValueError`` for a managed table, since
    dropping it would delete its data.
    """
    spark.catalog.dropTempView(name)
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} already exists and is not an external table")
        spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": name})
    table_schema = StructType(list(schema))
    for partition_col in partition_cols:
        table_schema.add(partition_col, "integer")
    spark.catalog.createTable(
        name,
        path=TableFolder(spark, path).path,
        source="parquet",
        schema=table_schema,
        description=description,
    )
    # A folder with no data has no partitions to discover, so Spark registers it as unpartitioned.
    if partition_cols and any(
        column.isPartition for column in spark.catalog.listColumns(name)
    ):
        spark.catalog.recoverPartitions(name)


def describe_table(spark: SparkSession, name: str) -> dict:
    """Return the catalog metadata of a table or view, such as its ``comment``, ``location`` and ``columns``."""
    return json.loads(
        spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", args={"name": name}
        ).first()[0]
    )


def is_registered(spark: SparkSession, name: str, path: str) -> bool:
    """Return whether the table ``name`` is registered at ``path``, which must be a fully qualified URI."""
    location = (
        describe_table(spark, name).get("location", "")
        if spark.catalog.tableExists(name)
        else ""
    )
    return path in (location, unquote(location))


def write_table(
    df: DataFrame, name: str, folder: str, description: str | None = None
) -> DataFrame:
    """Write ``df`` under ``folder`` as the table ``name``, overwriting any previous version, and return the table."""
    path = f"{folder}/{name}"
    snapshot_df = write_snapshot(df, path)
    register_table(
        df.sparkSession, name, path, snapshot_df.schema, description=description
    )
    return df.sparkSession.table(name)
