"""Shared readers that load query inputs from a data directory or a lake."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from skyledger.batch import Batch
from skyledger.operators.dedup import current_readings, drop_null_values
from skyledger.operators.events import detect_events
from skyledger.operators.gathering import PartitionStrategy
from skyledger.operators.star import StationNetwork, build_dim_date, build_facts
from skyledger.rules import DEFAULT_RULES, Rules
from skyledger.sinks.keyed import get_file_layout
from skyledger.sinks.lake import DATES, EVENTS, FACTS, RAW, Lake
from skyledger.sources.tables import read_table

# Default run date for the cursor and load window queries.
AS_OF_DATE = date(2026, 1, 1)


@dataclass(frozen=True)
class LakeInputs:
    """Input source that makes a report or analysis read from ``lake`` instead of a directory's readings log.

    ``data_dir`` is required only by queries that also use the station configuration.
    """

    lake: Lake
    data_dir: str | None = None


Inputs = str | LakeInputs


def read_input_table(spark: SparkSession, inputs: Inputs, name: str) -> DataFrame:
    """Read an input table. For a lake, ``readings`` maps to the raw table, which has one row per reading."""
    if not isinstance(inputs, LakeInputs):
        return read_table(spark, inputs, name)
    if name == "readings":
        return inputs.lake.read(RAW).withColumn("ingest_seq", lit(0))
    if inputs.data_dir is None:
        raise ValueError(
            f"this query also needs the folder that holds the table {name}"
        )
    return read_table(spark, inputs.data_dir, name)


def read_current_readings(
    spark: SparkSession,
    inputs: Inputs,
    partition_strategy: PartitionStrategy | None = None,
) -> DataFrame:
    """Return the latest version of each dated reading, including null values.

    ``partition_strategy`` applies only when deduplicating a readings log; see ``keep_last``.
    """
    if isinstance(inputs, LakeInputs):
        return inputs.lake.read(RAW)
    return current_readings(
        read_table(spark, inputs, "readings"), gathering=partition_strategy
    )


def read_history_batch(spark: SparkSession, data_dir: str) -> Batch:
    """Return the log's current readings as a batch, partitioned for writing to tables."""
    return Batch.of(
        read_current_readings(spark, data_dir, get_file_layout())
    ).as_laid_out()


def read_non_null_readings(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the current readings that have a non-null value."""
    return drop_null_values(read_current_readings(spark, inputs))


def read_events(
    spark: SparkSession, inputs: Inputs, rules: Rules | None = None
) -> DataFrame:
    """Return the extreme readings.

    If ``rules`` is None, use the stored events for a lake and ``DEFAULT_RULES`` for a readings log.
    """
    if rules is None and isinstance(inputs, LakeInputs):
        return inputs.lake.read(EVENTS)
    return detect_events(
        read_current_readings(spark, inputs), DEFAULT_RULES if rules is None else rules
    )


def read_star_schema(
    spark: SparkSession, inputs: Inputs, rules: Rules | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the fact table and date dimension, with extremes flagged as in ``read_events``."""
    if rules is None and isinstance(inputs, LakeInputs):
        return inputs.lake.read(FACTS), inputs.lake.read(DATES)
    facts = build_facts(
        read_current_readings(spark, inputs),
        rules=DEFAULT_RULES if rules is None else rules,
    )
    return facts, build_dim_date(read_input_table(spark, inputs, "readings"))


def read_latest_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest update for each dated reading in the batch pending merge."""
    return current_readings(
        read_table(spark, data_dir, "reading_updates"), "update_seq"
    )


def read_network(spark: SparkSession, inputs: Inputs) -> StationNetwork:
    """Read the configured stations and their location lookup table."""
    return StationNetwork(
        read_input_table(spark, inputs, "stations"),
        read_input_table(spark, inputs, "location_lookup"),
    )
