"""Load jobs, each of which writes to a new lake."""

from contextlib import suppress
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from skyledger.operators import cursors
from skyledger.operators.quality import union_all
from skyledger.operators.selection import get_station_date_ranges
from skyledger.plans import daily, loading, run_log
from skyledger.plans.feeds import RecordFeed
from skyledger.queries.inputs import AS_OF_DATE, read_network, read_current_readings
from skyledger.rules import DEFAULT_RULES, Rules
from skyledger.session import scratch_folder
from skyledger.sinks.lake import FACTS, RAW, TABLES, Lake, TableSpec
from skyledger.sources.tables import read_table


class SimulatedFailure(Exception):
    """Raised to abort a run deliberately in order to test recovery."""


def batch_load(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Load all landed pages into the six tables of an empty lake, and return the fact table."""
    lake = Lake(spark, scratch_folder(spark, "lake"))
    loading.load_pages(
        lake,
        read_table(spark, data_dir, "api_pages"),
        read_network(spark, data_dir),
        rules,
    )
    return lake.read(FACTS)


def incremental_load(
    spark: SparkSession, data_dir: str, today: date = AS_OF_DATE
) -> DataFrame:
    """Run one daily load on a lake seeded with the raw history, and return each station's window and cursor."""
    lake = _create_lake_with_cursors(spark, data_dir)
    network = read_network(spark, data_dir)
    lake.table(RAW).replace(
        read_current_readings(spark, data_dir, lake.table(RAW).layout), is_laid_out=True
    )
    daily.run_daily(lake, _create_record_feed(spark, data_dir), network, today)
    saved_cursors = cursors.resolve_cursors(
        network.stations, lake.cursors.read(), today
    )
    runs = lake.run_log.read().join(
        saved_cursors.withColumnRenamed("cursor_date", "saved_cursor"), "station_id"
    )
    return runs.select(
        "station_id",
        "start_date",
        "end_date",
        "loaded_rows",
        "stored_rows",
        "saved_cursor",
    )


def backfill_until_current(
    spark: SparkSession, data_dir: str, today: date = AS_OF_DATE
) -> DataFrame:
    """Backfill an empty lake in ten-year windows, and return one row per station and run."""
    lake = _create_lake_with_cursors(spark, data_dir)
    daily.backfill(
        lake,
        _create_record_feed(spark, data_dir, many_runs=True),
        read_network(spark, data_dir),
        today,
    )
    runs = run_log.numbered_runs(lake)
    return runs.select(
        "station_id", "run_no", "start_date", "end_date", "loaded_days", "stored_days"
    )


def restart_after_stop(
    spark: SparkSession, data_dir: str, today: date = AS_OF_DATE
) -> DataFrame:
    """Simulate a failure after a daily load's first table write, rerun the load, and return the raw table.

    If the load windows have no readings, the first attempt writes no table and fails just before committing cursors.
    """

    def raise_failure(*written_specs: TableSpec) -> None:
        raise SimulatedFailure

    lake = _create_lake_with_cursors(spark, data_dir)
    network = read_network(spark, data_dir)
    with suppress(SimulatedFailure):
        daily.run_daily(
            lake,
            _create_record_feed(spark, data_dir),
            network,
            today,
            on_written=raise_failure,
            before_commit=raise_failure,
        )
    reopened_lake = Lake(spark, lake.root)
    daily.run_daily(reopened_lake, _create_record_feed(spark, data_dir), network, today)
    return reopened_lake.read(RAW)


def daily_csv_tables(
    spark: SparkSession, data_dir: str, today: date = AS_OF_DATE
) -> DataFrame:
    """Run the daily load for ``today`` and the next day on an empty lake, and count CSV rows per station and table."""
    lake = _create_lake_with_cursors(spark, data_dir)
    network = read_network(spark, data_dir)
    feed = _create_record_feed(spark, data_dir)
    for run_date in (today, today + timedelta(days=1)):
        daily.run_daily(lake, feed, network, run_date)
    csv_rows = union_all(
        lake.read_csv(spec).select("station_id", lit(spec.name).alias("table_name"))
        for spec in TABLES
    )
    # Daily loads never write a null station_id, so any null is an empty string lost in the CSV round trip.
    return (
        csv_rows.fillna("")
        .groupBy("station_id", "table_name")
        .agg(count("*").alias("row_count"))
    )


def cursor_status(
    spark: SparkSession, data_dir: str, today: date = AS_OF_DATE
) -> DataFrame:
    """Return each station's high-water mark, lag in days, and next run type."""
    date_ranges = get_station_date_ranges(read_table(spark, data_dir, "readings"))
    return (
        _read_cursors(spark, data_dir, today)
        .join(date_ranges, "station_id", "left")
        .select(
            "station_id",
            "status",
            "cursor_date",
            cursors.days_behind(today).alias("days_behind"),
            col("last_date").alias("last_reading_date"),
        )
    )


def load_windows(
    spark: SparkSession, data_dir: str, today: date = AS_OF_DATE
) -> DataFrame:
    """Return each station's window for the next daily load, as a dry run."""
    return cursors.plan_next_windows(_read_cursors(spark, data_dir, today), today)


def _read_cursors(spark: SparkSession, data_dir: str, today: date) -> DataFrame:
    saved_cursors = read_table(spark, data_dir, "cursor_files")
    return cursors.resolve_cursors(
        read_table(spark, data_dir, "stations"), saved_cursors, today
    )


def _create_lake_with_cursors(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake(spark, scratch_folder(spark, "lake"))
    lake.cursors.replace(read_table(spark, data_dir, "cursor_files"))
    return lake


def _create_record_feed(
    spark: SparkSession, data_dir: str, many_runs: bool = False
) -> RecordFeed:
    return RecordFeed(read_table(spark, data_dir, "daily_records"), many_runs)
