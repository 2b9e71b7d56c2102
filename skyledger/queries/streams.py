"""Streaming queries. Each runs its job until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.queries.inputs import read_network, read_history_batch
from skyledger.session import scratch_folder
from skyledger.sinks.lake import Lake
from skyledger.sources.tables import stream_table
from skyledger.streaming.boards import (
    DashboardCountsJob,
    SignalTableJob,
    ExtremeStreakJob,
)
from skyledger.streaming.loads import CorrectionMerger, LakeLoader, PageLoader
from skyledger.streaming.monitors import (
    AlertLogJob,
    IngestionMonitor,
    RequestTimeoutMonitor,
)


def stream_load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert readings from incoming JSON pages into a keyed raw table."""
    return PageLoader(spark, _create_stream_folder(spark)).catch_up(
        stream_table(spark, data_dir, "api_pages")
    )


def stream_load_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update all six lake tables from incoming pages and return the fact table."""
    job = LakeLoader(
        Lake(spark, scratch_folder(spark, "lake")), read_network(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "api_pages"))


def stream_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a table with the flagged history, then upsert streamed readings and corrections, however late."""
    job = CorrectionMerger(spark, _create_stream_folder(spark))
    job.seed(read_history_batch(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "reading_updates"))


def stream_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the signal table as readings arrive, matching the result of a full rebuild."""
    return SignalTableJob(spark, _create_stream_folder(spark)).catch_up(
        stream_table(spark, data_dir, "readings")
    )


def stream_extreme_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each extreme reading on arrival, deduplicating repeated deliveries."""
    return AlertLogJob(spark, _create_stream_folder(spark)).catch_up(
        stream_table(spark, data_dir, "readings")
    )


def stream_dashboard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the dashboard's event counts, retracting events that are later corrected."""
    return DashboardCountsJob(spark, _create_stream_folder(spark)).catch_up(
        stream_table(spark, data_dir, "readings")
    )


def stream_open_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest value and current extreme streak of each series that has a threshold rule."""
    return ExtremeStreakJob(spark, _create_stream_folder(spark)).catch_up(
        stream_table(spark, data_dir, "readings")
    )


def stream_arrival_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily ingestion counts: rows, distinct stations, late rows, null dates and null values."""
    return IngestionMonitor(spark, _create_stream_folder(spark)).catch_up(
        stream_table(spark, data_dir, "readings")
    )


def stream_unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the request and response streams and report requests that timed out."""
    requests = stream_table(spark, data_dir, "fetch_requests")
    pages = stream_table(spark, data_dir, "api_pages")
    return RequestTimeoutMonitor(spark, _create_stream_folder(spark)).catch_up(
        RequestTimeoutMonitor.traffic(requests, pages)
    )


def _create_stream_folder(spark: SparkSession) -> str:
    return scratch_folder(spark, "stream")
