"""Ingestion queries that turn raw API responses into typed readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.operators import pages, records, selection
from skyledger.operators.paging import PagedFetches
from skyledger.operators.refetch import find_refetch_windows
from skyledger.plans.merging import quarantine_rejects
from skyledger.session import durable, scratch_folder
from skyledger.sinks.exports import write_snapshot
from skyledger.sinks.lake import Lake
from skyledger.sources.service import build_requests
from skyledger.sources.tables import read_table


def paged_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each request's pagination against the recorded responses and return its fetch status.

    Also writes the raw records of complete fetches. To record live responses, see ``sources.service``.
    """
    fetches = PagedFetches(
        read_table(spark, data_dir, "fetch_requests"),
        read_table(spark, data_dir, "api_pages"),
    )
    write_snapshot(
        fetches.delivered_records(), f"{scratch_folder(spark, 'fetch')}/records"
    )
    return fetches.outcomes()


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fewest date windows covering the gaps left by incomplete fetches, and write them as new requests."""
    requests = read_table(spark, data_dir, "fetch_requests")
    refetch_windows = durable(
        find_refetch_windows(
            requests,
            PagedFetches(requests, read_table(spark, data_dir, "api_pages")).outcomes(),
        )
    )
    write_snapshot(
        build_requests(refetch_windows, col("data_types")),
        f"{scratch_folder(spark, 'plan')}/fetch_requests.parquet",
    )
    return refetch_windows


def bounded_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical readings that match each request's stations, datatypes and date range."""
    requests = read_table(spark, data_dir, "fetch_requests")
    return selection.get_requested_readings(
        requests, read_table(spark, data_dir, "readings")
    )


def parse_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid pages into readings in standard units, each with its page ID and position.

    To read a directory of JSON files instead of the pages table, see ``sources.landed``.
    """
    return pages.extract_page_readings(_entries(spark, data_dir))


def quarantine_bad_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid pages and records with their rejection reason, so that they can be refetched."""
    quarantine = Lake(spark, scratch_folder(spark, "lake")).rejected_pages
    quarantine_rejects(
        quarantine,
        pages.get_rejected_entries(
            pages.explode_pages(read_table(spark, data_dir, "api_pages"))
        ),
    )
    return quarantine.read()


def feed_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every measurement key in the feed to detect new datatypes and values that parse to null."""
    return pages.profile_measurement_keys(_entries(spark, data_dir))


def unpivot_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each wide station-day record into one typed reading per measurement."""
    return records.unpivot(read_table(spark, data_dir, "daily_records").distinct())


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.explode_pages(
        pages.deduplicate_pages(read_table(spark, data_dir, "api_pages"))
    )
