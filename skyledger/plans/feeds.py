"""Input feeds for the daily load: a table of wide records, or the paginated web service."""

from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from skyledger.batch import Batch
from skyledger.operators.pages import (
    get_latest_page_readings,
    get_rejected_entries,
    explode_pages,
)
from skyledger.operators.paging import PagedFetches
from skyledger.operators.records import (
    get_latest_record_readings,
    rejected_records,
    get_record_readings_in_windows,
)
from skyledger.operators.selection import filter_to_load_windows
from skyledger.plans.merging import quarantine_rejects
from skyledger.schemas import READING_KEY
from skyledger.session import durable, run_concurrently, scratch_folder
from skyledger.sinks.lake import Lake
from skyledger.sources.service import (
    PAGE_SIZE,
    RateLimitConfig,
    Service,
    land_pages,
    build_requests,
)


@dataclass(frozen=True)
class FeedResult:
    """The fully fetched ``windows``, their ``readings`` (deduplicated by key), and the quarantined row count."""

    windows: Batch
    readings: Batch
    rejected_rows: int


class Feed(Protocol):
    """A source of readings for given stations and date windows."""

    def deliver(self, lake: Lake, windows: Batch) -> FeedResult:
        """Fetch the readings for ``windows`` and write invalid input to the lake's quarantine."""


class RecordFeed:
    """Feed backed by a table of wide station-day records.

    Invalid records belong to no window, so they are quarantined once per lake. By default, each run parses only the
    records in its windows. With ``many_runs``, as in a backfill, the whole feed is parsed once and checkpointed.
    """

    def __init__(self, records: DataFrame, many_runs: bool = False):
        self._records = records
        self._parsed = (
            durable(get_latest_record_readings(records)) if many_runs else None
        )
        self._rejected: dict[str, int] = {}

    def deliver(self, lake: Lake, windows: Batch) -> FeedResult:
        tasks = partial(self._readings, windows), partial(self._screen, lake)
        return FeedResult(windows, *run_concurrently(lake.spark, tasks))

    def _readings(self, windows: Batch) -> Batch:
        if self._parsed is None:
            return Batch.of(get_record_readings_in_windows(self._records, windows))
        return Batch.of(filter_to_load_windows(self._parsed, windows.lookup("*")))

    def _screen(self, lake: Lake) -> int:
        if lake.root not in self._rejected:
            self._rejected[lake.root] = quarantine_rejects(
                lake.rejected_records, rejected_records(self._records)
            )
        return self._rejected[lake.root]


@dataclass(frozen=True)
class ServiceFeed:
    """Feed backed by the paginated web service. Windows whose fetch fails are omitted, so the next run retries them."""

    service: Service
    pacing: RateLimitConfig = RateLimitConfig()
    data_types: str | None = None
    page_size: int = PAGE_SIZE

    def deliver(self, lake: Lake, windows: Batch) -> FeedResult:
        requests = build_requests(windows.rows, self.data_types, self.page_size)
        pages = land_pages(
            requests, self.service, scratch_folder(lake.spark, "landing"), self.pacing
        )
        fetches = PagedFetches(requests, pages)
        completed_requests = requests.join(
            fetches.outcomes().filter(col("status") == "complete"),
            "request_id",
            "left_semi",
        )
        fetched_windows = Batch.of(
            completed_requests.select(
                explode("station_ids").alias("station_id"), "start_date", "end_date"
            )
        )
        readings = get_latest_page_readings(
            explode_pages(fetches.delivered_pages())
        ).select(*READING_KEY, "value")
        rejected_count = quarantine_rejects(
            lake.rejected_pages, get_rejected_entries(explode_pages(fetches.pages))
        )
        return FeedResult(
            fetched_windows,
            Batch.of(filter_to_load_windows(readings, fetched_windows.lookup("*"))),
            rejected_count,
        )
