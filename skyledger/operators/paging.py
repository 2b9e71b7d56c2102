"""Match paginated requests to their landed pages and classify each fetch as complete, failed or missing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    expr,
    lit,
    min_by,
    posexplode_outer,
    when,
)

from skyledger.batch import Batch
from skyledger.operators.dedup import keep_last
from skyledger.operators.pages import deduplicate_pages, parse_and_checkpoint_pages
from skyledger.session import durable


class PagedFetches:
    """Requests to the paginated API, matched with their responses.

    Each request is read from offset 0 in steps of ``page_limit``, using the latest page at each offset as the
    response. Pagination stops at the first offset without a full, valid page.
    """

    def __init__(self, requests: DataFrame, pages: DataFrame):
        self._requests = requests.select("request_id", col("page_limit").cast("bigint"))
        self.pages = parse_and_checkpoint_pages(deduplicate_pages(pages))
        # Pagination only needs each page's size, so drop the records before shuffling.
        size = array_size("records").alias("size")
        page_sizes = self.pages.select(
            "request_id", col("page_offset").cast("bigint"), "page_id", size
        )
        latest_pages = keep_last(
            page_sizes, ["request_id", "page_offset"], "page_id"
        ).join(self._requests, "request_id")
        offset = col("page_offset")
        self._answers = durable(
            latest_pages.filter((offset >= 0) & (offset % col("page_limit") == 0))
        )
        self._stops = durable(self._find_stops())

    def outcomes(self) -> DataFrame:
        """Return one row per request with ``status``, ``last_offset``, ``page_count`` and ``record_count``.

        The status is ``complete`` if pagination stopped at a short page, ``failed`` if it stopped at an invalid
        page, and ``missing`` if a response never arrived. Failed and missing fetches have a record count of 0.
        """
        record_counts = (
            self._delivered()
            .groupBy("request_id")
            .agg(F.sum("size").alias("record_count"))
        )
        return self._stops.join(record_counts, "request_id", "left").fillna(
            0, ["record_count"]
        )

    def delivered_pages(self) -> DataFrame:
        """Return the parsed, deduplicated pages that make up the complete fetches."""
        excluded_ids = Batch.of(
            self.pages.select("page_id").join(self._delivered(), "page_id", "left_anti")
        )
        return self.pages.join(excluded_ids.lookup("page_id"), "page_id", "left_anti")

    def delivered_records(self) -> DataFrame:
        """Return the raw records of the complete fetches, each with its request, page and position."""
        records = posexplode_outer("records").alias("position", "record")
        entries = self.delivered_pages().select(
            "request_id", "page_id", "page_offset", records
        )
        return entries.filter(col("position").isNotNull())

    def _find_stops(self) -> DataFrame:
        """Find each request's last offset, using aggregations instead of windows so long requests spread over tasks.

        Offset 0 is always expected, as is the offset after each full page. The lowest expected offset without a
        full page is where a sequential reader would stop.
        """
        is_full = coalesce(col("size") >= col("page_limit"), lit(False))
        first_offsets = self._requests.withColumn("page_offset", lit(0))
        next_offsets = self._answers.filter(is_full).select(
            "request_id",
            "page_limit",
            (col("page_offset") + col("page_limit")).alias("page_offset"),
        )
        responses = self._answers.drop("page_limit")
        expected_pages = first_offsets.unionByName(next_offsets).join(
            responses, ["request_id", "page_offset"], "left"
        )

        def value_at_last_offset(name: str) -> Column:
            return min_by(name, "page_offset").alias(name)

        last_offset = F.min("page_offset").alias("last_offset")
        last_pages = expected_pages.filter(~is_full).groupBy("request_id", "page_limit")
        last_pages = last_pages.agg(
            last_offset, value_at_last_offset("page_id"), value_at_last_offset("size")
        )
        is_complete = col("size").isNotNull()
        status = (
            when(is_complete, "complete")
            .when(col("page_id").isNotNull(), "failed")
            .otherwise("missing")
        )
        page_count = expr("last_offset div page_limit") + is_complete.cast("int")
        return last_pages.select(
            "request_id",
            status.alias("status"),
            "last_offset",
            page_count.alias("page_count"),
        )

    def _delivered(self) -> DataFrame:
        complete_requests = self._stops.filter(col("status") == "complete").select(
            "request_id", "last_offset"
        )
        return self._answers.join(complete_requests, "request_id").filter(
            col("page_offset") <= col("last_offset")
        )
