"""Streaming jobs that upsert readings into a keyed table."""

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from skyledger import schemas
from skyledger.batch import Batch
from skyledger.operators.dedup import drop_null_dates, keep_last
from skyledger.operators.events import flag_extremes
from skyledger.operators.pages import (
    get_latest_page_readings,
    parse_and_checkpoint_pages,
    get_rejected_entries,
    explode_pages,
)
from skyledger.operators.star import StationNetwork
from skyledger.plans.loading import merge_readings
from skyledger.plans.merging import quarantine_rejects, quarantine_undated_rows
from skyledger.rules import DEFAULT_RULES, Rules
from skyledger.schemas import READING_SCHEMA, READING_KEY
from skyledger.session import run_concurrently
from skyledger.sinks.keyed import KeyedTable, repartition_for_write
from skyledger.sinks.lake import FACTS, Lake
from skyledger.streaming.job import StreamJob


class PageLoader(StreamJob):
    """Ingest API pages. Each reading stores its page ID and position, so a late, older page cannot overwrite it."""

    @cached_property
    def raw(self) -> KeyedTable:
        return self._table(
            "weather_data",
            f"{READING_SCHEMA}, page_id bigint, position int",
            READING_KEY,
            "date",
        )

    @cached_property
    def quarantine(self) -> KeyedTable:
        return self._table(
            "rejected_pages", schemas.REJECTED_PAGE_SCHEMA, ["page_id", "position"]
        )

    def narrow(self, stream: DataFrame) -> DataFrame:
        return stream.select("page_id", "http_status", "body")

    def apply(self, batch_df: DataFrame) -> None:
        entries_df = explode_pages(parse_and_checkpoint_pages(batch_df))
        run_concurrently(
            self.spark,
            [
                lambda: self.merge(get_latest_page_readings(entries_df)),
                lambda: quarantine_rejects(
                    self.quarantine, get_rejected_entries(entries_df)
                ),
            ],
        )

    def merge(self, latest_df: DataFrame) -> None:
        """Upsert a micro-batch's latest reading for each key, unless a newer one is already stored."""
        self.raw.upsert_newest(latest_df, "page_id", "position")

    def result(self) -> DataFrame:
        return self.raw.read().drop("position")


class LakeLoader(PageLoader):
    """Ingest API pages and propagate each micro-batch to all six lake tables and their CSV copies."""

    def __init__(
        self, lake: Lake, network: StationNetwork, rules: Rules = DEFAULT_RULES
    ):
        super().__init__(
            lake.spark, f"{lake.root}/metadata/page_stream", rules, lake.keep_changes
        )
        self.lake = lake
        self.network = network

    @cached_property
    def quarantine(self) -> KeyedTable:
        return self.lake.rejected_pages

    def merge(self, latest_df: DataFrame) -> None:
        is_initial_load = not self.raw.exists()
        updates = (
            repartition_for_write(latest_df) if is_initial_load else Batch.of(latest_df)
        )
        self.raw.upsert_newest(updates, "page_id", "position")
        current_df = (
            updates if is_initial_load else self.raw.matching(updates)
        ).select(*READING_KEY, "value")
        merge_readings(
            self.lake, current_df, self.network, self.rules, copy_to_csv=True
        )

    def result(self) -> DataFrame:
        return self.lake.read(FACTS)


class CorrectionMerger(StreamJob):
    """Upsert new readings and corrections of any age into flagged observations. The highest ``update_seq`` wins."""

    @cached_property
    def observations(self) -> KeyedTable:
        return self._table(
            "observations",
            f"{READING_SCHEMA}, is_extreme boolean, update_seq bigint",
            READING_KEY,
            "date",
        )

    @cached_property
    def quarantine(self) -> KeyedTable:
        return self._table(
            "undated_updates", schemas.INPUT_SCHEMAS["reading_updates"], ["update_seq"]
        )

    def seed(self, readings: DataFrame | Batch) -> None:
        """Load the history that updates apply to. Reseeding only inserts new keys; existing rows are unchanged."""
        history = Batch.of(readings)
        flagged_df = flag_extremes(history.rows, self.rules).withColumn(
            "update_seq", lit(None).cast("bigint")
        )
        self.observations.upsert_newest(replace(history, rows=flagged_df), "update_seq")

    def apply(self, batch_df: DataFrame) -> None:
        latest_df = keep_last(
            drop_null_dates(batch_df).select(*READING_KEY, "value", "update_seq"),
            READING_KEY,
            "update_seq",
        )
        run_concurrently(
            self.spark,
            [
                lambda: self.observations.upsert_newest(
                    flag_extremes(latest_df, self.rules), "update_seq"
                ),
                lambda: quarantine_undated_rows(self.quarantine, batch_df),
            ],
        )

    def result(self) -> DataFrame:
        return self.observations.read()
