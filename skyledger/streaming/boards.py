"""Streaming jobs over the readings log that incrementally maintain derived tables, matching a full rebuild."""

from abc import abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, date_sub

from skyledger import schemas
from skyledger.batch import Batch
from skyledger.functions.dates import decade, season
from skyledger.functions.thresholds import has_rule, is_extreme
from skyledger.operators.dedup import (
    drop_null_dates,
    keep_last,
    upsert_rows,
    drop_null_values,
)
from skyledger.operators.episodes import open_streaks
from skyledger.operators.events import detect_events
from skyledger.operators.reports import count_events
from skyledger.plans.refresh import update_signals
from skyledger.schemas import READING_SCHEMA, READING_KEY, SERIES_KEY
from skyledger.sinks.keyed import KeyedTable
from skyledger.streaming.job import StreamJob


class CurrentReadingsJob(StreamJob):
    """Base job that stores the latest version of each reading. Subclasses recompute what a micro-batch affects.

    Recomputing from the stored readings, instead of applying deltas, makes replays idempotent.
    """

    @cached_property
    def current(self) -> KeyedTable:
        return self._table(
            "current_readings",
            f"{READING_SCHEMA}, ingest_seq bigint",
            READING_KEY,
            "date",
        )

    def narrow(self, stream: DataFrame) -> DataFrame:
        return drop_null_dates(stream).select(*READING_KEY, "value", "ingest_seq")

    def apply(self, batch_df: DataFrame) -> None:
        updates = Batch.of(
            keep_last(
                batch_df, READING_KEY, "ingest_seq", gathering=self.current.layout
            )
        ).as_laid_out()
        if updates.count:
            self.current.upsert_newest(updates, "ingest_seq")
            self.refresh(updates)

    @abstractmethod
    def refresh(self, updates: Batch) -> None:
        """Recompute results that depend on the keys in ``updates``. A newer stored row may supersede an update."""


class SignalTableJob(CurrentReadingsJob):
    """Keep the signal table up to date."""

    @cached_property
    def signals(self) -> KeyedTable:
        return self._table(
            "weather_signals", schemas.SIGNAL_SCHEMA, READING_KEY, "date"
        )

    def refresh(self, updates: Batch) -> None:
        changed_df = (
            self.current.matching(updates)
            if self.signals.exists()
            else self.current.snapshot()
        )
        update_signals(self.signals, changed_df, self.rules)

    def result(self) -> DataFrame:
        return self.signals.read()


class DashboardCountsJob(CurrentReadingsJob):
    """Maintain event counts by decade, season and datatype. Only the dates in a micro-batch are recounted."""

    @cached_property
    def daily_counts(self) -> KeyedTable:
        return self._table(
            "daily_counts",
            "date date, datatype string, event_count bigint",
            ["date", "datatype"],
        )

    @cached_property
    def counts(self) -> KeyedTable:
        schema = "decade int, season string, datatype string, event_count bigint"
        return self._table("event_counts", schema, ["decade", "season", "datatype"])

    def narrow(self, stream: DataFrame) -> DataFrame:
        return super().narrow(stream).filter(has_rule(self.rules))

    def refresh(self, updates: Batch) -> None:
        affected_days = Batch.of(updates.rows.select("date", "datatype").distinct())
        events_df = detect_events(self.current.matching(affected_days), self.rules)
        self.daily_counts.replace_keys(
            affected_days, count_events(events_df, "date", "datatype")
        )
        group_columns = [
            decade("date").alias("decade"),
            season("date").alias("season"),
            "datatype",
        ]
        self.counts.replace(
            self.daily_counts.read()
            .groupBy(*group_columns)
            .agg(F.sum("event_count").alias("event_count"))
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class ExtremeStreakJob(CurrentReadingsJob):
    """Maintain the latest value and current extreme streak length of each monitored series.

    Readings before a series' latest non-extreme value cannot affect its streak, and the streak table gives that
    value's approximate date, so each micro-batch rereads only a lookback window from there. A series' full
    history is read only if that window no longer contains a non-extreme value.
    """

    margin_days = 31

    @cached_property
    def board(self) -> KeyedTable:
        schema = (
            "station_id string, datatype string, "
            "latest_date date, latest_value double, consecutive_days int, streak_start date"
        )
        return self._table("open_streaks", schema, SERIES_KEY)

    def narrow(self, stream: DataFrame) -> DataFrame:
        return super().narrow(stream).filter(has_rule(self.rules))

    def refresh(self, updates: Batch) -> None:
        lookback_start = date_sub(
            coalesce("streak_start", "latest_date"), self.margin_days
        ).alias("since")
        previous_streaks_df = (
            updates.rows.select(*SERIES_KEY)
            .distinct()
            .join(self.board.read(), SERIES_KEY, "left")
        )
        affected_series = Batch.of(
            previous_streaks_df.select(*SERIES_KEY, lookback_start)
        )
        recent_df = drop_null_values(self.current.since(affected_series)).drop("since")
        bounded_series_df = (
            recent_df.filter(~is_extreme(self.rules)).select(*SERIES_KEY).distinct()
        )
        full_scan_series = Batch.of(
            affected_series.rows.dropna().join(
                bounded_series_df, SERIES_KEY, "left_anti"
            )
        )
        readings_df = upsert_rows(
            recent_df,
            drop_null_values(self.current.matching(full_scan_series)),
            SERIES_KEY,
            full_scan_series.lookup(*SERIES_KEY),
        )
        self.board.replace_keys(affected_series, open_streaks(readings_df, self.rules))

    def result(self) -> DataFrame:
        return self.board.read()
