"""Streaming jobs that monitor extreme readings, daily ingestion and API responses."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyledger import schemas
from skyledger.batch import Batch
from skyledger.functions.dates import utc_date
from skyledger.operators.arrivals import daily_arrivals, find_overdue_requests
from skyledger.operators.dedup import drop_null_dates
from skyledger.operators.events import detect_events
from skyledger.operators.pages import HTTP_OK
from skyledger.schemas import READING_KEY
from skyledger.session import durable, run_concurrently
from skyledger.sinks.keyed import KeyedTable
from skyledger.sources.service import TIMEOUT_SECONDS
from skyledger.streaming.job import StreamJob


class AlertLogJob(StreamJob):
    """Append one alert per distinct extreme value of each reading. Alerts are never retracted."""

    @cached_property
    def alerts(self) -> KeyedTable:
        return self._table(
            "alerts", schemas.EVENT_SCHEMA, [*READING_KEY, "value"], "date"
        )

    def narrow(self, stream: DataFrame) -> DataFrame:
        return detect_events(
            drop_null_dates(stream).select(*READING_KEY, "value"), self.rules
        )

    def apply(self, batch_df: DataFrame) -> None:
        self.alerts.insert_new(batch_df)

    def result(self) -> DataFrame:
        return self.alerts.read()


class IngestionMonitor(StreamJob):
    """Maintain ingestion metrics per load day. Ingested rows are stored so later duplicates are not counted."""

    @cached_property
    def deliveries(self) -> KeyedTable:
        schema = "load_day date, ingest_seq bigint, station_id string, date date, value double"
        return self._table("deliveries", schema, ["load_day", "ingest_seq"], "load_day")

    @cached_property
    def figures(self) -> KeyedTable:
        schema = (
            "load_day date, arrivals bigint, station_count bigint, "
            "late_rows bigint, undated_rows bigint, null_values bigint"
        )
        return self._table("daily_arrivals", schema, ["load_day"])

    def narrow(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            utc_date("loaded_at").alias("load_day"),
            "ingest_seq",
            "station_id",
            "date",
            "value",
        )

    def apply(self, batch_df: DataFrame) -> None:
        self.deliveries.insert_new(batch_df)
        affected_days = Batch.of(batch_df.select("load_day").distinct())
        self.figures.replace_keys(
            affected_days, daily_arrivals(self.deliveries.matching(affected_days))
        )

    def result(self) -> DataFrame:
        return self.figures.read()


class RequestTimeoutMonitor(StreamJob):
    """Maintain a report of requests whose first page timed out. Expects the stream returned by ``traffic``.

    A response may arrive before its request, so both are stored and each micro-batch's request IDs are rechecked.
    """

    timeout_seconds = TIMEOUT_SECONDS

    @cached_property
    def requests(self) -> KeyedTable:
        return self._table(
            "requests", "request_id bigint, requested_at timestamp", ["request_id"]
        )

    @cached_property
    def answers(self) -> KeyedTable:
        return self._table(
            "answers",
            "request_id bigint, fetched_at timestamp",
            ["request_id", "fetched_at"],
        )

    @cached_property
    def report(self) -> KeyedTable:
        return self._table(
            "overdue",
            "request_id bigint, status string, delay_ms bigint",
            ["request_id"],
        )

    @staticmethod
    def traffic(requests_df: DataFrame, pages_df: DataFrame) -> DataFrame:
        """Union the streams of requests and successful first pages so that one checkpoint covers both."""
        first_pages_df = pages_df.filter(
            (col("page_offset") == 0) & (col("http_status") == HTTP_OK)
        )
        responses_df = first_pages_df.select("request_id", "fetched_at")
        return requests_df.select("request_id", "requested_at").unionByName(
            responses_df, allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame) -> None:
        traffic_df = durable(batch_df.distinct())
        run_concurrently(
            self.spark,
            [
                lambda: self.requests.insert_new(
                    traffic_df.drop("fetched_at").dropna()
                ),
                lambda: self.answers.insert_new(
                    traffic_df.drop("requested_at").dropna()
                ),
            ],
        )
        affected_ids = Batch.of(traffic_df.select("request_id").distinct())
        requests_df = self.requests.matching(affected_ids)
        responses_df = self.answers.matching(affected_ids)
        self.report.replace_keys(
            affected_ids,
            find_overdue_requests(requests_df, responses_df, self.timeout_seconds),
        )

    def result(self) -> DataFrame:
        return self.report.read()
