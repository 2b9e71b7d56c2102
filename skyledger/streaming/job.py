"""Base class for the streaming jobs.

A correction may arrive decades after its reading, so no watermark could ever evict state. The jobs therefore
keep their state in keyed Parquet tables instead of the executors' state stores. Spark's checkpoint records the
files in each micro-batch and replays an unfinished micro-batch after a restart. Applying a micro-batch is
idempotent, so input is neither lost nor duplicated, and arrival order does not matter.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger.rules import DEFAULT_RULES, Rules
from skyledger.sinks.keyed import KeyedTable


class StreamJob(ABC):
    """A job that stores its tables and checkpoint under ``base_dir``. Restart with the same directory to resume.

    ``keep_changes`` limits how many superseded versions of its own files the job retains; see ``TableFolder``.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        rules: Rules = DEFAULT_RULES,
        keep_changes: int | None = None,
    ):
        self.spark = spark
        self.folder = str(base_dir).rstrip("/")
        self.rules = rules
        self.keep_changes = keep_changes

    def narrow(self, stream: DataFrame) -> DataFrame:
        """Select the rows and columns the job needs. Applied to the stream to allow pushdown to the file scan."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Update the stored tables with one micro-batch of the stream returned by ``narrow``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has stored so far."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``. Without one, stop once caught up."""
        writer = self.narrow(stream).writeStream.foreachBatch(
            lambda batch_df, _: self.apply(batch_df)
        )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def _table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str],
        date_column: str | None = None,
    ) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.folder}/{name}",
            schema,
            keys,
            date_column,
            keep_changes=self.keep_changes,
        )
