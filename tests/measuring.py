"""Collect Spark job and I/O metrics for a block of code, using an event log scoped to that block."""

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class WorkloadMetrics:
    jobs: int = 0
    rows_read: int = 0
    rows_shuffled: int = 0
    rows_written: int = 0
    bytes_shuffled: int = 0

    def add(self, event: dict) -> None:
        self.jobs += event["Event"] == "SparkListenerJobStart"
        if task_metrics := event.get("Task Metrics"):
            self.rows_read += task_metrics["Input Metrics"]["Records Read"]
            self.rows_shuffled += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            self.rows_written += task_metrics["Output Metrics"]["Records Written"]
            self.bytes_shuffled += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]


@contextmanager
def measured_work(spark: SparkSession) -> Iterator[WorkloadMetrics]:
    """Yield a ``WorkloadMetrics`` that is populated when the block exits."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    log_dir = Path(tempfile.mkdtemp(prefix="events-"))
    metrics = WorkloadMetrics()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "block", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    with (log_dir / "block").open(encoding="utf-8") as event_log:
        for line in event_log:
            metrics.add(json.loads(line))
