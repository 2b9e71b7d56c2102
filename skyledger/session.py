"""SparkSession setup, shared scratch storage, and helpers for reusing intermediate results."""

import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 1_000_000

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_split_config_lock = threading.Lock()
_split_override_sessions: list[SparkSession] = []

# These settings do not affect results, so the library also works with an externally created session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.windowExec.buffer.in.memory.threshold": "65536",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset when using ``spark-submit``."""
    builder = SparkSession.builder.appName("skyledger").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that ``spark.checkpoint.dir`` names, which every executor can reach.

    Only a local session may fall back to a temporary folder: on a cluster it would be lost with its machine.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="skyledger-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def durable(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` so that it survives executor loss and changes to its source tables."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Use small input splits while any thread is in this context, unless a split size is already configured.

    A reading takes a few bytes in Parquet but about 100 in memory, so a default split is too large for a task to sort.
    """
    with _split_config_lock:
        should_override = (
            spark in _split_override_sessions
            or spark.conf.get(_SPLIT_SETTING, None) is None
        )
        if should_override:
            spark.conf.set(_SPLIT_SETTING, "16m")
            _split_override_sessions.append(spark)
    try:
        yield
    finally:
        if should_override:
            with _split_config_lock:
                _split_override_sessions.remove(spark)
                if spark not in _split_override_sessions:
                    spark.conf.unset(_SPLIT_SETTING)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently so that straggler tasks do not leave executors idle.

    Waits for all actions to finish before raising the first error, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a narrow DataFrame is within the broadcast row limit."""
    return df.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it is within the row limit; otherwise return it unchanged."""
    should_broadcast = (
        is_broadcastable(df) if row_count is None else row_count <= MAX_BROADCAST_ROWS
    )
    return broadcast(df) if should_broadcast else df


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that the module does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def create_empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0")
