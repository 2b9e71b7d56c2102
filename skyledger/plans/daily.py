"""Daily incremental load and backfill: load each station's next date window, then advance its cursor.

Cursors are committed last, so a run that fails before the commit can be retried safely: it selects the same
windows, and the merge is idempotent.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skyledger.batch import Batch
from skyledger.operators.cursors import (
    build_advanced_cursors,
    days_behind,
    plan_next_windows,
    resolve_cursors,
)
from skyledger.operators.dedup import upsert_rows
from skyledger.operators.star import StationNetwork
from skyledger.plans.feeds import Feed
from skyledger.plans.loading import (
    CsvCopy,
    Progress,
    batch_for,
    log_written,
    merge_derived,
    merge_raw,
)
from skyledger.plans.run_log import count_run, record_run
from skyledger.rules import DEFAULT_RULES, Rules
from skyledger.session import MAX_BROADCAST_ROWS, run_concurrently
from skyledger.sinks.lake import RAW, Lake

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """Summary of one run. ``unreadable_cursors`` lists the stations skipped because their cursor is corrupt."""

    advanced_stations: int
    failed_stations: int
    loaded_rows: int
    rejected_rows: int
    unreadable_cursors: DataFrame


def run_daily(
    lake: Lake,
    feed: Feed,
    network: StationNetwork,
    today: date,
    rules: Rules = DEFAULT_RULES,
    on_written: Progress = log_written,
    before_commit: Callable[[], None] = lambda: None,
) -> RunReport:
    """Load the next window for every station whose cursor is valid and no later than yesterday.

    Readings are merged into the six Parquet tables and appended to their CSV copies. ``on_written`` is called after
    each Parquet table is written. ``before_commit`` is called just before the cursors are saved, even if there was
    nothing to load.
    """

    def update_derived(batch: Batch, windows: Batch, is_first_load: bool) -> None:
        csv_copy = CsvCopy(f"{today}-{windows.digest()}", by_station=True)
        merge_derived(lake, batch, network, rules, csv_copy, is_first_load, on_written)

    _process_backlog(lake, network, rules, on_written)
    cursors = _load_cursors(lake, network, today)
    _report_corrupt_cursors(lake, cursors)
    return _run_load(
        lake,
        feed,
        cursors,
        Batch.of(plan_next_windows(cursors.rows, today)),
        on_written,
        update_derived,
        before_commit,
    )


def backfill(
    lake: Lake,
    feed: Feed,
    network: StationNetwork,
    today: date,
    rules: Rules = DEFAULT_RULES,
    on_written: Progress = log_written,
) -> list[RunReport]:
    """Load successive windows for each station until it has a run whose window ends yesterday.

    Each run starts from the saved cursors, so an interrupted backfill resumes where it stopped. Each run merges its
    window into the raw table. The five derived tables and the CSV copies are updated once, at the end, because any
    window can rescale the signals of earlier ones. The pending update is recorded in the lake's backlog up front,
    so the next backfill or daily run completes it after an interruption.
    """
    cursors = _load_cursors(lake, network, today)
    _report_corrupt_cursors(lake, cursors)
    run_end_dates = lake.run_log.read().select(
        "station_id", col("end_date").alias("cursor_date")
    )
    pending_cursors = cursors.rows.join(
        run_end_dates.filter(days_behind(today) == 0),
        run_end_dates.columns,
        "left_anti",
    )
    windows = Batch.of(plan_next_windows(pending_cursors, today))
    lake.backlog.insert_new(windows.rows)
    reports = []
    while windows.count:
        reports.append(_run_load(lake, feed, cursors, windows, on_written))
        if not reports[-1].advanced_stations:
            logger.error(
                "giving up on %d stations that the feed does not serve",
                reports[-1].failed_stations,
            )
            break
        cursors = _load_cursors(lake, network, today)
        windows = Batch.of(
            plan_next_windows(cursors.rows.filter(days_behind(today) > 0), today)
        )
    _process_backlog(lake, network, rules, on_written)
    return reports


def _load_cursors(lake: Lake, network: StationNetwork, today: date) -> Batch:
    return Batch.of(
        resolve_cursors(network.stations, lake.cursors.read(), today),
        unreadable=col("status") == "corrupt",
    )


def _get_corrupt_cursors(cursors: Batch) -> DataFrame:
    return cursors.rows.filter(col("status") == "corrupt").select("station_id")


def _report_corrupt_cursors(lake: Lake, cursors: Batch) -> None:
    if count := cursors.tallies["unreadable"]:
        lake.unreadable_cursors.replace(_get_corrupt_cursors(cursors))
        logger.warning(
            "leaving %d stations untouched; they are listed in %s",
            count,
            lake.unreadable_cursors.folder.path,
        )
    else:
        lake.unreadable_cursors.clear()


def _run_load(
    lake: Lake,
    feed: Feed,
    cursors: Batch,
    windows: Batch,
    on_written: Progress,
    update_derived: Callable[[Batch, Batch, bool], None] = lambda *_: None,
    before_commit: Callable[[], None] = lambda: None,
) -> RunReport:
    feed_result = feed.deliver(lake, windows)
    batch = batch_for(lake, feed_result.readings)
    fetched_windows = feed_result.windows
    tasks = [partial(count_run, lake, fetched_windows, batch)]
    if batch.count:
        is_first_load = merge_raw(lake, batch, on_written)
        tasks.append(partial(update_derived, batch, fetched_windows, is_first_load))
    log_entries, *_ = run_concurrently(lake.spark, tasks)
    record_run(lake, log_entries)
    before_commit()
    # Overwrite the whole table: a run advances nearly every cursor, so an incremental upsert would skip no files.
    lake.cursors.replace(
        upsert_rows(
            lake.cursors.read(),
            build_advanced_cursors(fetched_windows.rows),
            ["station_id"],
            fetched_windows.lookup("*"),
        )
    )
    logger.info(
        "loaded %d readings and advanced %d cursors", batch.count, fetched_windows.count
    )
    return RunReport(
        fetched_windows.count,
        windows.count - fetched_windows.count,
        batch.count,
        feed_result.rejected_rows,
        _get_corrupt_cursors(cursors),
    )


def _process_backlog(
    lake: Lake, network: StationNetwork, rules: Rules, on_written: Progress
) -> None:
    if not lake.backlog.exists():
        return
    start_dates = Batch.of(
        lake.backlog.read()
        .groupBy("station_id")
        .agg(F.min("start_date").alias("since"))
    )
    pending_readings = Batch.of(lake.table(RAW).since(start_dates).drop("since"))
    if start_dates.count <= MAX_BROADCAST_ROWS:
        pending_readings = pending_readings.as_laid_out()
    if pending_readings.count:
        merge_derived(
            lake,
            pending_readings,
            network,
            rules,
            CsvCopy(start_dates.digest(), by_station=True),
            on_written,
        )
    lake.backlog.clear()
