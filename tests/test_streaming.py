"""Check that streaming jobs match batch results regardless of batch boundaries, input order or restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from skyledger.queries import streams_sql
from skyledger.queries.inputs import read_current_readings
from skyledger.schemas import INPUT_SCHEMAS
from skyledger.sinks.folders import TableFolder
from skyledger.sinks.lake import EVENTS, SIGNALS
from skyledger.sources.landed import stream_landed_pages
from skyledger.sources.tables import stream_table
from skyledger.streaming.boards import (
    DashboardCountsJob,
    SignalTableJob,
    ExtremeStreakJob,
)
from skyledger.streaming.loads import CorrectionMerger, LakeLoader, PageLoader
from skyledger.streaming.monitors import (
    AlertLogJob,
    IngestionMonitor,
    RequestTimeoutMonitor,
)
from tests.awkward import make_arrow_table, generate_edge_case_tables
from tests.building import day, make_input_df, log, page, record, rows, make_series
from tests.comparing import assert_matches_sql
from tests.measuring import measured_work

JOBS = {
    PageLoader: (["api_pages"], streams_sql.STREAM_LOAD_PAGES),
    CorrectionMerger: (["reading_updates"], streams_sql.STREAM_LATE_CORRECTIONS),
    SignalTableJob: (["readings"], streams_sql.STREAM_SIGNALS),
    DashboardCountsJob: (["readings"], streams_sql.STREAM_DASHBOARD_COUNTS),
    ExtremeStreakJob: (["readings"], streams_sql.STREAM_OPEN_STREAKS),
    AlertLogJob: (["readings"], streams_sql.STREAM_EXTREME_ALERTS),
    IngestionMonitor: (["readings"], streams_sql.STREAM_ARRIVAL_MONITOR),
    RequestTimeoutMonitor: (
        ["fetch_requests", "api_pages"],
        streams_sql.STREAM_UNANSWERED_REQUESTS,
    ),
}


@pytest.mark.parametrize("job_type", JOBS)
def test_two_micro_batches_with_failure_and_restart_match_batch_result(
    spark, tmp_path, monkeypatch, job_type
):
    streamed_tables, reference_sql = JOBS[job_type]
    input_dir = tmp_path / "inputs"
    tables = generate_edge_case_tables()
    rng = random.Random(1)

    def write_input_file(name: str, records: list[tuple], file_stem: str) -> None:
        (input_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(INPUT_SCHEMAS[name], records),
            input_dir / f"{name}.parquet" / f"{file_stem}.parquet",
        )

    def run_job():
        streams = [stream_table(spark, input_dir, name) for name in streamed_tables]
        stream_df = (
            RequestTimeoutMonitor.traffic(*streams)
            if job_type is RequestTimeoutMonitor
            else streams[0]
        )
        return job_type(spark, tmp_path / "job").catch_up(stream_df)

    def swap_then_fail(folder, write, replaced, original_swap=TableFolder.swap):
        original_swap(folder, write, replaced)
        raise OSError("stopped after one write")

    for name, records in tables.items():
        rng.shuffle(records)
        write_input_file(
            name, records[::2] if name in streamed_tables else records, "first"
        )
    if job_type is CorrectionMerger:
        job_type(spark, tmp_path / "job").seed(read_current_readings(spark, input_dir))
    assert_matches_sql(run_job(), input_dir, reference_sql)

    for name in streamed_tables:
        write_input_file(name, tables[name][1::2], "second")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped after one write"
    ):
        patch.setattr(TableFolder, "swap", swap_then_fail)
        run_job()
    assert_matches_sql(run_job(), input_dir, reference_sql)


@pytest.mark.parametrize(
    "job_type", [SignalTableJob, DashboardCountsJob, ExtremeStreakJob]
)
def test_correction_to_null_retracts_derived_rows(spark, tmp_path, job_type):
    job = job_type(spark, tmp_path)
    log_df = log(*make_series([40]), *make_series([None]))
    job.apply(job.narrow(log_df.filter("ingest_seq = 0")))
    assert job.result().count() == 1
    job.apply(job.narrow(log_df.filter("ingest_seq = 1")))
    assert job.result().count() == 0


def test_backlog_is_processed_in_multiple_micro_batches_even_if_one_is_empty(
    spark, tmp_path
):
    log_df = log(*make_series([40, 41]), ("A", None, "TMAX", 50), *make_series([20]))
    for seq in (3, 2, 1, 0):
        log_df.filter(f"ingest_seq = {seq}").coalesce(1).write.parquet(
            f"{tmp_path}/readings.parquet", "append"
        )
    job = SignalTableJob(spark, tmp_path / "job")
    query = job.start(stream_table(spark, tmp_path, "readings", arrival_bytes=1))
    query.awaitTermination()
    assert len(query.recentProgress) == 4
    assert rows(job.result(), "value", "consecutive_days") == [(20, 0), (41, 1)]


def test_page_loader_loads_landed_files_and_quarantines_invalid_data(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "page-1.json").write_text(
        page(1, [record(1, TMAX="10"), record(2, None)])[-1]
    )
    # Simulate a page with truncated JSON.
    (landing_dir / "page-2.json").write_text('[{"DATE":')
    job = PageLoader(spark, tmp_path / "job")
    assert rows(job.catch_up(stream_landed_pages(spark, str(landing_dir)))) == [
        ("A", day(1), "TMAX", 1.0, 1)
    ]
    assert rows(job.quarantine.read(), "page_id", "reason") == [
        (1, "no_station"),
        (2, "bad_body"),
    ]
    (landing_dir / "unnumbered.json").write_text(page(3, [record(3, TMAX="10")])[-1])
    with pytest.raises(StreamingQueryException, match="no page number"):
        job.catch_up(stream_landed_pages(spark, str(landing_dir)))


def test_late_arriving_page_does_not_overwrite_newer_lake_data(lake, network):
    job = LakeLoader(lake, network)
    job.apply(make_input_df("api_pages", page(2, [record(2, TMAX="200")])))
    job.apply(
        make_input_df(
            "api_pages", page(1, [record(1, TMAX="400"), record(2, TMAX="410")])
        )
    )
    assert rows(job.result(), "date", "value", "is_extreme") == [
        (day(1), 40, True),
        (day(2), 20, False),
    ]
    assert rows(lake.read(SIGNALS), "date", "rolling_avg_7d") == [
        (day(1), 40),
        (day(2), 30),
    ]
    assert rows(lake.read(EVENTS), "date") == [(day(1),)]


def test_updates_with_null_date_are_quarantined_once(spark, tmp_path):
    job = CorrectionMerger(spark, tmp_path)
    for _ in range(2):
        job.apply(make_input_df("reading_updates", (7, "A", None, "TMAX", 1.0, None)))
    assert (
        rows(job.quarantine.read(), "update_seq") == [(7,)] and rows(job.result()) == []
    )


def test_streak_job_rescans_history_only_when_correction_affects_streak(
    spark, tmp_path
):
    job = ExtremeStreakJob(spark, tmp_path)
    history = make_series([20, *[40] * 2997, 20, 40])
    log_df = log(
        *history, *make_series([41], first_day=3001), *make_series([40], first_day=2999)
    )
    job.apply(job.narrow(log_df.filter("ingest_seq < 3000")))
    with measured_work(spark) as metrics:
        job.apply(job.narrow(log_df.filter("ingest_seq = 3000")))
    assert (
        rows(job.result(), "consecutive_days", "streak_start") == [(2, day(3000))]
        and metrics.rows_read < 1000
    )
    job.apply(job.narrow(log_df.filter("ingest_seq = 3001")))
    assert rows(job.result(), "consecutive_days", "streak_start") == [(3000, day(2))]
