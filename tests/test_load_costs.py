"""Tests that loads and merges stay within shuffle budgets and that large-table optimisations preserve results."""

import gzip

import pytest
from pyspark.sql.functions import udf

from skyledger import session
from skyledger.operators import gathering, sieve
from skyledger.operators.signals import derive_signals
from skyledger.operators.star import build_dim_date, build_facts
from skyledger.queries import (
    loads,
    loads_sql,
    marts,
    marts_sql,
    streams,
    streams_sql,
)
from skyledger.schemas import READING_KEY
from skyledger.sinks import keyed
from skyledger.sinks.lake import RAW
from skyledger.sources import station_files
from tests.awkward import write_tables
from tests.building import (
    NOON,
    list_data_files,
    day,
    make_df,
    page,
    readings,
    record,
    rows,
    make_series,
)
from tests.comparing import assert_matches_sql
from tests.measuring import measured_work

STATIONS = [f"S{i}" for i in range(20)]
NUM_DAYS = 800


@pytest.fixture(scope="module")
def history_dir(tmp_path_factory) -> str:
    """Write a readings log skewed by one hot key, plus an update batch of corrections, retractions and new days."""
    values = [36.0 + n % 7 if n % 50 < 2 else float(n % 30) for n in range(NUM_DAYS)]
    history = [
        row
        for station in STATIONS
        for row in make_series(values, station=station, first_day=-99)
    ]
    history += [
        ("S0", day(5), "TMAX", float(n % 40)) for n in range(1500)
    ] + make_series([None, 1.0], station="S1")
    updates = [
        row
        for station in STATIONS[:3]
        for row in make_series([50.0, None, *range(20)], "TMAX", station, 690)
    ]
    tables = {
        "readings": [(seq, *row, seq // 300, NOON) for seq, row in enumerate(history)],
        "reading_updates": [
            (seq, *row, "note")
            for seq, row in enumerate([*updates, ("S4", day(-90), "TMAX", 0.5)])
        ],
        "stations": [
            (station, location_id, "FIPS:07", None)
            for location_id, station in enumerate(STATIONS)
        ],
        "cursor_files": [
            (station, '{"last_run_date": "2025-12-01"}') for station in STATIONS
        ],
        "daily_records": [(1, "S2", "2025-12-05", "400", *[None] * 6)],
        "location_lookup": [("07", "North", "NO", "Upland")],
        "imperial_thresholds": [(1, "TMAX", 95.0, "F")],
    }
    return write_tables(tmp_path_factory.mktemp("history"), tables)


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    """Lower size thresholds and disable auto-broadcast so small tables exercise the large-table code paths."""
    monkeypatch.setattr(keyed, "ROWS_PER_FILE", 10_000)
    monkeypatch.setattr(gathering, "CROWDED_ROWS", 1200)
    monkeypatch.setattr(keyed, "FEW_KEYS", 2)
    monkeypatch.setattr(session, "MAX_BROADCAST_ROWS", len(STATIONS))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def moves_of(spark, history_dir):
    """Provide a function that checks a query against its reference SQL and returns rows shuffled per history row."""

    def measure_shuffle_ratio(query, sql: str) -> float:
        with measured_work(spark) as metrics:
            result_df = session.durable(query(spark, history_dir))
        assert_matches_sql(result_df, history_dir, sql)
        return metrics.rows_shuffled / (len(STATIONS) * NUM_DAYS)

    return measure_shuffle_ratio


def test_csv_exports_are_compressed(lake):
    lake.write_csv(RAW, readings(*make_series([1.5])), "first")
    contents = [
        gzip.decompress(file.read_bytes()).decode()
        for file in list_data_files(lake.path(RAW, "csv"))
    ]
    assert "station_id,date,datatype,value\nA,2024-01-01,TMAX,1.5\n" in contents
    assert rows(lake.read_csv(RAW)) == make_series([1.5])


def test_small_splits_restores_config_when_outermost_context_exits(spark):
    with session.small_splits(spark):
        with session.small_splits(spark):
            pass
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "16m"
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None


@pytest.mark.parametrize("slots", [1, 1_000_000])
def test_prefilters_have_no_false_negatives_even_when_saturated(monkeypatch, slots):
    monkeypatch.setattr(sieve, "SLOTS", slots)
    reading_rows = [
        row
        for station in "AB"
        for row in make_series([1.0] * 200, station=station, first_day=-19_800)
    ]
    for date_column in ("date", None):
        candidates, unmatched = map(
            rows,
            sieve.split_by_key_bitmap(
                readings(*reading_rows),
                readings(*reading_rows[::37]),
                READING_KEY,
                date_column,
            ),
        )
        assert (
            set(reading_rows[::37]) <= set(candidates)
            and unmatched
            and sorted(candidates + unmatched) == reading_rows
        )
    start_dates_df = make_df(
        "station_id string, since date",
        ("A", reading_rows[150][1]),
        ("B", None),
        ("B", day(1)),
    )
    assert set(reading_rows[150:]) <= set(
        rows(
            sieve.prefilter_by_start_date(
                readings(*reading_rows), start_dates_df, "station_id", "date"
            )
        )
    )


def test_station_id_is_decoded_per_file_not_per_line(spark, tmp_path, monkeypatch):
    decode_calls = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        station_files, "_unescape", udf(lambda text: decode_calls.add(1) or text)
    )
    (tmp_path / "A_weather_data.csv").write_text(
        "date,type,value\n" + "2024-01-01,TMAX,1.5\n" * 100
    )
    lines_df = station_files.read_station_lines(spark, str(tmp_path))
    assert rows(lines_df) == [
        ("A", day(1), "TMAX", 1.5, line_no) for line_no in range(1, 101)
    ]
    assert decode_calls.value < 10


def test_missing_tables_reuse_raw_table_partitioning(moves_of):
    assert moves_of(loads.incremental_load, loads_sql.INCREMENTAL_LOAD) < 4.8


def test_initial_batch_derives_signals_without_lookup(moves_of):
    assert moves_of(streams.stream_signals, streams_sql.STREAM_SIGNALS) < 3.5


@pytest.fixture(scope="module")
def feed_dir(tmp_path_factory) -> str:
    """Write a feed of 7,000 readings, all within the stations' next load window."""
    station_days = [
        (station, str(day(n))) for station in STATIONS for n in range(340, 390)
    ]
    tables = {
        "daily_records": [
            (seq, *key, *[str(seq % 300)] * 7) for seq, key in enumerate(station_days)
        ],
        "stations": [(station, 1, "FIPS:07", None) for station in STATIONS],
        "cursor_files": [
            (station, '{"last_run_date": "2024-01-01"}') for station in STATIONS
        ],
        "location_lookup": [("07", "North", "NO", "Upland")],
    }
    return write_tables(tmp_path_factory.mktemp("feed"), tables)


def test_backfill_derives_signals_once(spark, feed_dir):
    with measured_work(spark) as metrics:
        runs_df = loads.backfill_until_current(spark, feed_dir)
    assert_matches_sql(runs_df, feed_dir, loads_sql.BACKFILL_UNTIL_CURRENT)
    assert metrics.rows_shuffled < 5 * 7000


def test_catalog_source_tables_share_partitioning(moves_of):
    assert moves_of(marts.model_catalog, marts_sql.MODEL_CATALOG) < 3.5


def test_streamed_corrections_do_not_reshuffle_history(moves_of):
    assert (
        moves_of(streams.stream_late_corrections, streams_sql.STREAM_LATE_CORRECTIONS)
        < 1.5
    )


def test_initial_pages_are_partitioned_once_for_all_tables(spark, tmp_path):
    tables = {
        "api_pages": [
            page(n, [record(d, station, TMAX=str(d)) for d in range(400)])
            for n, station in enumerate(STATIONS)
        ],
        "stations": [("S1", 1, "FIPS:07", None)],
        "location_lookup": [("07", "North", "NO", "Upland")],
    }
    data_dir = write_tables(tmp_path, tables)
    with measured_work(spark) as metrics:
        facts_df = streams.stream_load_lake(spark, data_dir)
    assert_matches_sql(facts_df, data_dir, streams_sql.STREAM_LOAD_LAKE)
    assert metrics.rows_shuffled < 5 * 8000


def test_sql_model_source_tables_share_partitioning(moves_of):
    assert moves_of(marts.build_sql_models, marts_sql.BUILD_SQL_MODELS) < 3.5


def test_sql_models_do_not_checkpoint_full_history(spark, history_dir, monkeypatch):
    checkpoints = []

    def durable_spy(df):
        checkpoints.append(session.durable(df))
        return checkpoints[-1]

    monkeypatch.setattr("skyledger.batch.durable", durable_spy)
    assert_matches_sql(
        marts.build_sql_models(spark, history_dir),
        history_dir,
        marts_sql.BUILD_SQL_MODELS,
    )
    assert sum(checkpoint.count() for checkpoint in checkpoints) < NUM_DAYS


def test_initial_daily_run_partitions_readings_once(spark, feed_dir):
    with measured_work(spark) as metrics:
        counts_df = loads.daily_csv_tables(spark, feed_dir)
    assert_matches_sql(counts_df, feed_dir, loads_sql.DAILY_CSV_TABLES)
    assert metrics.rows_shuffled < 5 * 7000


def test_signals_mart_deduplicates_and_sorts_readings_in_one_shuffle(moves_of):
    assert moves_of(marts.mart_weather_signals, marts_sql.MART_WEATHER_SIGNALS) < 1.5
