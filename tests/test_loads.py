"""Tests for batch loads, daily runs and backfills."""

import json
from datetime import date
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from skyledger.operators import cursors
from skyledger.plans import daily
from skyledger.plans.feeds import RecordFeed
from skyledger.queries import loads
from skyledger.sinks.lake import DATES, LOCATIONS, SIGNALS, Lake
from skyledger.sources.service import RateLimitConfig
from tests.awkward import write_tables
from tests.building import (
    collect_by_date,
    day,
    make_input_df,
    page,
    readings,
    rows,
    make_series,
)


class SimulatedFailure(Exception):
    pass


def cursor_files(**last_run_dates):
    return make_input_df(
        "cursor_files",
        *[
            (station, json.dumps({"last_run_date": str(run_date)}))
            for station, run_date in last_run_dates.items()
        ],
    )


def read_saved_cursors(lake: Lake) -> dict[str, str]:
    return {
        station: json.loads(body)["last_run_date"]
        for station, body in rows(lake.cursors.read())
    }


def make_record_feed(*tmax_readings: tuple) -> RecordFeed:
    wide_rows = [
        (seq, station, str(obs_date), str(int(value * 10)), *[None] * 6)
        for seq, (station, obs_date, _, value) in enumerate(tmax_readings)
    ]
    return RecordFeed(make_input_df("daily_records", *wide_rows))


@pytest.mark.parametrize(
    "cursor, end",
    [
        ("1947-12-31", date(1957, 12, 30)),
        ("1940-02-29", date(1950, 2, 27)),
        ("2025-12-20", date(2025, 12, 31)),
        ("2025-12-31", date(2025, 12, 31)),
        ("2026-01-01", None),
        ("2025-02-30", None),
    ],
)
def test_load_window_spans_ten_years_or_ends_yesterday(network, cursor, end):
    today = date(2026, 1, 1)
    windows_df = cursors.plan_next_windows(
        cursors.resolve_cursors(network.stations, cursor_files(A=cursor), today), today
    )
    expected = [("A", date.fromisoformat(cursor), end)] if end else []
    assert rows(windows_df) == [*expected, ("B", date(1938, 1, 1), date(1947, 12, 31))]


def test_rerunning_completed_backfill_is_noop(lake, network):
    lake.cursors.replace(cursor_files(A=day(1), B=day(3)))
    assert [
        report.advanced_stations
        for report in daily.backfill(lake, make_record_feed(), network, day(4))
    ] == [2]
    assert daily.backfill(lake, make_record_feed(), network, day(4)) == []


def test_daily_csv_append_is_idempotent_on_retry(lake, network):
    def inject_failure():
        raise SimulatedFailure

    lake.cursors.replace(cursor_files(A=day(1), B=day(1)))
    with pytest.raises(SimulatedFailure):
        daily.run_daily(
            lake,
            make_record_feed(*make_series([40, 20, 30])),
            network,
            day(3),
            before_commit=inject_failure,
        )
    for today in (3, 4, 6, 7):
        daily.run_daily(
            lake, make_record_feed(*make_series([40, 20, 30])), network, day(today)
        )
    assert collect_by_date(lake.read_csv(SIGNALS), "rolling_avg_7d") == [
        40,
        30,
        30,
        30,
        30,
    ]
    assert rows(lake.read_csv(DATES), "station_id", "date") == [
        ("A", day(n)) for n in (1, 2, 2, 3, 3)
    ]
    assert (
        rows(lake.read_csv(LOCATIONS), "station_id", "state_name")
        == [("A", "North")] * 3
    )


def test_all_unreadable_cursors_are_recorded_until_repaired(lake, network):
    station_ids = [f"S{i:03}" for i in range(120)]
    large_network = type(network)(
        make_input_df(
            "stations", *[(station, None, None, None) for station in station_ids]
        ),
        network.lookup,
    )
    for cursor_value, expected_unreadable in (("torn", station_ids), (day(9), [])):
        lake.cursors.replace(cursor_files(**dict.fromkeys(station_ids, cursor_value)))
        daily.run_daily(lake, make_record_feed(), large_network, day(4))
        assert rows(lake.unreadable_cursors.read()) == [
            (station,) for station in expected_unreadable
        ]


def test_restart_advances_cursor_once_even_if_first_window_is_empty(
    spark, tmp_path, monkeypatch
):
    tables = {
        "stations": [("A", 1, None, None)],
        "daily_records": [(1, "A", "1950-06-01", "100", *[None] * 6)],
    }
    monkeypatch.setattr(loads, "scratch_folder", lambda *_: tmp_path / "lake")
    assert rows(loads.restart_after_stop(spark, write_tables(tmp_path, tables))) == []
    assert read_saved_cursors(Lake(spark, tmp_path / "lake")) == {"A": "1947-12-31"}
