"""Tests that break detection finds injected level shifts without false positives."""

import math
import random
from datetime import date, timedelta

import pytest

from skyledger.models.breaks import BreakThresholds, detect_monthly_breaks
from skyledger.queries.estimates import archive_break_detection, station_break_detection
from tests.awkward import write_tables
from tests.building import NOON, make_df, rows

MONTHS = [date(2000 + i // 12, i % 12 + 1, 1) for i in range(240)]


def run_break_detection(
    sites: dict[str, int],
    shifts: dict[str, dict[int, float]],
    noise: float = 0.1,
    thresholds=BreakThresholds(),
):
    """Detect breaks in synthetic monthly means. ``shifts`` maps a station to ``{month index: shift size}``."""
    rng = random.Random(7)
    baseline = [
        10 * math.cos(month.month * math.pi / 6) + rng.gauss(0, 2) for month in MONTHS
    ]
    means = [
        (
            station,
            "TMAX",
            month,
            baseline[month_index]
            + rng.gauss(0, noise)
            + sum(
                size
                for start_index, size in shifts.get(station, {}).items()
                if start_index <= month_index
            ),
        )
        for station in sites
        for month_index, month in enumerate(MONTHS)
    ]
    monthly_df = make_df(
        "station_id string, datatype string, month date, mean double", *means
    )
    breaks_df = detect_monthly_breaks(
        monthly_df,
        make_df("station_id string, location_id bigint", *sites.items()),
        thresholds,
    )
    return rows(
        breaks_df.filter("status != 'steady'"),
        "station_id",
        "break_date",
        "status",
        "shift",
    )


def test_detects_multiple_breaks_per_series_and_small_shifts():
    detected = run_break_detection(
        dict.fromkeys("ABCDE", 1),
        {"A": {60: 1.5, 150: -2.0}, "B": {100: 0.35}},
        0.05,
        BreakThresholds(shift=0.3),
    )
    assert detected == [
        ("A", MONTHS[60], "break", pytest.approx(1.5, abs=0.1)),
        ("A", MONTHS[150], "break", pytest.approx(-2.0, abs=0.1)),
        ("B", MONTHS[100], "break", pytest.approx(0.35, abs=0.1)),
    ]


def test_two_station_site_reports_break_for_both_stations():
    assert run_break_detection(dict.fromkeys("AB", 1), {"A": {90: 1.5}}) == [
        ("A", MONTHS[90], "either_of_two", pytest.approx(1.5, abs=0.2)),
        ("B", MONTHS[90], "either_of_two", pytest.approx(-1.5, abs=0.2)),
    ]


def test_ignores_noise_single_month_outliers_and_site_wide_shifts():
    sites = {f"S{i}": i // 4 for i in range(120)}
    shifts = {f"S{i}": {120: 2.0} for i in range(4)} | {"S10": {50: 10.0, 51: -10.0}}
    assert run_break_detection(sites, shifts, noise=0.3) == []


def test_station_query_reports_status_for_every_temperature_series(spark, tmp_path):
    days = [date(2000, 1, 1) + timedelta(days=offset) for offset in range(1827)]
    reading_rows = [
        (station, day, "TMAX", 20.0 + 2 * (station == "moved" and day.year >= 2003))
        for station in ("moved", "B", "C", "alone")
        for day in days
    ]
    reading_rows += [
        ("brief", days[0], "TMIN", 60.0),
        ("faulty", days[0], "TMAX", -999.9),
        ("rain", days[0], "PRCP", 1.0),
    ]
    tables = {
        "readings": [(seq, *row, 1, NOON) for seq, row in enumerate(reading_rows)],
        "stations": [
            (station, 1, None, None) for station in ("moved", "B", "C", "brief")
        ],
    }
    breaks_df = station_break_detection(spark, write_tables(tmp_path, tables))
    assert rows(breaks_df, "station_id", "status", "break_date") == [
        ("B", "steady", None),
        ("C", "steady", None),
        ("alone", "no_neighbours", None),
        ("brief", "too_short", None),
        ("moved", "break", date(2003, 1, 1)),
    ]


def test_archive_query_uses_latest_plausible_entry_per_month(spark, tmp_path):
    entries = [(station, month, "TMAX", 10.0) for station in "ABC" for month in MONTHS]
    entries += [("A", month, "TMAX", 11.0) for month in MONTHS[100:]] + [
        ("B", month, "TMAX", -999.9) for month in MONTHS[200:]
    ]
    tables = {
        "monthly_archive": [
            (seq, *row)
            for seq, row in enumerate(
                [*entries, ("C", None, "TMIN", 1.0), ("C", MONTHS[0], "tmax", 1.0)]
            )
        ],
        "stations": [(station, 1, None, None) for station in "ABC"],
    }
    breaks_df = archive_break_detection(spark, write_tables(tmp_path, tables))
    assert rows(breaks_df, "station_id", "break_date", "shift") == [
        ("A", MONTHS[100], 1),
        ("B", None, None),
        ("C", None, None),
    ]
