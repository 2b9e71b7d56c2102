"""Tests for event detection, signals, the star schema and the reporting marts."""

from statistics import fmean

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.operators import marts, sheet, star
from skyledger.operators.dedup import current_readings, keep_last
from skyledger.operators.events import detect_events, detect_events_from_rule_table
from skyledger.operators.series import pack_series, unpack_series
from skyledger.operators.signals import derive_signals
from skyledger.rules import Rule
from tests.building import (
    collect_by_date,
    day,
    make_df,
    make_input_df,
    log,
    readings,
    rows,
    make_series,
)

TWO_SIDED_RULES = {"TMAX": Rule(above=35, below=-20)}


def test_events_use_strict_thresholds_and_require_rule_and_value():
    readings_df = readings(
        *make_series([40, 35, None]),
        *make_series([-25, -20], "TMIN"),
        *make_series([99], "tmax")
    )
    assert rows(detect_events(readings_df)) == [
        ("A", day(1), "TMAX", 40, 35, "above"),
        ("A", day(1), "TMIN", -25, -20, "below"),
    ]
    assert rows(detect_events(readings_df, {})) == []


def test_overlapping_thresholds_emit_single_above_event():
    events_df = detect_events(
        readings(*make_series([5])), {"TMAX": Rule(above=0, below=10)}
    )
    assert rows(events_df, "threshold", "condition") == [(0, "above")]


@pytest.mark.parametrize(
    "values, column, expected",
    [
        (
            [10, 20, 30, 40, 50, 60, 70, 80],
            "rolling_avg_7d",
            [10, 15, 20, 25, 30, 35, 40, 50],
        ),
        (range(1, 32), "rolling_avg_30d", [(1 + n) / 2 for n in range(1, 31)] + [16.5]),
        ([30] * 7 + [40], "deviation", [0] * 7 + [8.571429]),
        ([20, 40, 45], "severity_score", [0, 0.5, 1]),
        ([40, -25, -30], "severity_score", [1, 0.5, 1]),
        ([40, 41, 20, 40], "consecutive_days", [1, 2, 0, 1]),
        ([40, None, 41], "consecutive_days", [1, 2]),
        ([40, None, 41], "rolling_avg_7d", [40, 40.5]),
    ],
)
def test_derives_signals_for_single_series(values, column, expected):
    assert (
        collect_by_date(
            derive_signals(readings(*make_series(values)), TWO_SIDED_RULES), column
        )
        == expected
    )


def compute_expected_signals(deliveries: list[tuple]) -> list[tuple]:
    latest_by_key = {delivery[:3]: delivery[3] for delivery in deliveries}
    non_null_rows = sorted(
        (*key, value) for key, value in latest_by_key.items() if value is not None
    )
    expected = []
    for station, reading_date, datatype, value in non_null_rows:
        series = [
            row for row in non_null_rows if (row[0], row[2]) == (station, datatype)
        ]
        values_to_date = [row[3] for row in series if row[1] <= reading_date]
        extreme_flags = [
            datatype == "TMAX" and not -20 <= x <= 35 for x in values_to_date
        ]
        streak = [*reversed(extreme_flags), False].index(False)
        threshold, peak = (
            (35, max(row[3] for row in series))
            if value > 0
            else (-20, min(row[3] for row in series))
        )
        severity = (value - threshold) / (peak - threshold) if streak else 0
        means = fmean(values_to_date[-7:]), fmean(values_to_date[-30:])
        expected.append(
            (
                station,
                reading_date,
                datatype,
                value,
                *means,
                value - means[0],
                streak > 0,
                severity,
                streak,
            )
        )
    return expected


DELIVERY_STRATEGY = st.tuples(
    st.sampled_from("AB"),
    st.integers(1, 45).map(day),
    st.sampled_from(["TMAX", "tmax"]),
    st.none() | st.integers(-500, 600).map(lambda tenths: tenths / 10),
)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(DELIVERY_STRATEGY, min_size=40, max_size=200), st.integers(1, 5))
def test_signals_match_brute_force_regardless_of_partitioning(
    deliveries, num_partitions
):
    signals_df = derive_signals(
        current_readings(log(*deliveries).repartition(num_partitions)), TWO_SIDED_RULES
    )
    assert rows(signals_df) == [
        pytest.approx(row, abs=1e-6) for row in compute_expected_signals(deliveries)
    ]


def test_keep_last_keeps_entire_row_and_ranks_null_sequence_lowest():
    df = make_df(
        "key int, seq bigint, text string",
        (1, 2, None),
        (1, 1, "old"),
        (1, None, "x"),
        (2, None, "y"),
    )
    assert rows(keep_last(df, ["key"], "seq")) == [(1, 2, None), (2, None, "y")]


def test_facts_keep_null_values_and_unknown_stations(network):
    facts_df = star.build_facts(
        readings(*make_series([40], first_day=15), *make_series([None], station="C")),
        network.stations,
    )
    assert rows(facts_df) == [
        ("A", "2024-01-15_TMAX", 20240115, day(15), 1, "TMAX", 40, True),
        ("C", "2024-01-01_TMAX", 20240101, day(1), None, "TMAX", None, False),
    ]


def test_dimensions_contain_observed_dates_and_default_unknown_locations(network):
    readings_df = readings(
        *make_series([1], first_day=6),
        *make_series([2], "TMIN", first_day=6),
        ("A", None, "TMAX", 3)
    )
    assert rows(star.build_dim_date(readings_df)) == [
        (20240106, day(6), 2024, 1, 6, "Winter", True)
    ]
    assert rows(star.build_dim_location(network)) == [
        (1, "07", "North", "NO", "Upland"),
        (2, "99", "Unknown", "??", "Unknown"),
    ]


def test_marts_keep_rows_missing_from_date_dimension():
    extreme_df = readings(*make_series([40, 41]))
    dim_date_df = star.build_dim_date(readings(*make_series([0])))
    expected = [(40, day(1), "Winter"), (41, None, None)]
    observations_df = marts.stage_observations(star.build_facts(extreme_df))
    assert (
        rows(
            marts.select_extremes_mart(observations_df, dim_date_df),
            "value",
            "date",
            "season",
        )
        == expected
    )
    assert (
        rows(
            marts.select_signals_mart(derive_signals(extreme_df), dim_date_df),
            "value",
            "date",
            "season",
        )
        == expected
    )


def test_value_equal_to_converted_threshold_is_not_an_event():
    rules_df = sheet.sheet_to_rule_table(
        make_input_df("imperial_thresholds", (1, "SNWD", 6.0, "inches"))
    )
    assert rows(
        detect_events_from_rule_table(
            readings(*make_series([152.4, 152.5], "SNWD")), rules_df
        ),
        "value",
    ) == [(152.5,)]


def test_pack_and_unpack_series_round_trip():
    original_df = readings(
        *reversed(make_series([3, None, 1])), *make_series([None], "PRCP")
    )
    assert rows(unpack_series(pack_series(original_df))) == rows(original_df)
