"""Tests for the parsing, date and numeric column expressions."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from skyledger.functions import dates, parsing
from skyledger.functions.numbers import exact_sum, six_decimals
from skyledger.rules import Rule, rules_from_json
from tests.building import make_df


def assert_maps(column_fn, input_type: str, expected: dict) -> None:
    input_df = make_df(f"given {input_type}", *[(value,) for value in expected])
    assert dict(input_df.select("given", column_fn(col("given"))).collect()) == expected


def test_tenths_to_units_scales_integers_and_returns_null_otherwise():
    valid = {
        "320": 32.0,
        "  320 ": 32.0,
        "+5": 0.5,
        "-250": -25.0,
        "378": 37.8,
        "007": 0.7,
    }
    invalid = [
        "T",
        "",
        " ",
        "3.5",
        "1e2",
        "NaN",
        "1_0",
        "12\n",
        "\t12",
        "- 1",
        "٣",
        str(2**63),
        None,
    ]
    assert_maps(parsing.tenths_to_units, "string", valid | dict.fromkeys(invalid))


def test_leading_date_parses_only_valid_iso_date_prefix():
    valid = {
        "2024-02-29": date(2024, 2, 29),
        "2024-01-15T23:00:00-08:00": date(2024, 1, 15),
    }
    invalid = [
        "2023-02-29",
        "2024-1-5",
        " 2024-01-05",
        "20240105",
        "2024-01",
        "0000-01-01",
        "",
        None,
    ]
    assert_maps(parsing.leading_date, "string", valid | dict.fromkeys(invalid))


def test_location_code_extracts_second_segment():
    codes = {
        "FIPS:27": "27",
        "FIPS:07:113": "07",
        "FIPS:": "",
        "XQC001": "XQC001",
        " 07": " 07",
        None: None,
    }
    assert_maps(parsing.location_code, "string", codes)


def test_json_object_requires_single_well_formed_object():
    # These malformed documents are synthetic.
    malformed = [
        '{"a":"1"',
        '{"a":"1"} x',
        '{"a":"1"}}',
        "{'a':'1'}",
        '[{"a":"1"}]',
        '{"a":NaN}',
        "",
        None,
    ]
    malformed += [
        '{"last_run_date":"2025-12-20"},"x":1',
        "{},{}",
        '{},{"seal":"0"}] junk',
        "null",
    ]
    documents = {' {"a": 1}\n': {"a": "1"}, "{}": {}} | dict.fromkeys(malformed)
    assert_maps(parsing.json_object, "string", documents)


def test_seasons_are_meteorological():
    seasons = (
        ["Winter"] * 2 + ["Spring"] * 3 + ["Summer"] * 3 + ["Fall"] * 3 + ["Winter"]
    )
    assert_maps(
        dates.season,
        "date",
        {date(2024, month, 1): season for month, season in enumerate(seasons, 1)},
    )


def test_is_weekend_matches_saturday_and_sunday():
    assert_maps(
        dates.is_weekend,
        "date",
        {date(2024, 7, day): day in (6, 7) for day in range(1, 9)},
    )


def test_date_keys_and_decades():
    assert_maps(dates.date_id, "date", {date(2024, 3, 15): 20240315, None: None})
    assert_maps(
        dates.decade, "date", {date(1939, 12, 31): 1930, date(1940, 1, 1): 1940}
    )


def test_six_decimals_rounds_half_away_from_zero_without_overflow():
    assert_maps(
        six_decimals,
        "double",
        {1 / 3: 0.333333, 1 / 128: 0.007813, -1 / 128: -0.007813, 9e17: 9e17},
    )
    assert_maps(
        six_decimals,
        "double",
        {18.3 - 9.6328125: 8.667188, 0.3 - 1 / 128: 0.292188, 0.0000004999: 0.0},
    )
    assert (
        str(make_df("x double", (-1e-9,)).select(six_decimals(col("x"))).first()[0])
        == "0.0"
    )


def test_exact_sum_adds_tenths_without_floating_point_error():
    assert (
        make_df("x double", *[(0.1,)] * 30).agg(exact_sum(col("x"))).first()[0] == 3.0
    )


def test_rules_are_parsed_from_json():
    assert rules_from_json('{"TMAX": {"above": 35, "below": null}}') == {
        "TMAX": Rule(above=35.0)
    }
    with pytest.raises(ValueError, match="TMAX"):
        rules_from_json('{"TMAX": {"over": 35}}')
