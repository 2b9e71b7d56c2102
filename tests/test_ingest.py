"""Tests for parsing API pages and wide-format records into readings and rejected entries."""

import json

import pytest

from skyledger import session
from skyledger.batch import Batch
from skyledger.operators import pages, records
from skyledger.operators.paging import PagedFetches
from skyledger.operators.refetch import find_refetch_windows
from skyledger.sources.landed import read_landed_pages
from tests.building import NOON, day, make_df, make_input_df, page, record, rows


def entries(*page_rows):
    return pages.explode_pages(make_input_df("api_pages", *page_rows))


def make_wide_row(seq, station, date_str, tmax=None, tmin=None):
    return seq, station, date_str, tmax, tmin, None, None, None, None, None


def test_all_fields_except_date_and_station_become_readings():
    page_row = page(
        1,
        [record(1, TMAX="320", PRCP="T"), record(2, TMIN=None, Station=-7), record(3)],
    )
    assert rows(pages.extract_page_readings(entries(page_row))) == [
        (1, 0, "A", day(1), "PRCP", None),
        (1, 0, "A", day(1), "TMAX", 32.0),
        (1, 1, "A", day(2), "Station", -0.7),
        (1, 1, "A", day(2), "TMIN", None),
    ]


def test_deduplication_keeps_last_record_of_latest_page_even_if_null():
    newer_page = page(2, [record(1, TMAX="20"), record(1, TMAX=None)])
    older_page = page(
        1, [record(5, None, TMAX="1"), record(1, TMIN="5"), record(1, TMAX="10")]
    )
    latest_df = pages.get_latest_page_readings(
        entries(newer_page, older_page, newer_page)
    )
    assert rows(latest_df, "datatype", "value", "page_id") == [
        ("TMAX", None, 2),
        ("TMIN", 0.5, 1),
    ]


def test_invalid_pages_and_records_are_rejected_once_with_reason():
    # The error responses and the truncated body are synthetic.
    mixed_page = page(
        5,
        [record(1, TMAX="x"), {"DATE": "bad"}, {"STATION": "A", "DATE": "2024-02-30"}],
    )
    page_rows = [
        page(1, [], 502),
        page(2, None, None),
        page(3, '[{"DATE"'),
        page(4, []),
        mixed_page,
        mixed_page,
    ]
    assert rows(
        pages.get_rejected_entries(entries(*page_rows)), "page_id", "position", "reason"
    ) == [
        (1, -1, "http_error"),
        (2, -1, "http_error"),
        (3, -1, "bad_body"),
        (5, 1, "no_station"),
        (5, 2, "bad_date"),
    ]


@pytest.mark.parametrize(
    "earlier, later, page_ids",
    [
        ("page-9.json", "page-010.json", (9, 10)),
        ("request 9 offset 0.json", "request 10 offset 0.json", (1, 2)),
    ],
)
def test_landed_page_ids_follow_natural_filename_order(
    spark, tmp_path, earlier, later, page_ids
):
    (tmp_path / later).write_text(json.dumps([record(1, TMAX="20")]))
    (tmp_path / earlier).write_text(json.dumps([record(1, TMAX="10")], indent=2))
    (tmp_path / "notes.txt").write_text("not a page")
    entries_df = pages.explode_pages(read_landed_pages(spark, str(tmp_path)))
    assert rows(pages.extract_page_readings(entries_df), "page_id", "value") == list(
        zip(page_ids, (1.0, 2.0))
    )


def test_null_field_keeps_previous_value_but_unparseable_field_overwrites_it():
    feed_df = make_input_df(
        "daily_records",
        make_wide_row(1, "A", "2024-01-01", "10", "20"),
        make_wide_row(2, "A", "2024-01-01T06", "M"),
    )
    assert rows(records.get_latest_record_readings(feed_df)) == [
        ("A", day(1), "TMAX", None),
        ("A", day(1), "TMIN", 2.0),
    ]


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_window_bounds_are_inclusive_with_and_without_broadcast(
    monkeypatch, broadcast_limit
):
    monkeypatch.setattr(session, "MAX_BROADCAST_ROWS", broadcast_limit)
    feed_df = make_input_df(
        "daily_records",
        *[
            make_wide_row(n, station, str(day(n)), "10")
            for n in range(1, 5)
            for station in "AB"
        ],
    )
    windows = Batch.of(
        make_df(
            "station_id string, start_date date, end_date date", ("A", day(2), day(3))
        )
    )
    assert rows(
        records.get_record_readings_in_windows(feed_df, windows), "station_id", "date"
    ) == [("A", day(2)), ("A", day(3))]


def test_only_complete_fetches_return_records():
    requests_df = make_input_df(
        "fetch_requests",
        *[(n, ["A"], None, day(1), day(9), 2, NOON) for n in (1, 2, 3, 4)],
    )
    full_page = [record(1), record(2)]
    pages_df = make_input_df(
        "api_pages",
        page(1, None, 503),
        page(2, full_page),
        page(2, full_page),
        page(3, [record(3)], offset=2),
        page(4, full_page, offset=4),
        page(5, full_page, request_id=2),
        page(6, [], request_id=2, offset=4),
        page(7, [], request_id=3),
        page(8, "{}", request_id=3),
    )
    fetches = PagedFetches(requests_df, pages_df)
    assert rows(fetches.outcomes()) == [
        (1, "complete", 2, 2, 3),
        (2, "missing", 2, 1, 0),
        (3, "failed", 0, 0, 0),
        (4, "missing", 0, 0, 0),
    ]
    assert rows(fetches.delivered_records()) == [
        (1, 2, 0, 0, full_page[0]),
        (1, 2, 0, 1, full_page[1]),
        (1, 3, 2, 0, record(3)),
    ]


def test_response_body_must_be_single_json_array():
    # These response bodies are synthetic.
    valid_body = json.dumps([record(1, TMAX="10")])
    malformed_bodies = [
        f'{valid_body},"count":1',
        f'null,"document":{valid_body}',
        f'{valid_body},"ended_cleanly":true}} junk',
        f"{valid_body},{valid_body}",
        f"{valid_body}]",
    ]
    entries_df = entries(
        *[page(page_id, body) for page_id, body in enumerate(malformed_bodies)],
        page(9, valid_body.replace('"10"', "9" * 1200)),
    )
    assert rows(pages.get_rejected_entries(entries_df), "page_id", "reason") == [
        (page_id, "bad_body") for page_id in range(5)
    ]
    assert rows(
        pages.extract_page_readings(entries_df), "page_id", "datatype", "value"
    ) == [(9, "TMAX", None)]


def test_refetch_windows_exclude_ranges_covered_by_complete_fetches():
    fetch_specs = [
        ("TMAX", 1, 10, "failed"),
        ("TMAX", 11, 12, "missing"),
        (None, 4, 5, "complete"),
        ("TMIN", 1, 30, "complete"),
    ]
    fetch_specs += [(None, 5, 7, "failed"), ("TMAX", 20, 15, "failed")]
    requests = [
        (n, ["A", None, "A"], datatypes, day(start), day(end), 2, NOON)
        for n, (datatypes, start, end, _) in enumerate(fetch_specs)
    ]
    outcomes_df = make_df(
        "request_id bigint, status string",
        *[(n, spec[-1]) for n, spec in enumerate(fetch_specs)],
    )
    assert rows(
        find_refetch_windows(make_input_df("fetch_requests", *requests), outcomes_df)
    ) == [
        ("A", None, day(6), day(7), 1),
        ("A", "TMAX", day(1), day(3), 1),
        ("A", "TMAX", day(6), day(12), 2),
    ]
