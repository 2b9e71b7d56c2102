"""Tests for the API client's pagination, retries, rate limiting and token redaction."""

import io
import time
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qsl, urlsplit
from urllib.response import addinfourl

import pytest
from pyspark.errors import PythonException

from skyledger.operators.paging import PagedFetches
from skyledger.sources import service
from skyledger.sources.service import (
    ServiceResponse,
    HttpService,
    RateLimitedFetcher,
    RateLimitConfig,
    PageRequest,
)
from tests.building import day, make_df, rows
from tests.services import FakeDailyService, FakeDailyServiceSource

# Dummy URL and token used only in these tests.
URL = "https://weather.invalid/data"
TOKEN = "made-up-token"
NO_RATE_LIMIT = RateLimitConfig(pause=0.0)


def request(days: int, page_limit: int = 2) -> PageRequest:
    return PageRequest(1, ["A"], None, day(1), day(days), page_limit)


def fetch_page_statuses(
    client, page_request: PageRequest, rate_limit: RateLimitConfig = NO_RATE_LIMIT
) -> list[tuple]:
    return [
        (page["page_offset"], page["http_status"])
        for page in RateLimitedFetcher(client, rate_limit, 0).pages(page_request)
    ]


@pytest.mark.parametrize(
    "days, offsets", [(0, [0]), (1, [0]), (3, [0, 2]), (4, [0, 2, 4])]
)
def test_pagination_stops_at_first_partial_page(days, offsets):
    assert fetch_page_statuses(FakeDailyService(), request(days)) == [
        (offset, 200) for offset in offsets
    ]


def test_retries_only_transient_failures():
    responses = iter(
        [
            ServiceResponse(None, None),
            ServiceResponse(429, ""),
            ServiceResponse(200, "[{}, {}]"),
            ServiceResponse(500, ""),
            ServiceResponse(404, "[]"),
        ]
    )
    assert fetch_page_statuses(lambda _: next(responses), request(9)) == [
        (0, None),
        (0, 429),
        (0, 200),
        (2, 500),
        (2, 404),
    ]
    assert (
        fetch_page_statuses(lambda _: ServiceResponse(503, ""), request(9))
        == [(0, 503)] * NO_RATE_LIMIT.attempts
    )


def test_pagination_raises_when_service_ignores_offset():
    with pytest.raises(RuntimeError, match="ignore the offset"):
        fetch_page_statuses(lambda _: ServiceResponse(200, "[{}, {}]"), request(9))


def test_pagination_continues_past_identical_full_pages():
    bodies = iter(["[{}]", "[{}]", "[{}]", "[]"])
    assert fetch_page_statuses(
        lambda _: ServiceResponse(200, next(bodies)), request(9, 1)
    ) == [(offset, 200) for offset in range(4)]


def test_parallel_fetchers_share_rate_limit(monkeypatch):
    clock, request_times = [0.0], []
    monkeypatch.setattr(time, "monotonic", lambda: clock[0])
    monkeypatch.setattr(
        time, "sleep", lambda seconds: clock.append(clock.pop() + seconds)
    )

    def handle_request(page_request: PageRequest) -> ServiceResponse:
        request_times.append(clock[0])
        return FakeDailyService()(page_request)

    for fetcher_index in range(3):
        clock[0] = 0.0
        list(
            RateLimitedFetcher(
                handle_request, RateLimitConfig(pause=0.5, lanes=3), fetcher_index
            ).pages(request(3))
        )
    assert sorted(request_times) == [0.0, 0.5, 1.0, 1.5, 2.0, 2.5]


def test_request_sets_query_params_and_sends_token_only_in_header(monkeypatch):
    calls = []

    def fake_urlopen(http_request, timeout):
        calls.append((http_request, timeout))
        return addinfourl(io.BytesIO(b"[]"), {}, http_request.full_url, 200)

    monkeypatch.setattr(service, "urlopen", fake_urlopen)
    client = HttpService(
        URL, TOKEN, {"dataset": "other", "units": "metric", "offset": "5"}
    )
    assert client(
        PageRequest(1, ["A", None, "B", "A"], "TMAX", day(1), day(5), 9999, 9999)
    ) == ServiceResponse(200, "[]")
    [(http_request, timeout)] = calls
    assert dict(parse_qsl(urlsplit(http_request.full_url).query)) == {
        "dataset": "other",
        "units": "metric",
        "stations": "A,B",
        "dataTypes": "TMAX",
        "startDate": "2024-01-01",
        "endDate": "2024-01-05",
        "format": "json",
        "offset": "9999",
        "limit": "9999",
    }
    assert (http_request.unredirected_hdrs, http_request.headers, timeout) == (
        {"Token": TOKEN},
        {},
        30,
    )
    assert TOKEN not in repr(client)


@pytest.mark.parametrize(
    "failure, expected",
    [
        (TimeoutError(), ServiceResponse(None, None)),
        (URLError("no route"), ServiceResponse(None, None)),
        (
            HTTPError(URL, 401, "", {}, io.BytesIO(f"bad {TOKEN}".encode())),
            ServiceResponse(401, "bad [redacted]"),
        ),
    ],
)
def test_failures_return_responses_with_token_redacted(monkeypatch, failure, expected):
    def fake_urlopen(http_request, timeout):
        raise failure

    monkeypatch.setattr(service, "urlopen", fake_urlopen)
    assert HttpService(URL, TOKEN)(request(1)) == expected


def test_landing_in_batches_fetches_each_request_once(tmp_path):
    stations = [
        (station_id, day(1), day(5)) for station_id in ("A", "B", "C", "D", "broken")
    ]
    requests_df = service.build_requests(
        make_df("station_id string, start_date date, end_date date", *stations),
        page_size=2,
    )
    pages_df = service.land_pages(
        requests_df,
        FakeDailyService(("broken",)),
        str(tmp_path),
        NO_RATE_LIMIT,
        wave_size=2,
    )
    assert (
        pages_df.count()
        == pages_df.select("page_id").distinct().count()
        == 4 * 3 + 1 + NO_RATE_LIMIT.attempts
    )
    outcomes_df = PagedFetches(requests_df, pages_df).outcomes()
    assert rows(outcomes_df, "status", "record_count") == [("complete", 5)] * 4 + [
        ("failed", 0)
    ]


def test_service_can_be_read_as_spark_data_source(spark):
    spark.dataSource.register(FakeDailyServiceSource)
    reader = spark.read.format("station_service").options(
        start=day(1), end=day(3), page_size=2, pause=0
    )
    positions = rows(
        reader.load(stations="A, B,A"), "station_id", "page_offset", "position"
    )
    assert positions == [
        (station, *position)
        for station in "AB"
        for position in ((0, 0), (0, 1), (2, 0))
    ]
    with pytest.raises(PythonException, match="broke at offset 2 with status 503"):
        reader.load(stations="broken").collect()
