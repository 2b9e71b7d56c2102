"""Fetch from the paginated web service on the executors, within its rate limit, and land the responses.

Every response is landed as is, including failures. ``operators.paging`` then determines which fetches are complete.
"""

import json
import math
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from http import HTTPStatus
from http.client import HTTPException
from itertools import islice
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, current_timestamp, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.schemas import INPUT_SCHEMAS
from skyledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Service limits: records per page, response timeout, and minimum interval between requests.
PAGE_SIZE = 9999
TIMEOUT_SECONDS = 30.0
PAUSE_SECONDS = 0.5

DEFAULT_PARAMETERS = {"dataset": "daily-summaries", "format": "json"}

MAX_LANES = 1024
_PAGES_PER_BATCH = 64


@dataclass(frozen=True)
class PageRequest:
    """A request for one page of up to ``page_limit`` records, starting at ``page_offset``."""

    request_id: int
    station_ids: list[str | None]
    data_types: str | None
    start_date: date
    end_date: date
    page_limit: int
    page_offset: int = 0

    def __post_init__(self):
        if self.page_limit < 1:
            raise ValueError("a page must hold at least one record")


class ServiceResponse(NamedTuple):
    """A response from the service. Both fields are ``None`` after a connection failure or timeout."""

    http_status: int | None
    body: str | None


Service = Callable[[PageRequest], ServiceResponse]


@dataclass(frozen=True)
class HttpService:
    """HTTP client for the live service. The token is sent only in a header and kept out of reprs, redirects and bodies.

    ``parameters`` are sent with every request. They override ``DEFAULT_PARAMETERS``, but not a page's own parameters.
    """

    url: str
    token: str = field(repr=False)
    parameters: Mapping[str, str] = field(default_factory=dict)
    timeout: float = TIMEOUT_SECONDS

    def __post_init__(self):
        if not (self.token and self.token.isascii() and self.token.isprintable()):
            raise ValueError("the access token must be printable ASCII text")

    def __call__(self, page: PageRequest) -> ServiceResponse:
        request = Request(f"{self.url}?{urlencode(self._parameters(page))}")
        request.add_unredirected_header("token", self.token)
        try:
            with self._open(request) as response:
                status, body = response.status, response.read()
        except (OSError, HTTPException):
            return ServiceResponse(None, None)
        return ServiceResponse(
            status, body.decode(errors="replace").replace(self.token, "[redacted]")
        )

    def _open(self, request: Request):
        try:
            return urlopen(request, timeout=self.timeout)
        except HTTPError as error_response:
            return error_response

    def _parameters(self, page: PageRequest) -> dict[str, object]:
        page_params = {
            "stations": ",".join(dict.fromkeys(filter(None, page.station_ids))),
            "dataTypes": page.data_types,
            "startDate": page.start_date,
            "endDate": page.end_date,
            "offset": page.page_offset,
            "limit": page.page_limit,
        }
        return {
            **DEFAULT_PARAMETERS,
            **self.parameters,
            **{k: v for k, v in page_params.items() if v is not None},
        }


@dataclass(frozen=True)
class RateLimitConfig:
    """Rate limit, concurrency and retry settings for the service.

    ``lanes`` tasks fetch concurrently and together send one request every ``pause`` seconds, so slow responses
    overlap without raising the rate. A timeout, 429 or server error is tried up to ``attempts`` times in total, with
    exponential backoff. Keep ``spark.speculation`` off, since a speculative task would send duplicate requests.

    A service that ignores the offset would paginate forever, so ``max_equal_pages`` consecutive identical pages
    raise an error.
    """

    pause: float = PAUSE_SECONDS
    lanes: int = 4
    attempts: int = 3
    max_equal_pages: int = 100

    def __post_init__(self):
        if self.pause < 0 or self.attempts < 1 or not 1 <= self.lanes <= MAX_LANES:
            raise ValueError(f"impossible pacing: {self}")


class RateLimitedFetcher:
    """Fetches pages for one task, within that task's share of the rate limit."""

    def __init__(
        self, service: Service, rate_limit: RateLimitConfig, partition_id: int
    ):
        self._service = service
        self._pacing = rate_limit
        self._number = partition_id
        self._next_turn = time.monotonic() + partition_id * rate_limit.pause
        self._last_arrival = 0

    def pages(self, page: PageRequest) -> Iterator[dict]:
        """Paginate one request, yielding each response as a row, until one is neither a full page nor retryable."""
        previous_body = None
        identical_page_count = 0
        attempt = 1
        while True:
            response = self._ask(page, attempt)
            yield self._landed(page, response)
            if _is_transient(response) and attempt < self._pacing.attempts:
                attempt += 1
            elif len(parse_records(response) or []) >= page.page_limit:
                identical_page_count = (
                    identical_page_count + 1 if response.body == previous_body else 1
                )
                if identical_page_count >= self._pacing.max_equal_pages:
                    raise RuntimeError(
                        f"the service seems to ignore the offset of request {page.request_id}"
                    )
                page = replace(page, page_offset=page.page_offset + page.page_limit)
                previous_body, attempt = response.body, 1
            else:
                return

    def _ask(self, page: PageRequest, attempt: int) -> ServiceResponse:
        interval = self._pacing.pause * self._pacing.lanes
        backoff = interval * (2 ** (attempt - 1) - 1)
        time.sleep(max(0.0, self._next_turn - time.monotonic()) + backoff)
        self._next_turn = time.monotonic() + interval
        return self._service(page)

    def _landed(self, page: PageRequest, response: ServiceResponse) -> dict:
        """Build a page row. Its ID combines the arrival microsecond and partition ID, so IDs are unique and increase."""
        self._last_arrival = max(self._last_arrival + 1, time.time_ns() // 1000)
        return {
            "page_id": self._last_arrival * MAX_LANES + self._number,
            "request_id": page.request_id,
            "page_offset": page.page_offset,
            "fetched_at": self._last_arrival,
            **response._asdict(),
        }


def build_requests(
    windows_df: DataFrame,
    data_types: Column | str | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Build one request per row of ``station_id, start_date, end_date``, with an ID hashed from its parameters."""
    return windows_df.select(
        xxhash64(
            "station_id", "start_date", "end_date", lit(data_types).cast("string")
        ).alias("request_id"),
        array("station_id").alias("station_ids"),
        lit(data_types).cast("string").alias("data_types"),
        "start_date",
        "end_date",
        lit(page_size).alias("page_limit"),
        current_timestamp().alias("requested_at"),
    )


def fetch_pages(
    requests: DataFrame,
    service: Service,
    rate_limit: RateLimitConfig = RateLimitConfig(),
) -> DataFrame:
    """Fetch all pages for ``requests``. Every action on the result fetches again, so prefer ``land_pages``."""
    schema = StructType.fromDDL(INPUT_SCHEMAS["api_pages"])
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fetcher = RateLimitedFetcher(
            service, rate_limit, TaskContext.get().partitionId()
        )
        page_requests = (
            PageRequest(**row) for batch in batches for row in batch.to_pylist()
        )
        pages = (page for request in page_requests for page in fetcher.pages(request))
        while page_batch := list(islice(pages, _PAGES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(page_batch, arrow_schema)

    df = requests.select(
        "request_id",
        "station_ids",
        "data_types",
        "start_date",
        "end_date",
        "page_limit",
    )
    return (
        df.repartition(rate_limit.lanes, "request_id")
        .sortWithinPartitions("request_id")
        .mapInArrow(fetch_partition, schema)
    )


def land_pages(
    requests: DataFrame,
    service: Service,
    path: str,
    rate_limit: RateLimitConfig = RateLimitConfig(),
    wave_size: int = 20_000,
) -> DataFrame:
    """Fetch all ``requests``, append the responses to the Parquet directory ``path``, and return its full contents.

    A large fetch takes hours under the rate limit, so it is written in batches of about ``wave_size`` requests.
    If an executor is lost, only its partition of the current batch is fetched again.
    """
    num_batches = max(1, math.ceil(requests.count() / wave_size))
    for batch_index in range(num_batches):
        batch_df = requests.where(
            pmod(xxhash64("request_id"), lit(num_batches)) == batch_index
        )
        fetch_pages(batch_df, service, rate_limit).write.mode("append").parquet(path)
    return requests.sparkSession.read.schema(INPUT_SCHEMAS["api_pages"]).parquet(path)


def parse_records(response: ServiceResponse) -> list[dict] | None:
    """Return the JSON objects in a valid page, or ``None`` for any other response."""
    try:
        # Keep integers as strings so they can be any length. ``int`` rejects NaN and Infinity, which are not JSON.
        records = (
            json.loads(response.body, parse_int=str, parse_constant=int)
            if response.http_status == HTTPStatus.OK
            else None
        )
    except (TypeError, ValueError, RecursionError):
        return None
    return (
        records
        if isinstance(records, list) and all(isinstance(item, dict) for item in records)
        else None
    )


def _is_transient(response: ServiceResponse) -> bool:
    status = response.http_status
    return (
        status is None
        or status == HTTPStatus.TOO_MANY_REQUESTS
        or status >= HTTPStatus.INTERNAL_SERVER_ERROR
    )
