"""A ``spark.read`` data source for the paginated web service, with stations and dates given as options.

To fetch a whole table of requests, or to keep the raw responses, use ``service.land_pages``.
"""

import json
import os
from collections.abc import Iterator
from datetime import date
from urllib.parse import parse_qsl

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from skyledger.session import register_pickle_by_value
from skyledger.sources.service import (
    PAGE_SIZE,
    TIMEOUT_SECONDS,
    ServiceResponse,
    HttpService,
    RateLimitedFetcher,
    RateLimitConfig,
    PageRequest,
    Service,
    parse_records,
)

register_pickle_by_value(__name__)

TOKEN_ENV_VAR = "SKYLEDGER_TOKEN"


class ServiceSource(DataSource):
    """The ``station_service`` format: one row per raw record, as a JSON string, with its page offset and position.

    The options ``url``, ``stations`` (comma-separated), ``start`` and ``end`` are required. ``data_types``,
    ``page_size``, ``timeout``, ``pause``, ``lanes`` and ``parameters`` (extra query parameters, such as
    ``units=metric&a=b``) are optional. The token is read from the ``SKYLEDGER_TOKEN`` environment variable, because
    options are visible in query plans. A failed fetch fails the read.
    """

    @classmethod
    def name(cls) -> str:
        return "station_service"

    def schema(self) -> str:
        return "station_id string, page_offset int, position int, record string"

    def service(self) -> Service:
        """Create the service client. Override this to use a different transport."""
        timeout = float(self.options.get("timeout", TIMEOUT_SECONDS))
        parameters = dict(parse_qsl(self.options.get("parameters", "")))
        return HttpService(
            self.options["url"], os.environ[TOKEN_ENV_VAR], parameters, timeout
        )

    def reader(self, schema) -> DataSourceReader:
        options = self.options
        stations = dict.fromkeys(
            station.strip() for station in options["stations"].split(",")
        )
        start, end = (date.fromisoformat(options[name]) for name in ("start", "end"))
        page_size = int(options.get("page_size", PAGE_SIZE))
        requests = [
            PageRequest(
                request_id, [station], options.get("data_types"), start, end, page_size
            )
            for request_id, station in enumerate(stations)
        ]
        num_tasks = min(int(options.get("lanes", RateLimitConfig.lanes)), len(requests))
        return _ServiceReader(
            requests,
            self.service(),
            RateLimitConfig(
                float(options.get("pause", RateLimitConfig.pause)), num_tasks
            ),
        )


class _ServiceReader(DataSourceReader):
    def __init__(
        self, requests: list[PageRequest], service: Service, rate_limit: RateLimitConfig
    ):
        self._requests = requests
        self._service = service
        self._pacing = rate_limit

    def partitions(self) -> list[InputPartition]:
        return [
            InputPartition(partition_id) for partition_id in range(self._pacing.lanes)
        ]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        fetcher = RateLimitedFetcher(self._service, self._pacing, partition.value)
        for request in self._requests[partition.value :: self._pacing.lanes]:
            station = request.station_ids[0]
            for page in fetcher.pages(request):
                records = parse_records(
                    ServiceResponse(page["http_status"], page["body"])
                )
                for position, record in enumerate(records or []):
                    yield station, page["page_offset"], position, json.dumps(record)
            if records is None:
                raise RuntimeError(
                    f"fetching {station} broke at offset {page['page_offset']} with status {page['http_status']}"
                )
