"""Fakes for the web service that generate deterministic responses without network access."""

import json
from dataclasses import dataclass
from datetime import timedelta

from skyledger.session import register_pickle_by_value
from skyledger.sources.service import ServiceResponse, PageRequest
from skyledger.sources.service_format import ServiceSource

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class FakeDailyService:
    """Return one record per requested day. For ``broken`` stations, every page after the first returns HTTP 503."""

    broken: tuple[str, ...] = ()

    def __call__(self, request: PageRequest) -> ServiceResponse:
        station = request.station_ids[0]
        if station in self.broken and request.page_offset:
            return ServiceResponse(503, "unavailable")
        offsets = range((request.end_date - request.start_date).days + 1)[
            request.page_offset :
        ][: request.page_limit]
        days = [request.start_date + timedelta(days=offset) for offset in offsets]
        return ServiceResponse(
            200,
            json.dumps(
                [{"DATE": str(day), "STATION": station, "TMAX": "400"} for day in days]
            ),
        )


class FakeDailyServiceSource(ServiceSource):
    def service(self):
        return FakeDailyService(broken=("broken",))
