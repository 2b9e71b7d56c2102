"""DuckDB SQL equivalents of the final results of ``queries.streams``."""

from skyledger.queries.inputs_sql import (
    CONDITION,
    DECADE,
    EVENTS,
    KEY_COLUMNS,
    MERGED_READINGS,
    LATEST_PAGE_READINGS,
    SEASON,
    THRESHOLD,
    NON_NULL_READINGS,
    extreme,
)
from skyledger.queries.loads_sql import BATCH_LOAD
from skyledger.queries.tables_sql import WEATHER_SIGNALS

STREAM_LOAD_PAGES = f"SELECT {KEY_COLUMNS}, value, page_id FROM {LATEST_PAGE_READINGS}"

STREAM_LOAD_LAKE = BATCH_LOAD

STREAM_LATE_CORRECTIONS = f"SELECT {KEY_COLUMNS}, value, {extreme()} AS is_extreme, update_seq FROM {MERGED_READINGS}"

STREAM_SIGNALS = WEATHER_SIGNALS

STREAM_EXTREME_ALERTS = f"""
SELECT DISTINCT {KEY_COLUMNS}, value, {THRESHOLD} AS threshold, {CONDITION} AS condition
FROM readings WHERE date IS NOT NULL AND {extreme()}"""

STREAM_DASHBOARD_COUNTS = f"""
SELECT {DECADE} AS decade, {SEASON} AS season, datatype, count(*) AS event_count FROM {EVENTS} GROUP BY ALL"""

STREAM_OPEN_STREAKS = f"""
SELECT station_id, datatype, max(date) AS latest_date, arg_max(value, date) AS latest_value,
    (count(*) FILTER (unbroken))::INT AS consecutive_days, min(date) FILTER (unbroken) AS streak_start
FROM (SELECT *, bool_and({extreme()}) OVER (PARTITION BY station_id, datatype ORDER BY date DESC) AS unbroken
      FROM {NON_NULL_READINGS} WHERE {THRESHOLD} IS NOT NULL)
GROUP BY ALL"""

STREAM_ARRIVAL_MONITOR = """
SELECT load_day, count(*) AS arrivals, count(DISTINCT station_id) AS station_count,
    count(*) FILTER (date < load_day - 2) AS late_rows, count(*) - count(date) AS undated_rows,
    count(*) - count(value) AS null_values
FROM (SELECT DISTINCT *, make_timestamp(epoch_us(loaded_at))::DATE AS load_day FROM readings) GROUP BY load_day"""

STREAM_UNANSWERED_REQUESTS = """
SELECT request_id, if(micros IS NULL, 'unanswered', 'late') AS status, micros // 1000 AS delay_ms
FROM (SELECT request_id,
          (SELECT min(epoch_us(fetched_at)) FROM api_pages
           WHERE api_pages.request_id = sent.request_id AND page_offset = 0 AND http_status = 200
             AND fetched_at >= requested_at) - epoch_us(requested_at) AS micros
      FROM fetch_requests AS sent)
WHERE micros IS NULL OR micros > 30000000"""
