"""DuckDB reference SQL for ``queries.ingest``."""

from skyledger.queries.inputs_sql import (
    CURRENT_READINGS,
    KEY_COLUMNS,
    PAGE_READINGS,
    PAGE_RECORDS,
    PAGES,
    RECORD_READINGS,
)

PAGED_FETCH = f"""
WITH RECURSIVE answers AS MATERIALIZED (
    SELECT request_id, page_offset, len(records) AS size FROM {PAGES}
    QUALIFY row_number() OVER (PARTITION BY request_id, page_offset ORDER BY page_id DESC) = 1),
walk AS (
    SELECT request_id, page_limit, 0::BIGINT AS page_offset, 0::BIGINT AS pages, 0::BIGINT AS objects
    FROM fetch_requests
    UNION ALL
    SELECT request_id, page_limit, walk.page_offset + page_limit, pages + 1, objects + size
    FROM walk JOIN answers USING (request_id, page_offset) WHERE size >= page_limit)
SELECT request_id,
    CASE WHEN answers.request_id IS NULL THEN 'missing' WHEN size IS NULL THEN 'failed' ELSE 'complete' END AS status,
    walk.page_offset AS last_offset, pages + (size IS NOT NULL)::INT AS page_count,
    coalesce(objects + size, 0) AS record_count
FROM walk LEFT JOIN answers USING (request_id, page_offset)
WHERE size IS NULL OR size < page_limit"""

BOUNDED_SCAN = f"""
SELECT request_id, {KEY_COLUMNS}, value
FROM (SELECT *, unnest(list_distinct(station_ids)) AS station_id FROM fetch_requests)
JOIN {CURRENT_READINGS} USING (station_id)
WHERE date BETWEEN start_date AND end_date
  AND (data_types IS NULL OR list_contains([trim(entry, ' ') FOR entry IN string_split(data_types, ',')], datatype))"""

PARSE_PAGES = f"SELECT page_id, position, {KEY_COLUMNS}, value FROM {PAGE_READINGS}"

QUARANTINE_BAD_INPUT = f"""
SELECT page_id, -1 AS position, if(http_status IS DISTINCT FROM 200, 'http_error', 'bad_body') AS reason,
    body AS payload
FROM {PAGES} WHERE records IS NULL
UNION ALL
SELECT page_id, position, if(station_id IS NULL, 'no_station', 'bad_date'),
    to_json(map(json_keys(record), json_extract_string(record, '$.*')))::VARCHAR
FROM {PAGE_RECORDS} WHERE station_id IS NULL OR date IS NULL"""

FEED_KEY_PROFILE = f"""
SELECT datatype, count(*) AS record_count, count(DISTINCT station_id) AS station_count,
    count(value) AS integer_values, count(*) - count(text) AS null_values, count(text) - count(value) AS other_values,
    datatype IN ('TMAX', 'TMIN', 'PRCP', 'SNOW', 'SNWD', 'AWND', 'WSF2') AS documented
FROM {PAGE_READINGS} GROUP BY datatype"""

UNPIVOT_RECORDS = f"SELECT * FROM {RECORD_READINGS}"

REFETCH_PLAN = f"""
WITH covered AS MATERIALIZED (
    SELECT request_id, station_id, data_types, status = 'complete' AS is_complete,
        start_date + unnest(range(end_date - start_date + 1))::INT AS day
    FROM (SELECT *, unnest(list_distinct(station_ids)) AS station_id FROM fetch_requests)
    JOIN ({PAGED_FETCH}) USING (request_id)),
owed AS (
    SELECT *, day - (dense_rank() OVER (PARTITION BY station_id, data_types ORDER BY day))::INT AS run
    FROM (SELECT * FROM covered WHERE NOT is_complete)
    ANTI JOIN (SELECT * FROM covered WHERE is_complete) USING (station_id, data_types, day)
    ANTI JOIN (SELECT * FROM covered WHERE is_complete AND data_types IS NULL) USING (station_id, day))
SELECT station_id, data_types, min(day) AS start_date, max(day) AS end_date,
    count(DISTINCT request_id) AS broken_requests
FROM owed GROUP BY station_id, data_types, run"""
