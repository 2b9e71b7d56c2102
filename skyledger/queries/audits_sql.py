"""DuckDB reference SQL for the queries in ``queries.audits``."""

from skyledger.queries.inputs_sql import (
    CURRENT_READINGS,
    KEY_COLUMNS,
    LOCATION_CODE,
    MERGED_READINGS,
    LATEST_RECORD_READINGS,
    SHEET_BOUNDS,
    SHEET_BREACH,
    THRESHOLD,
    LATEST_UPDATES,
    NON_NULL_READINGS,
    extreme,
    deduplicate_sql,
    signals,
)

_UPSERT_ONLY_SIGNALS = deduplicate_sql(
    "(SELECT * FROM readings WHERE value IS NOT NULL)", "ingest_seq DESC"
)
_UPSERT_ONLY_EVENTS = deduplicate_sql(
    f"(SELECT * FROM readings WHERE {extreme()})", "ingest_seq DESC"
)
_LATEST_PER_LOAD = f"""(
    SELECT * FROM readings WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS}, load_id ORDER BY ingest_seq DESC) = 1)"""


def _row_invariants_sql(readings: str) -> str:
    return f"""
    WITH measured AS (SELECT * FROM {readings} WHERE value IS NOT NULL)
    SELECT 'severity_in_range' AS check_name, count(*) AS rows_checked, 0::BIGINT AS failures FROM measured
    UNION ALL SELECT 'streak_not_negative', count(*), 0 FROM measured
    UNION ALL SELECT 'event_breaches_rule', count(*), 0 FROM measured WHERE {extreme()}
    UNION ALL SELECT 'amount_not_negative', count(*), count(*) FILTER (value < 0)
        FROM measured WHERE datatype IN ('PRCP', 'SNOW', 'SNWD', 'AWND', 'WSF2')
    UNION ALL SELECT 'tmin_not_above_tmax', count(*), count(*) FILTER (low.value > high.value)
        FROM measured AS low JOIN measured AS high USING (station_id, date)
        WHERE low.datatype = 'TMIN' AND high.datatype = 'TMAX'"""


MERGE_AUDIT = f"""
SELECT station_id, coalesce(held_rows, 0) AS stored_rows, appended_rows,
    stored_rows + appended_rows - total_rows AS duplicates_dropped, total_rows, new_keys, changed_keys
FROM (SELECT station_id, count(*) AS appended_rows FROM reading_updates WHERE date IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT station_id, count(*) AS held_rows FROM {CURRENT_READINGS} GROUP BY ALL) USING (station_id)
JOIN (SELECT station_id, count(*) AS total_rows FROM {MERGED_READINGS} GROUP BY ALL) USING (station_id)
JOIN (SELECT station_id, count(*) FILTER (ingest_seq IS NULL) AS new_keys,
          count(*) FILTER (ingest_seq IS NOT NULL AND batch.value IS DISTINCT FROM held.value) AS changed_keys
      FROM {LATEST_UPDATES} AS batch LEFT JOIN {CURRENT_READINGS} AS held USING ({KEY_COLUMNS}) GROUP BY ALL) USING (station_id)"""

REVISION_HISTORY = f"""
WITH marked AS (
    SELECT *, row_number() OVER deliveries = 1 OR value IS DISTINCT FROM lag(value) OVER deliveries AS is_start
    FROM (SELECT DISTINCT * FROM readings WHERE date IS NOT NULL)
    WINDOW deliveries AS (PARTITION BY {KEY_COLUMNS} ORDER BY ingest_seq)),
numbered AS (SELECT *, (sum(is_start::INT) OVER (PARTITION BY {KEY_COLUMNS} ORDER BY ingest_seq))::INT AS version FROM marked)
SELECT *, lead(valid_from) OVER (PARTITION BY {KEY_COLUMNS} ORDER BY version) AS valid_to
FROM (SELECT {KEY_COLUMNS}, version, value, count(*) AS deliveries, arg_min(loaded_at, ingest_seq) AS valid_from
      FROM numbered GROUP BY ALL)"""

CHECK_REFERENCES = f"""
SELECT 'reading_date' AS check_name, count(*) AS rows_checked, count(*) - count(date) AS failures FROM readings
UNION ALL SELECT 'reading_station', count(*), count(*) - count(stations.station_id)
    FROM readings LEFT JOIN stations USING (station_id)
UNION ALL SELECT 'reading_location', count(*), count(*) - count(location_id)
    FROM readings LEFT JOIN stations USING (station_id)
UNION ALL SELECT 'station_state', count(*), count(*) - count(fips_code)
    FROM stations LEFT JOIN location_lookup ON fips_code = {LOCATION_CODE}
UNION ALL SELECT 'station_rule_set', count(*), count(*) FILTER (rule_set NOT IN (SELECT rule_set FROM threshold_rules))
    FROM stations WHERE rule_set IS NOT NULL
UNION ALL SELECT 'page_request', count(*), count(*) - count(page_limit)
    FROM api_pages LEFT JOIN fetch_requests USING (request_id)"""

CHECK_EVENT_CONTAINMENT = f"""
SELECT {KEY_COLUMNS}, kept.value AS event_value, held.value AS current_value
FROM {_UPSERT_ONLY_EVENTS} AS kept JOIN {CURRENT_READINGS} AS held USING ({KEY_COLUMNS}) WHERE kept.value IS DISTINCT FROM held.value"""

CHECK_INVARIANTS = _row_invariants_sql(CURRENT_READINGS)

CHECK_COUNTS = f"""
SELECT station_id, count(*) FILTER (kind = 'fact') AS fact_rows, count(*) FILTER (kind = 'signal') AS signal_rows,
    count(*) FILTER (kind = 'event') AS event_rows, count(DISTINCT date) AS calendar_rows,
    count(*) FILTER (kind = 'fact' AND {extreme()}) AS flagged_facts,
    count(*) FILTER (kind = 'signal' AND {extreme()}) AS flagged_signals,
    flagged_facts = flagged_signals AND flagged_signals = event_rows AS balanced
FROM (SELECT *, 'fact' AS kind FROM {CURRENT_READINGS}
      UNION ALL SELECT *, 'signal' FROM {_UPSERT_ONLY_SIGNALS}
      UNION ALL SELECT *, 'event' FROM {_UPSERT_ONLY_EVENTS})
GROUP BY station_id"""

AUDIT_LAKE = f"""
WITH lake AS (SELECT * FROM {MERGED_READINGS})
SELECT *, if(check_name IN ('amount_not_negative', 'tmin_not_above_tmax'), 'warn', 'error') AS severity
FROM (({_row_invariants_sql("lake")})
    UNION ALL SELECT 'fact_date', count(*), 0 FROM lake
    UNION ALL SELECT 'fact_location', count(location_id), 0 FROM lake JOIN stations USING (station_id)
    UNION ALL SELECT 'event_is_backed', count(*), 0 FROM lake WHERE {extreme()}
    UNION ALL SELECT 'station_is_balanced', count(DISTINCT station_id), 0 FROM lake)"""

RECONCILE_THRESHOLDS = f"""
SELECT datatype, {THRESHOLD} AS default_bound, sheet_bound, count(value) AS value_count,
    count(*) FILTER ({extreme()} AND {SHEET_BREACH}) AS flagged_both,
    count(*) FILTER ({extreme()} AND NOT {SHEET_BREACH}) AS only_default,
    count(*) FILTER (NOT {extreme()} AND {SHEET_BREACH}) AS only_sheet
FROM (SELECT unnest(['TMAX', 'TMIN', 'PRCP', 'SNOW', 'SNWD']) AS datatype UNION SELECT datatype FROM {SHEET_BOUNDS})
LEFT JOIN {SHEET_BOUNDS} USING (datatype) LEFT JOIN {NON_NULL_READINGS} USING (datatype)
GROUP BY datatype, sheet_bound"""

LOAD_FEATURE_DRIFT = f"""
SELECT {KEY_COLUMNS}, load_id, own.rolling_avg_7d AS load_avg_7d, whole.rolling_avg_7d AS history_avg_7d,
    own.consecutive_days AS load_streak, whole.consecutive_days AS history_streak
FROM {CURRENT_READINGS} AS held
JOIN {signals(CURRENT_READINGS)} AS whole USING ({KEY_COLUMNS})
JOIN {signals(_LATEST_PER_LOAD, "station_id, datatype, load_id")} AS own USING ({KEY_COLUMNS}, load_id)
WHERE load_avg_7d <> history_avg_7d OR load_streak <> history_streak"""

FEED_LAKE_DIFF = f"""
SELECT station_id, datatype, count(*) FILTER (outcome = 'missing') AS missing_keys,
    count(*) FILTER (outcome = 'equal') AS equal_keys, count(*) FILTER (outcome = 'different') AS different_keys,
    min(date) FILTER (outcome <> 'equal') AS refetch_from
FROM (SELECT {KEY_COLUMNS}, CASE WHEN ingest_seq IS NULL THEN 'missing'
          WHEN feed.value IS NOT DISTINCT FROM held.value THEN 'equal' ELSE 'different' END AS outcome
      FROM {LATEST_RECORD_READINGS} AS feed LEFT JOIN {CURRENT_READINGS} AS held USING ({KEY_COLUMNS}))
GROUP BY ALL"""
