"""DuckDB reference SQL for ``queries.loads``."""

from skyledger.queries.inputs_sql import (
    CURRENT_READINGS,
    CURSORS,
    KEY_COLUMNS,
    LATEST_PAGE_READINGS,
    LATEST_RECORD_READINGS,
    WINDOWS,
    YESTERDAY,
    extreme,
    facts,
    window_end_sql,
)

BATCH_LOAD = facts(LATEST_PAGE_READINGS)

RESTART_AFTER_STOP = f"""
SELECT {KEY_COLUMNS}, value FROM {LATEST_RECORD_READINGS} JOIN {WINDOWS} USING (station_id) WHERE date BETWEEN start_date AND end_date"""

INCREMENTAL_LOAD = f"""
WITH loaded AS ({RESTART_AFTER_STOP}),
held AS (SELECT {KEY_COLUMNS} FROM loaded UNION SELECT {KEY_COLUMNS} FROM {CURRENT_READINGS})
SELECT *,
    (SELECT count(*) FROM loaded WHERE loaded.station_id = runs.station_id) AS loaded_rows,
    (SELECT count(*) FROM held WHERE held.station_id = runs.station_id) AS stored_rows,
    end_date AS saved_cursor
FROM {WINDOWS} AS runs"""

BACKFILL_UNTIL_CURRENT = f"""
WITH RECURSIVE runs AS (
    SELECT station_id, 1 AS run_no, start_date AS first_start, start_date, end_date FROM {WINDOWS}
    UNION ALL
    SELECT station_id, run_no + 1, first_start, end_date, {window_end_sql("end_date")}
    FROM runs WHERE end_date < {YESTERDAY})
SELECT station_id, run_no, start_date, end_date,
    count(*) FILTER (date BETWEEN start_date AND end_date) AS loaded_days,
    count(*) FILTER (date BETWEEN first_start AND end_date) AS stored_days
FROM runs LEFT JOIN (SELECT DISTINCT station_id, date FROM {LATEST_RECORD_READINGS}) USING (station_id)
GROUP BY ALL"""

CURSOR_STATUS = f"""
SELECT station_id,
    CASE WHEN is_new THEN 'new' WHEN cursor_date IS NULL THEN 'corrupt' WHEN cursor_date > {YESTERDAY} THEN 'ahead'
         WHEN cursor_date < DATE '2016-01-01' THEN 'backfill' ELSE 'incremental' END AS status,
    cursor_date, ({YESTERDAY} - cursor_date)::INT AS days_behind, last_reading_date
FROM {CURSORS}
LEFT JOIN (SELECT station_id, max(date) AS last_reading_date FROM readings GROUP BY ALL) USING (station_id)"""

LOAD_WINDOWS = f"SELECT * FROM {WINDOWS}"

DAILY_CSV_TABLES = f"""
WITH runs AS (
    SELECT 1 AS run, * FROM {WINDOWS}
    UNION ALL
    SELECT 2, station_id, coalesce(end_date, cursor_date) AS resumed, {window_end_sql("resumed", f"{YESTERDAY} + 1")}
    FROM {CURSORS} LEFT JOIN {WINDOWS} USING (station_id)),
written AS (
    SELECT run, station_id, count(*) AS weather_data, count(*) AS fact_weather_observations,
        count(value) AS weather_signals, count(*) FILTER ({extreme()}) AS extreme_weather,
        count(DISTINCT date) AS dim_date, count(DISTINCT location_id) AS dim_location
    FROM {LATEST_RECORD_READINGS} JOIN runs USING (station_id) JOIN stations USING (station_id)
    WHERE date BETWEEN start_date AND end_date GROUP BY ALL)
SELECT station_id, table_name, sum(lines)::BIGINT AS row_count
FROM written UNPIVOT (lines FOR table_name IN (COLUMNS(* EXCLUDE (run, station_id))))
GROUP BY ALL HAVING row_count > 0"""
