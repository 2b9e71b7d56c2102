"""DuckDB reference SQL for ``queries.storage``."""

from skyledger.queries.inputs_sql import (
    CURRENT_READINGS,
    DECADE,
    EVENTS,
    KEY_COLUMNS,
    MERGED_READINGS,
    SEASON,
    LATEST_UPDATES,
    NON_NULL_READINGS,
    extreme,
    signals,
)

KEEP_LAST_READINGS = (
    f"SELECT {KEY_COLUMNS}, value, ingest_seq, load_id FROM {CURRENT_READINGS}"
)

UPSERT_READINGS = f"SELECT {KEY_COLUMNS}, value, load_id, remark FROM {MERGED_READINGS}"

CSV_APPEND_EXPORT = """
SELECT update_seq, nullif(station_id, '') AS station_id, date, nullif(datatype, '') AS datatype, value,
    nullif(remark, '') AS remark
FROM (SELECT * FROM reading_updates UNION ALL SELECT * FROM reading_updates)"""

PARQUET_SNAPSHOT = (
    f"SELECT {KEY_COLUMNS}, value, {extreme()} AS is_extreme FROM reading_updates"
)

ZONED_PUBLISH = f"""
SELECT "zone", table_name, unnest(['csv', 'parquet']) AS file_format, row_count
FROM (
    SELECT 'raw' AS "zone", 'weather_data' AS table_name, count(*) AS row_count FROM {CURRENT_READINGS}
    UNION ALL SELECT 'facts', 'fact_weather_observations', count(*) FROM {CURRENT_READINGS}
    UNION ALL SELECT 'extreme', 'extreme_weather', count(*) FROM {EVENTS}
    UNION ALL SELECT 'features', 'weather_signals', count(*) FROM {NON_NULL_READINGS}
    UNION ALL SELECT 'dimensions', 'dim_date', count(DISTINCT date) FROM readings
    UNION ALL SELECT 'dimensions', 'dim_location', count(DISTINCT location_id) FROM stations)"""

REFRESH_SIGNALS = f"""
SELECT {KEY_COLUMNS}, * EXCLUDE ({KEY_COLUMNS}) FROM {signals(MERGED_READINGS)} SEMI JOIN {LATEST_UPDATES} USING (station_id, datatype)"""

REFRESH_EVENTS = f"""
SELECT {KEY_COLUMNS}, CASE WHEN NOT was THEN 'added' WHEN NOT now THEN 'removed' ELSE 'revised' END AS change,
    old_value, new_value
FROM (SELECT {KEY_COLUMNS}, held.value AS old_value, batch.value AS new_value,
          {extreme("held.value")} AS was, {extreme("batch.value")} AS now
      FROM {LATEST_UPDATES} AS batch LEFT JOIN {CURRENT_READINGS} AS held USING ({KEY_COLUMNS}))
WHERE (was OR now) AND old_value IS DISTINCT FROM new_value"""

RECLASSIFY_HISTORY = f"""
SELECT *, {extreme()} AS was_extreme,
    CASE datatype WHEN 'TMAX' THEN value > 37.8 WHEN 'TMIN' THEN value < -37.2 WHEN 'PRCP' THEN value > 25
        WHEN 'SNOW' THEN value > 152.4 WHEN 'SNWD' THEN value > 152.4 WHEN 'AWND' THEN value > 17.9
        WHEN 'WSF2' THEN value > 25.9 ELSE false END AS is_extreme
FROM {NON_NULL_READINGS} WHERE was_extreme <> is_extreme"""

LAKE_REPORTS = f"""
WITH held AS (SELECT * FROM {MERGED_READINGS} WHERE value IS NOT NULL), events AS (SELECT * FROM held WHERE {extreme()})
SELECT report, label::VARCHAR AS label, figure::DOUBLE AS figure, station_id, date
FROM (
    SELECT 'by_decade', {DECADE}::VARCHAR, count(*), NULL, NULL FROM events GROUP BY 2
    UNION ALL SELECT 'cold_by_decade', {DECADE}, count(*), NULL, NULL FROM events WHERE datatype = 'TMIN' GROUP BY 2
    UNION ALL SELECT 'by_datatype', datatype, count(*), NULL, NULL FROM events GROUP BY 2
    UNION ALL SELECT 'by_season', {SEASON}, count(*), NULL, NULL FROM events GROUP BY 2
    UNION ALL SELECT 'avg_' || lower(datatype), year(date), round(avg(value), 6), NULL, NULL
        FROM held WHERE datatype IN ('TMAX', 'TMIN') GROUP BY 1, 2
    UNION ALL SELECT 'hottest_days', row_number() OVER (ORDER BY value DESC, date, station_id) AS place, value,
        station_id, date FROM events WHERE datatype = 'TMAX' QUALIFY place <= 20
) AS figures (report, label, figure, station_id, date)"""
