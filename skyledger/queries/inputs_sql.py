"""Building blocks of the DuckDB statements that the tests compare the queries with."""

KEY_COLUMNS = "station_id, date, datatype"
DECADE = "(year(date) // 10 * 10)::INT"
SEASON = """CASE WHEN month(date) IN (12, 1, 2) THEN 'Winter' WHEN month(date) <= 5 THEN 'Spring'
    WHEN month(date) <= 8 THEN 'Summer' ELSE 'Fall' END"""
CALENDAR_COLUMNS = f"""year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day, {SEASON} AS season,
    isodow(date) >= 6 AS is_weekend"""
OBSERVATION_ID = "strftime(date, '%Y-%m-%d') || '_' || datatype"
DATE_ID = "strftime(date, '%Y%m%d')::INT"
THRESHOLD = """(CASE datatype WHEN 'TMAX' THEN 35 WHEN 'TMIN' THEN -20 WHEN 'PRCP' THEN 25 WHEN 'SNOW' THEN 25
    WHEN 'SNWD' THEN 50 END)::DOUBLE"""
CONDITION = "if(datatype = 'TMIN', 'below', 'above')"
SEVERITY_SORT_KEY = "if(datatype = 'TMIN', -value, value)"
LOCATION_CODE = (
    "if(contains(location_ref, ':'), split_part(location_ref, ':', 2), location_ref)"
)


def extreme(value: str = "value") -> str:
    """Whether ``value`` breaches the default rule of the row's datatype."""
    return f"coalesce(if(datatype = 'TMIN', {value} < {THRESHOLD}, {value} > {THRESHOLD}), false)"


def deduplicate_sql(rows: str, order: str) -> str:
    """The first dated row of each key in the given order."""
    return f"""(SELECT * FROM {rows} WHERE date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY {order}) = 1)"""


def units(text: str) -> str:
    """Integer tenths as units."""
    return f"if(regexp_full_match({text}, ' *[+-]?[0-9]+ *'), TRY_CAST({text} AS BIGINT)::DOUBLE / 10, NULL)"


def parse_iso_date_sql(text: str) -> str:
    """Text in the form yyyy-MM-dd as a date."""
    return f"if(regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'), TRY_CAST({text} AS DATE), NULL)"


def signals(values: str, series: str = "station_id, datatype") -> str:
    """The signal rows of ``values``, within each ``series``."""
    return f"""(
    SELECT {series}, date, value, round(mean_7, 6) AS rolling_avg_7d, round(mean_30, 6) AS rolling_avg_30d,
        round(value - mean_7, 6) AS deviation, is_extreme,
        if(is_extreme, (value - {THRESHOLD}) / (worst - {THRESHOLD}), 0) AS severity_score,
        (sum(is_extreme::INT) OVER (PARTITION BY {series}, calm_rows ORDER BY date))::INT AS consecutive_days
    FROM (
        SELECT *, {extreme()} AS is_extreme,
            avg(value) OVER (PARTITION BY {series} ORDER BY date ROWS 6 PRECEDING) AS mean_7,
            avg(value) OVER (PARTITION BY {series} ORDER BY date ROWS 29 PRECEDING) AS mean_30,
            arg_max(value, {SEVERITY_SORT_KEY}) OVER (PARTITION BY {series}) AS worst,
            sum((NOT {extreme()})::INT) OVER (PARTITION BY {series} ORDER BY date) AS calm_rows
        FROM {values} WHERE value IS NOT NULL))"""


def facts(readings: str) -> str:
    """The fact rows of ``readings``."""
    return f"""
    SELECT station_id, {OBSERVATION_ID} AS observation_id, {DATE_ID} AS date_id, date, location_id, datatype,
        value, {extreme()} AS is_extreme
    FROM {readings} LEFT JOIN stations USING (station_id)"""


CURRENT_READINGS = deduplicate_sql("readings", "ingest_seq DESC")
NON_NULL_READINGS = (
    f"(SELECT {KEY_COLUMNS}, value FROM {CURRENT_READINGS} WHERE value IS NOT NULL)"
)
EVENTS = f"(SELECT * FROM {NON_NULL_READINGS} WHERE {extreme()})"
TEMPERATURES = f"(SELECT * FROM {NON_NULL_READINGS} WHERE datatype IN ('TMAX', 'TMIN'))"
LATEST_UPDATES = deduplicate_sql("reading_updates", "update_seq DESC")
MERGED_READINGS = f"""(
    SELECT {KEY_COLUMNS}, value, load_id FROM {CURRENT_READINGS} ANTI JOIN {LATEST_UPDATES} USING ({KEY_COLUMNS})
    UNION ALL BY NAME SELECT * FROM {LATEST_UPDATES})"""
STATION_LOCATIONS = f"(SELECT station_id, state_name, region FROM stations JOIN location_lookup ON fips_code = {LOCATION_CODE})"

SHEET_BOUNDS = """(
    SELECT datatype, arg_max(round(CASE unit WHEN 'F' THEN (threshold - 32) * 5 / 9
        WHEN 'inches' THEN threshold * 25.4 ELSE threshold * 0.44704 END, 6), line_no) AS sheet_bound
    FROM imperial_thresholds
    WHERE datatype IS NOT NULL AND threshold IS NOT NULL AND unit IN ('F', 'inches', 'mph') GROUP BY datatype)"""
SHEET_BREACH = (
    "coalesce(if(datatype = 'TMIN', value < sheet_bound, value > sheet_bound), false)"
)

PAGES = """(
    SELECT *, CASE WHEN http_status = 200 AND json_type(document) = 'ARRAY'
        AND len(list_filter(json_type(document, '$[*]'), lambda kind: kind <> 'OBJECT')) = 0
        THEN json_extract(document, '$[*]') END AS records
    FROM (SELECT DISTINCT *, if(json_valid(body), body, 'null') AS document FROM api_pages))"""
PAGE_RECORDS = f"""(
    SELECT *, json_extract_string(record, '$.STATION') AS station_id,
        {parse_iso_date_sql("left(json_extract_string(record, '$.DATE'), 10)")} AS date
    FROM (SELECT page_id, (generate_subscripts(records, 1) - 1)::INT AS position, unnest(records) AS record
          FROM {PAGES}))"""
PAGE_READINGS = f"""(
    SELECT *, {units("text")} AS value
    FROM (SELECT page_id, position, station_id, date, unnest(json_keys(record)) AS datatype,
              unnest(json_extract_string(record, '$.*')) AS text
          FROM {PAGE_RECORDS})
    WHERE datatype NOT IN ('DATE', 'STATION'))"""
LATEST_PAGE_READINGS = deduplicate_sql(
    f"(SELECT * FROM {PAGE_READINGS} WHERE station_id IS NOT NULL)",
    "page_id DESC, position DESC",
)

RECORD_READINGS = f"""(
    SELECT record_seq, station_id, {parse_iso_date_sql("left(date_text, 10)")} AS date, upper(cell) AS datatype,
        {units("text")} AS value
    FROM (SELECT DISTINCT * FROM daily_records)
    UNPIVOT (text FOR cell IN (tmax, tmin, prcp, snow, snwd, awnd, wsf2)))"""
LATEST_RECORD_READINGS = deduplicate_sql(
    f"(SELECT * FROM {RECORD_READINGS} WHERE station_id IS NOT NULL)", "record_seq DESC"
)

YESTERDAY = "DATE '2025-12-31'"
CURSORS = f"""(
    SELECT station_id, saved.station_id IS NULL AS is_new,
        if(is_new, DATE '1938-01-01',
           {parse_iso_date_sql("json_extract_string(if(json_valid(body), body, 'null'), '$.last_run_date')")}) AS cursor_date
    FROM stations LEFT JOIN cursor_files AS saved USING (station_id))"""


def window_end_sql(start: str, yesterday: str = YESTERDAY) -> str:
    """The last day of the load window that begins on ``start``."""
    return f"least({yesterday}, ({start} + INTERVAL 10 YEAR)::DATE - 1)"


WINDOWS = f"""(
    SELECT station_id, cursor_date AS start_date, {window_end_sql("cursor_date")} AS end_date
    FROM {CURSORS} WHERE cursor_date <= {YESTERDAY})"""
