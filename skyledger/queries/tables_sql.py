"""DuckDB SQL equivalents of the queries in ``queries.tables``."""

from skyledger.queries.inputs_sql import (
    CALENDAR_COLUMNS,
    CONDITION,
    CURRENT_READINGS,
    DATE_ID,
    EVENTS,
    KEY_COLUMNS,
    LOCATION_CODE,
    THRESHOLD,
    NON_NULL_READINGS,
    facts,
    signals,
)

DIM_DATE = f"""
SELECT {DATE_ID} AS date_id, date, {CALENDAR_COLUMNS}
FROM (SELECT DISTINCT date FROM readings WHERE date IS NOT NULL) ORDER BY date"""

DIM_LOCATION = f"""
SELECT location_id, fips_code, coalesce(state_name, 'Unknown') AS state_name,
    coalesce(state_abbr, '??') AS state_abbr, coalesce(region, 'Unknown') AS region
FROM (SELECT location_id, {LOCATION_CODE} AS fips_code FROM stations WHERE location_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY station_id DESC) = 1)
LEFT JOIN location_lookup USING (fips_code)"""

FACT_WEATHER_OBSERVATIONS = facts(CURRENT_READINGS)

EXTREME_EVENTS = (
    f"SELECT *, {THRESHOLD} AS threshold, {CONDITION} AS condition FROM {EVENTS}"
)

STATION_RULE_EVENTS = f"""
SELECT {KEY_COLUMNS}, value, rule_set, if(value > above, above, below) AS threshold,
    if(value > above, 'above', 'below') AS condition,
    (value - threshold) / (if(value > above, highest, lowest) - threshold) AS severity_score
FROM (SELECT *, max(value) OVER series AS highest, min(value) OVER series AS lowest
      FROM {NON_NULL_READINGS} WINDOW series AS (PARTITION BY station_id, datatype))
JOIN stations USING (station_id) JOIN threshold_rules USING (rule_set, datatype)
WHERE value > above OR value < below"""

WEATHER_SIGNALS = (
    f"SELECT {KEY_COLUMNS}, * EXCLUDE ({KEY_COLUMNS}) FROM {signals(CURRENT_READINGS)}"
)
