"""DuckDB reference SQL for ``queries.reports``."""

from skyledger.queries.inputs_sql import (
    DECADE,
    EVENTS,
    SEVERITY_SORT_KEY,
    STATION_LOCATIONS,
    SEASON,
    TEMPERATURES,
)

_COUNT_AND_SHARE = (
    "count(*) AS event_count, round(count(*) / sum(count(*)) OVER (), 6) AS share"
)

HOTTEST_DAYS = f"""
SELECT (row_number() OVER (ORDER BY value DESC, date, station_id))::INT AS position, station_id, date,
    value AS tmax_celsius
FROM {EVENTS} WHERE datatype = 'TMAX' QUALIFY position <= 20"""

EXTREME_COLD_DAYS_BY_DECADE = f"""
SELECT {DECADE} AS decade, count(*) AS extreme_cold_days FROM {EVENTS} WHERE datatype = 'TMIN'
GROUP BY ALL ORDER BY decade"""

EXTREMES_BY_DECADE = (
    f"SELECT {DECADE} AS decade, count(*) AS event_count FROM {EVENTS} GROUP BY ALL"
)

EXTREMES_BY_SEASON = (
    f"SELECT {SEASON} AS season, {_COUNT_AND_SHARE} FROM {EVENTS} GROUP BY season"
)

EXTREMES_BY_DATATYPE = (
    f"SELECT datatype, {_COUNT_AND_SHARE} FROM {EVENTS} GROUP BY datatype"
)

ANNUAL_MEAN_TEMPERATURES = f"""
SELECT year(date)::INT AS year,
    round(avg(value) FILTER (datatype = 'TMAX'), 6) AS avg_tmax,
    round(avg(value) FILTER (datatype = 'TMIN'), 6) AS avg_tmin,
    count(*) FILTER (datatype = 'TMAX') AS tmax_count, count(*) FILTER (datatype = 'TMIN') AS tmin_count
FROM {TEMPERATURES} GROUP BY ALL"""

EXTREMES_CUBE = f"""
SELECT region, decade, datatype, count(*) AS event_count, count(DISTINCT station_id) AS station_count
FROM (SELECT coalesce(region, 'Unknown') AS region, {DECADE} AS decade, datatype, station_id
      FROM {EVENTS} LEFT JOIN {STATION_LOCATIONS} USING (station_id))
GROUP BY CUBE (region, decade, datatype) HAVING event_count > 0"""

STATE_WORST_DAYS = f"""
SELECT state_name, datatype,
    (row_number() OVER (PARTITION BY state_name, datatype ORDER BY {SEVERITY_SORT_KEY} DESC, date, station_id))::INT
        AS position,
    station_id, date, value
FROM (SELECT * REPLACE (coalesce(state_name, 'Unknown') AS state_name)
      FROM {EVENTS} LEFT JOIN {STATION_LOCATIONS} USING (station_id))
QUALIFY position <= 20"""
