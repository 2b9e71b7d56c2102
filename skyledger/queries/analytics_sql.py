"""DuckDB reference SQL for the queries in ``queries.analytics``."""

from skyledger.queries.inputs_sql import (
    CONDITION,
    CURRENT_READINGS,
    EVENTS,
    SEVERITY_SORT_KEY,
    KEY_COLUMNS,
    STATION_LOCATIONS,
    TEMPERATURES,
    NON_NULL_READINGS,
    extreme,
)

_SERIES_WINDOW = "(PARTITION BY station_id, datatype ORDER BY date)"
_SITE_TEMPERATURES = f"(SELECT {KEY_COLUMNS}, value, location_id FROM {TEMPERATURES} JOIN stations USING (station_id))"
_AGREEMENT_METRICS = """count(*) AS shared_days, round(avg(own - other), 6) AS mean_difference,
    if(min(own) < max(own) AND max(other) - min(other) > 1e-9, round(corr(own, other), 6), NULL) AS correlation"""

SERIES_RANGE = f"""
SELECT station_id, datatype, min(date) AS first_date, max(date) AS last_date, count(*) AS reading_count,
    count(*) - count(value) AS null_count, min(value) AS min_value, max(value) AS max_value
FROM {CURRENT_READINGS} GROUP BY ALL"""

GROUP_SERIES = f"""
SELECT station_id, datatype, list(date ORDER BY date) AS series_dates, list(value ORDER BY date) AS series_values
FROM {CURRENT_READINGS} GROUP BY ALL"""

SERIES_GAPS = f"""
SELECT station_id, datatype, lag(date) OVER {_SERIES_WINDOW} + 1 AS gap_start, date - 1 AS gap_end,
    (date - gap_start)::INT AS missing_days
FROM {NON_NULL_READINGS} QUALIFY missing_days > 0"""

FILL_SHORT_GAPS = f"""
SELECT *, false AS is_filled FROM {TEMPERATURES}
UNION ALL
SELECT station_id, date + step::INT, datatype, round((value * (span - step) + next_value * step) / span, 6), true
FROM (SELECT *, unnest(range(1, span)) AS step
      FROM (SELECT *, lead(date) OVER {_SERIES_WINDOW} - date AS span, lead(value) OVER {_SERIES_WINDOW} AS next_value
            FROM {TEMPERATURES} QUALIFY span BETWEEN 2 AND 4))"""

RECORD_BREAKING_DAYS = f"""
SELECT {KEY_COLUMNS}, value, previous_record, previous_date
FROM (SELECT *, if(datatype = 'TMIN', min(value) OVER earlier, max(value) OVER earlier) AS previous_record
      FROM {NON_NULL_READINGS}
      WINDOW earlier AS (PARTITION BY station_id, datatype ORDER BY date
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
JOIN (SELECT station_id, datatype, value AS previous_record, min(date) AS previous_date FROM {NON_NULL_READINGS} GROUP BY ALL)
    USING (station_id, datatype, previous_record)
WHERE if(datatype = 'TMIN', value < previous_record, value > previous_record)"""

EXTREME_SPELLS = f"""
SELECT station_id, datatype, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS extreme_days,
    first(value ORDER BY {SEVERITY_SORT_KEY} DESC, date) AS peak_value,
    first(date ORDER BY {SEVERITY_SORT_KEY} DESC, date) AS peak_date,
    max(date) = max(latest) AS is_open
FROM (SELECT *, max(date) OVER (PARTITION BY station_id, datatype) AS latest,
          sum((NOT {extreme()})::INT) OVER {_SERIES_WINDOW} AS calm_rows
      FROM {NON_NULL_READINGS})
WHERE {extreme()} GROUP BY station_id, datatype, calm_rows"""

STATE_OUTBREAKS = f"""
SELECT state_name, datatype, min(date) AS start_date, max(date) AS end_date, count(*) AS event_count,
    count(DISTINCT station_id) AS station_count, max(that_day) AS peak_stations
FROM (SELECT *, count(*) OVER (PARTITION BY state_name, datatype, date) AS that_day,
          date - (dense_rank() OVER (PARTITION BY state_name, datatype ORDER BY date))::INT AS run
      FROM {EVENTS} JOIN {STATION_LOCATIONS} USING (station_id))
GROUP BY state_name, datatype, run"""

COMPOUND_EXTREME_DAYS = f"""
SELECT station_id, date, count(*)::INT AS extreme_count, string_agg(datatype, ',' ORDER BY datatype) AS datatypes
FROM {EVENTS} GROUP BY station_id, date HAVING extreme_count >= 2"""

WEATHER_BEFORE_EXTREMES = f"""
SELECT *, (date - lag(date) OVER {_SERIES_WINDOW})::INT AS days_since_previous
FROM (SELECT *, round(avg(value) FILTER (datatype = 'TMAX') OVER week_before, 6) AS prior_tmax_avg,
          round(avg(value) FILTER (datatype = 'TMIN') OVER week_before, 6) AS prior_tmin_avg,
          round(sum(value) FILTER (datatype = 'PRCP') OVER week_before, 6) AS prior_prcp_total
      FROM {NON_NULL_READINGS}
      WINDOW week_before AS (PARTITION BY station_id ORDER BY date
                             RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
WHERE {extreme()}"""

DAILY_FEATURE_TABLE = f"""
SELECT *, round(avg(tmax) OVER last_week, 6) AS tmax_7d_avg, round(sum(prcp) OVER last_week, 6) AS prcp_7d_total
FROM (SELECT * FROM {NON_NULL_READINGS} WHERE datatype IN ('TMAX', 'TMIN', 'PRCP', 'SNOW', 'SNWD', 'AWND', 'WSF2'))
PIVOT (max(value) FOR datatype IN ('TMAX' AS tmax, 'TMIN' AS tmin, 'PRCP' AS prcp, 'SNOW' AS snow, 'SNWD' AS snwd,
                                   'AWND' AS awnd, 'WSF2' AS wsf2))
WINDOW last_week AS (PARTITION BY station_id ORDER BY date RANGE INTERVAL 6 DAY PRECEDING)"""

MONTHLY_SUMMARIES = f"""
SELECT station_id, datatype, date_trunc('month', date)::DATE AS month_start, count(*)::INT AS day_count,
    min(value) AS min_value, max(value) AS max_value, round(avg(value), 6) AS mean_value,
    round(sum(value), 6) AS total_value, (count(*) FILTER ({extreme()}))::INT AS extreme_days,
    count(*) = day(last_day(min(date))) AS is_complete
FROM {NON_NULL_READINGS} GROUP BY station_id, datatype, month_start"""

WINTER_SUMMARIES = f"""
SELECT *, (rank() OVER (PARTITION BY station_id ORDER BY cold_days DESC))::INT AS cold_rank
FROM (SELECT station_id, (year(date) + (month(date) = 12)::INT)::INT AS winter_year,
          (count(*) FILTER (datatype = 'TMIN'))::INT AS tmin_days,
          (count(*) FILTER (datatype = 'TMIN' AND value < -20))::INT AS cold_days,
          min(value) FILTER (datatype = 'TMIN') AS lowest_tmin,
          round(sum(value) FILTER (datatype = 'SNOW'), 6) AS snow_total,
          max(value) FILTER (datatype = 'SNWD') AS max_depth
      FROM {NON_NULL_READINGS} WHERE datatype IN ('TMIN', 'SNOW', 'SNWD') AND month(date) IN (12, 1, 2) GROUP BY ALL)"""

DAILY_ANOMALIES = f"""
SELECT *, round(avg(value) OVER peers, 6) AS normal, round(value - avg(value) OVER peers, 6) AS anomaly,
    if(count(DISTINCT value) OVER peers > 1,
       round((value - avg(value) OVER peers) / stddev_samp(value) OVER peers, 6), NULL) AS z_score
FROM {TEMPERATURES} WINDOW peers AS (PARTITION BY station_id, datatype, month(date))"""

PERCENTILE_THRESHOLDS = f"""
SELECT station_id, datatype, value_count, mildest_first[(99 * value_count + 99) // 100] AS threshold,
    {CONDITION} AS condition,
    len([x FOR x IN mildest_first IF if(datatype = 'TMIN', x < threshold, x > threshold)]) AS breaches
FROM (SELECT station_id, datatype, count(*) AS value_count, list(value ORDER BY {SEVERITY_SORT_KEY}) AS mildest_first
      FROM {NON_NULL_READINGS} GROUP BY ALL HAVING value_count >= 100)"""

NEIGHBOUR_AGREEMENT = f"""
SELECT station_a, station_b, datatype, {_AGREEMENT_METRICS}
FROM (SELECT a.station_id AS station_a, b.station_id AS station_b, datatype, a.value AS own, b.value AS other
      FROM {_SITE_TEMPERATURES} AS a JOIN {_SITE_TEMPERATURES} AS b USING (location_id, datatype, date) WHERE a.station_id < b.station_id)
GROUP BY ALL"""

SITE_AGREEMENT = f"""
SELECT station_id, datatype, {_AGREEMENT_METRICS}
FROM (SELECT a.station_id, datatype, date, a.value AS own, avg(b.value) AS other
      FROM {_SITE_TEMPERATURES} AS a JOIN {_SITE_TEMPERATURES} AS b USING (location_id, datatype, date)
      WHERE a.station_id <> b.station_id GROUP BY ALL)
GROUP BY ALL"""
