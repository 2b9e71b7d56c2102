"""DuckDB reference SQL for the queries in ``queries.estimates`` that have a closed-form solution."""

from skyledger.queries.inputs_sql import TEMPERATURES

_PLAUSIBLE_TEMPERATURES = (
    f"(SELECT * FROM {TEMPERATURES} WHERE value BETWEEN -90 AND 60)"
)

TEMPERATURE_TRENDS = f"""
SELECT station_id, datatype, count(*)::INT AS year_count, min(year) AS first_year, max(year) AS last_year,
    if(count(*) > 1, round(10 * regr_slope(mean, year), 6), NULL) AS trend_per_decade
FROM (SELECT station_id, datatype, year(date)::INT AS year, avg(value) AS mean
      FROM {_PLAUSIBLE_TEMPERATURES} GROUP BY ALL HAVING count(*) >= 300)
GROUP BY ALL"""

# Fit the two coefficients sequentially, first regressing the cosine term out of the value and the sine term.
SEASONAL_CYCLE_FIT = f"""
WITH terms AS (
    SELECT *, cos(2 * pi() * dayofyear(date) / 365.25) AS c, sin(2 * pi() * dayofyear(date) / 365.25) AS s
    FROM {_PLAUSIBLE_TEMPERATURES} QUALIFY count(DISTINCT month(date)) OVER (PARTITION BY station_id, datatype) = 12),
rest AS (SELECT *, s - c * regr_slope(s, c) OVER (PARTITION BY station_id, datatype) AS s_rest FROM terms),
sine AS (SELECT *, regr_slope(value, s_rest) OVER (PARTITION BY station_id, datatype) AS b FROM rest),
fitted AS (
    SELECT *, regr_slope(value - b * s, c) OVER series AS a, regr_intercept(value - b * s, c) OVER series AS m
    FROM sine WINDOW series AS (PARTITION BY station_id, datatype))
SELECT station_id, datatype, count(*) AS value_count, round(min(m), 6) AS mean_level, round(min(a), 6) AS cos_term,
    round(min(b), 6) AS sin_term, round(sqrt(avg((value - m - a * c - b * s) ** 2)), 6) AS rmse
FROM fitted GROUP BY ALL"""
