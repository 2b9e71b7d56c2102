"""DuckDB reference SQL for ``queries.marts``."""

from skyledger.plans.dictionary import COLUMN_DESCRIPTIONS, MART_MODELS, STAGING_MODELS
from skyledger.queries.inputs_sql import (
    CALENDAR_COLUMNS,
    CONDITION,
    CURRENT_READINGS,
    EVENTS,
    KEY_COLUMNS,
    OBSERVATION_ID,
    SEASON,
    SHEET_BOUNDS,
    SHEET_BREACH,
    NON_NULL_READINGS,
    signals,
)
from skyledger.queries.tables_sql import (
    DIM_DATE,
    FACT_WEATHER_OBSERVATIONS,
    WEATHER_SIGNALS,
)

BUILD_SQL_MODELS = f"""
SELECT 'stg_observations' AS model, 'view' AS kind, count(*) AS row_count FROM {CURRENT_READINGS}
UNION ALL SELECT 'stg_date', 'view', count(DISTINCT date) FROM readings
UNION ALL SELECT 'stg_weather_signals', 'view', count(*) FROM {NON_NULL_READINGS}
UNION ALL SELECT 'mart_extreme_weather', 'table', count(*) FROM {EVENTS}
UNION ALL SELECT 'mart_weather_signals', 'table', count(*) FROM {NON_NULL_READINGS}
UNION ALL SELECT 'threshold_sheet', 'table', count(*) FROM imperial_thresholds WHERE datatype <> ''"""

MART_EXTREME_WEATHER = f"""
SELECT station_id, {OBSERVATION_ID} AS observation_id, datatype, value, date, {CALENDAR_COLUMNS} FROM {EVENTS}"""

MART_WEATHER_SIGNALS = f"SELECT {KEY_COLUMNS}, * EXCLUDE ({KEY_COLUMNS}), {CALENDAR_COLUMNS} FROM {signals(CURRENT_READINGS)}"

IMPERIAL_THRESHOLD_MART = f"""
SELECT {KEY_COLUMNS}, value, sheet_bound AS threshold, {CONDITION} AS condition, year(date)::INT AS year, {SEASON} AS season
FROM {NON_NULL_READINGS} JOIN {SHEET_BOUNDS} USING (datatype) WHERE {SHEET_BREACH}"""

STAGING_TESTS = f"""
SELECT *, if(failures = 0, 'pass', severity) AS status
FROM (
    SELECT 'stg_observations' AS model, unnest(['observation_id', 'date_id', 'datatype', 'value']) AS column_name,
        'not_null' AS test, 'error' AS severity, total AS rows_checked,
        unnest([total - dates, total - dates, 0, total - numbers]) AS failures
    FROM (SELECT count(*) AS total, count(date) AS dates, count(value) AS numbers FROM readings)
    UNION ALL
    SELECT 'stg_observations', 'observation_id', 'unique', 'warn', (SELECT count(*) FROM readings), count(*)
    FROM (SELECT 1 FROM readings WHERE date IS NOT NULL GROUP BY {KEY_COLUMNS} HAVING count(*) > 1)
    UNION ALL
    SELECT 'stg_date', unnest(['date_id', 'date', 'year', 'month', 'day', 'season', 'is_weekend']),
        'not_null', 'error', (SELECT count(DISTINCT date) FROM readings), 0
    UNION ALL
    SELECT 'stg_date', 'date_id', 'unique', 'error', count(DISTINCT date), 0 FROM readings
    UNION ALL
    SELECT 'stg_weather_signals',
        unnest(['date', 'datatype', 'value', 'deviation', 'is_extreme', 'severity_score', 'consecutive_days']),
        'not_null', 'error', (SELECT count(*) FROM {NON_NULL_READINGS}), 0)"""

_MODELS = {
    "stg_observations": (
        ["fact_weather_observations"],
        f"SELECT * EXCLUDE (date) FROM ({FACT_WEATHER_OBSERVATIONS})",
    ),
    "stg_date": (["dim_date"], DIM_DATE),
    "stg_weather_signals": (["weather_signals"], WEATHER_SIGNALS),
    "mart_extreme_weather": (["stg_date", "stg_observations"], MART_EXTREME_WEATHER),
    "mart_weather_signals": (["stg_date", "stg_weather_signals"], MART_WEATHER_SIGNALS),
}

MODEL_CATALOG = " UNION ALL ".join(
    f"""
SELECT '{model}' AS model, column_name, replace(replace(lower(column_type), 'varchar', 'string'), 'integer', 'int')
        AS data_type,
    {sources} AS built_from, row_count, row_count - filled AS null_count,
    {(STAGING_MODELS | MART_MODELS)[model].description!r} AS model_description,
    (MAP {COLUMN_DESCRIPTIONS})[column_name] AS column_description
FROM (DESCRIBE {query})
JOIN (FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM ({query}))
      UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))) USING (column_name)"""
    for model, (sources, query) in _MODELS.items()
)
