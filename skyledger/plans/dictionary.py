"""Data dictionary for the SQL layer: model descriptions, lineage and column descriptions."""

from dataclasses import dataclass

from skyledger.operators.marts import (
    STG_DATE_COLUMNS,
    STG_OBSERVATION_COLUMNS,
    STG_SIGNAL_COLUMNS,
)
from skyledger.sinks.lake import DATES, FACTS, SIGNALS

# Descriptions are shared because a column name has the same meaning in every model.
COLUMN_DESCRIPTIONS = {
    "station_id": "The station that took the reading.",
    "observation_id": "The date and datatype joined by an underscore; unique within a station.",
    "date_id": "The day as the integer yyyyMMdd; the key of the calendar.",
    "location_id": "The site of the station; null if none is configured.",
    "datatype": "What was measured, such as TMAX or PRCP, as the feed spells it.",
    "value": "The measurement in degrees Celsius, millimetres or metres per second; null if missing or flagged.",
    "is_extreme": "Whether the value lay strictly beyond its threshold when it was loaded.",
    "date": "The calendar day of the observation.",
    "year": "The calendar year.",
    "month": "The month of the year, from 1 to 12.",
    "day": "The day of the month.",
    "season": "Winter (December to February), Spring, Summer or Fall.",
    "is_weekend": "Whether the day is a Saturday or a Sunday.",
    "rolling_avg_7d": "The mean of this value and up to 6 before it in its series.",
    "rolling_avg_30d": "The mean of this value and up to 29 before it in its series.",
    "deviation": "The value minus its mean over 7 values.",
    "severity_score": "From 0 at the threshold to 1 at the worst value of the series; 0 unless extreme.",
    "consecutive_days": "The position in the present run of extreme values; 0 unless extreme.",
}


@dataclass(frozen=True)
class ModelSpec:
    """Model metadata. A staging view selects ``columns`` from a single source, optionally filtered by ``condition``."""

    description: str
    built_from: tuple[str, ...]
    columns: tuple[str, ...] = ()
    condition: str = "true"


STAGING_MODELS = {
    "stg_observations": ModelSpec(
        "Every stored reading with its keys and extreme flag. The date is reached through stg_date.",
        (FACTS.name,),
        STG_OBSERVATION_COLUMNS,
    ),
    "stg_date": ModelSpec(
        "One row for each day on which anything was observed.",
        (DATES.name,),
        STG_DATE_COLUMNS,
        "date IS NOT NULL",
    ),
    "stg_weather_signals": ModelSpec(
        "The time-series features of every reading that has a value.",
        (SIGNALS.name,),
        STG_SIGNAL_COLUMNS,
    ),
}
MART_MODELS = {
    "mart_extreme_weather": ModelSpec(
        "The extreme readings with their calendar attributes.",
        ("stg_date", "stg_observations"),
    ),
    "mart_weather_signals": ModelSpec(
        "All signals with their calendar attributes, for trends.",
        ("stg_date", "stg_weather_signals"),
    ),
}
