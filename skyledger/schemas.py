"""Schemas and natural keys of the input and output tables."""

READING_KEY = ["station_id", "date", "datatype"]
SERIES_KEY = ["station_id", "datatype"]

# Documented datatypes: maximum and minimum temperature (degrees Celsius); precipitation, snowfall and
# snow depth (mm); average and fastest wind speed (m/s). Any other datatypes in the feed are also loaded.
DOCUMENTED_DATATYPES = ("TMAX", "TMIN", "PRCP", "SNOW", "SNWD", "AWND", "WSF2")
TEMPERATURE_DATATYPES = ("TMAX", "TMIN")
NON_NEGATIVE_DATATYPES = ("PRCP", "SNOW", "SNWD", "AWND", "WSF2")

READING_SCHEMA = "station_id string, date date, datatype string, value double"

INPUT_SCHEMAS = {
    "readings": f"ingest_seq bigint, {READING_SCHEMA}, load_id bigint, loaded_at timestamp",
    "reading_updates": f"update_seq bigint, {READING_SCHEMA}, remark string",
    "daily_records": (
        "record_seq bigint, station_id string, date_text string, "
        "tmax string, tmin string, prcp string, snow string, snwd string, awnd string, wsf2 string"
    ),
    "fetch_requests": (
        "request_id bigint, station_ids array<string>, data_types string, "
        "start_date date, end_date date, page_limit int, requested_at timestamp"
    ),
    "api_pages": (
        "page_id bigint, request_id bigint, page_offset int, http_status int, "
        "fetched_at timestamp, body string"
    ),
    "stations": "station_id string, location_id bigint, location_ref string, rule_set string",
    "cursor_files": "station_id string, body string",
    "monthly_archive": "archive_seq bigint, station_id string, month_start date, datatype string, value double",
    "location_lookup": "fips_code string, state_name string, state_abbr string, region string",
    "threshold_rules": "rule_set string, datatype string, above double, below double",
    "imperial_thresholds": "line_no bigint, datatype string, threshold double, unit string",
}

EVENT_SCHEMA = f"{READING_SCHEMA}, threshold double, condition string"
SIGNAL_SCHEMA = (
    f"{READING_SCHEMA}, rolling_avg_7d double, rolling_avg_30d double, deviation double, "
    "is_extreme boolean, severity_score double, consecutive_days int"
)
FACT_SCHEMA = (
    "station_id string, observation_id string, date_id int, date date, location_id bigint, "
    "datatype string, value double, is_extreme boolean"
)
DIM_DATE_SCHEMA = "date_id int, date date, year int, month int, day int, season string, is_weekend boolean"
DIM_LOCATION_SCHEMA = "location_id bigint, fips_code string, state_name string, state_abbr string, region string"

REJECTED_PAGE_SCHEMA = "page_id bigint, position int, reason string, payload string"
REJECTED_RECORD_SCHEMA = f"{INPUT_SCHEMAS['daily_records']}, reason string"
RUN_LOG_SCHEMA = (
    "station_id string, start_date date, end_date date, "
    "loaded_rows bigint, loaded_days bigint, stored_rows bigint, stored_days bigint"
)
