"""The SQL layer: staging views, marts and their tests. Models are registered in the session's current database."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.gathering import BY_SERIES
from skyledger.operators.signals import derive_signals
from skyledger.operators.star import build_dim_date, build_facts
from skyledger.plans import sql_layer
from skyledger.plans.loading import derive_from_facts, laid_out_facts, replace_tables
from skyledger.queries.inputs import read_current_readings, read_non_null_readings
from skyledger.session import scratch_folder
from skyledger.sinks.exports import append_csv
from skyledger.sinks.keyed import get_file_layout
from skyledger.sinks.lake import FACTS, Lake
from skyledger.sources.tables import read_table


def build_sql_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact, date and signal tables, build all models from them, and return each model's row count."""
    lake = _create_source_lake(spark, data_dir)
    sheet_path = f"{lake.root}/sheets/thresholds"
    append_csv(read_table(spark, data_dir, "imperial_thresholds"), sheet_path)
    sql_layer.build_models(lake, sheet_path)
    return sql_layer.count_model_rows(spark)


def model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SQL layer, and list every model's columns with descriptions, lineage, row counts and null counts."""
    sql_layer.build_models(_create_source_lake(spark, data_dir))
    return sql_layer.build_data_dictionary(spark)


def mart_extreme_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the mart of extreme observations with their calendar attributes."""
    sql_layer.create_staging_views(
        _build_calendar(spark, data_dir),
        facts=build_facts(read_current_readings(spark, data_dir)),
    )
    return sql_layer.build_extremes_mart(spark, scratch_folder(spark, "marts"))


def mart_weather_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the mart of signals with their calendar attributes."""
    signals = derive_signals(read_current_readings(spark, data_dir, BY_SERIES))
    sql_layer.create_staging_views(_build_calendar(spark, data_dir), signals=signals)
    return sql_layer.build_signals_mart(spark, scratch_folder(spark, "marts"))


def imperial_threshold_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of extremes from the imperial threshold sheet instead of the stored flag."""
    threshold_sheet = read_table(spark, data_dir, "imperial_thresholds")
    return sql_layer.build_sheet_mart(
        read_non_null_readings(spark, data_dir),
        threshold_sheet,
        scratch_folder(spark, "marts"),
    )


def staging_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared staging tests, with observations built from the readings log before deduplication."""
    facts = build_facts(read_table(spark, data_dir, "readings"))
    signals = derive_signals(read_current_readings(spark, data_dir))
    sql_layer.create_staging_views(_build_calendar(spark, data_dir), facts, signals)
    return sql_layer.run_staging_tests(spark).results


def _create_source_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake(spark, scratch_folder(spark, "lake"))
    history = read_current_readings(spark, data_dir, get_file_layout())
    log_row_count = read_table(spark, data_dir, "readings").count()
    stations = read_table(spark, data_dir, "stations")
    replace_tables(
        lake,
        {FACTS: laid_out_facts(history, log_row_count, stations)},
        is_laid_out=True,
    )
    derive_from_facts(lake)
    return lake


def _build_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_dim_date(read_table(spark, data_dir, "readings"))
