"""The SQL layer over the lake: staging views, mart tables, the threshold sheet, and data quality tests."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    year,
)

from skyledger.functions.dates import season
from skyledger.operators import marts
from skyledger.operators.events import detect_events_from_rule_table
from skyledger.operators.quality import (
    ColumnTest,
    not_null,
    run_column_tests,
    union_all,
)
from skyledger.operators.sheet import validate_sheet_lines, sheet_to_rule_table
from skyledger.plans.dictionary import COLUMN_DESCRIPTIONS, MART_MODELS, STAGING_MODELS
from skyledger.session import durable, run_concurrently, small_splits
from skyledger.sinks.catalog import describe_table, write_table
from skyledger.sinks.lake import DATES, FACTS, SIGNALS, Lake
from skyledger.sources.sheet import read_threshold_sheet, get_default_threshold_sheet

logger = logging.getLogger(__name__)

MODEL_KINDS = {
    "threshold_sheet": "table",
    "stg_observations": "view",
    "stg_date": "view",
    "stg_weather_signals": "view",
    "mart_extreme_weather": "table",
    "mart_weather_signals": "table",
}

STAGING_TESTS = {
    "stg_observations": [
        *not_null("observation_id", "date_id", "datatype", "value"),
        ColumnTest("observation_id", "unique", severity="warn", within=("station_id",)),
    ],
    "stg_date": [
        *not_null("date_id", "date", "year", "month", "day", "season", "is_weekend"),
        ColumnTest("date_id", "unique"),
    ],
    "stg_weather_signals": not_null(
        "date",
        "datatype",
        "value",
        "deviation",
        "is_extreme",
        "severity_score",
        "consecutive_days",
    ),
}


@dataclass(frozen=True)
class StagingReport:
    """Staging test results. ``failed`` is true if a test of severity ``error`` failed; warnings do not count."""

    results: DataFrame
    failed: bool


def create_staging_views(
    dim_date: DataFrame,
    facts: DataFrame | None = None,
    signals: DataFrame | None = None,
) -> None:
    """Create temporary staging views for the date dimension and, if provided, the facts and signals."""
    marts.stage_dates(dim_date).createOrReplaceTempView("stg_date")
    if facts is not None:
        marts.stage_observations(facts).createOrReplaceTempView("stg_observations")
    if signals is not None:
        marts.stage_signals(signals).createOrReplaceTempView("stg_weather_signals")


def register_lake_staging(lake: Lake) -> None:
    """Register the fact, date and signal tables in the catalog and create documented staging views over them.

    Both the tables and the views reflect subsequent loads.
    """
    for spec in (FACTS, DATES, SIGNALS):
        lake.register(spec)
    for name, model in STAGING_MODELS.items():
        columns_ddl = ", ".join(
            f"{column} COMMENT {COLUMN_DESCRIPTIONS[column]!r}"
            for column in model.columns
        )
        lake.spark.catalog.dropTempView(name)
        lake.spark.sql(
            f"CREATE OR REPLACE VIEW {name} ({columns_ddl}) COMMENT {model.description!r} "
            f"AS SELECT {', '.join(model.columns)} FROM {model.built_from[0]} WHERE {model.condition}"
        )


def build_extremes_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the ``mart_extreme_weather`` table from the staging views."""
    mart = marts.select_extremes_mart(
        spark.table("stg_observations"), spark.table("stg_date")
    )
    return _write_mart(mart, "mart_extreme_weather", folder)


def build_signals_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the ``mart_weather_signals`` table from the staging views."""
    mart = marts.select_signals_mart(
        spark.table("stg_weather_signals"), spark.table("stg_date")
    )
    return _write_mart(mart, "mart_weather_signals", folder)


def build_sheet_mart(readings: DataFrame, sheet: DataFrame, folder: str) -> DataFrame:
    """Rebuild the ``mart_sheet_extremes`` table from the readings that breach the sheet's imperial-unit thresholds.

    Invalid or overridden sheet lines are written to the ``ignored_sheet_lines`` table.
    """
    events = detect_events_from_rule_table(readings, sheet_to_rule_table(sheet))
    mart = events.withColumns({"year": year("date"), "season": season("date")})
    ignored_lines = write_table(
        validate_sheet_lines(sheet).filter(col("verdict") != "used"),
        "ignored_sheet_lines",
        folder,
    )
    if count := ignored_lines.count():
        logger.warning(
            "ignored %d lines of the threshold sheet; see the table ignored_sheet_lines",
            count,
        )
    return write_table(mart, "mart_sheet_extremes", folder)


def build_models(lake: Lake, sheet_path: str | None = None) -> None:
    """Build all models from the lake's tables: first the views, then the tables in the ``marts`` directory."""
    spark, folder = lake.spark, f"{lake.root}/marts"
    sheet = (
        read_threshold_sheet(spark, sheet_path)
        if sheet_path
        else get_default_threshold_sheet(spark)
    )
    register_lake_staging(lake)
    tasks = [
        lambda: write_table(sheet, "threshold_sheet", folder),
        lambda: build_extremes_mart(spark, folder),
        lambda: build_signals_mart(spark, folder),
    ]
    with small_splits(spark):
        run_concurrently(spark, tasks)


def count_model_rows(spark: SparkSession) -> DataFrame:
    """Return each model's kind (table or view) and its row count when queried by name."""
    return union_all(
        spark.table(model).agg(
            lit(model).alias("model"),
            lit(kind).alias("kind"),
            F.count("*").alias("row_count"),
        )
        for model, kind in MODEL_KINDS.items()
    )


def build_data_dictionary(spark: SparkSession) -> DataFrame:
    """Return one row per column of the built staging views and marts, with lineage, row count and null count.

    Names, types and descriptions are read from the catalog, so the result matches what SQL users see.
    """

    def profile_columns(name: str, built_from: tuple[str, ...]) -> DataFrame:
        table_info = describe_table(spark, name)
        columns = [
            struct(
                lit(name).alias("model"),
                lit(column["name"]).alias("column_name"),
                lit(column["type"]["name"]).alias("data_type"),
                lit(sorted(built_from)).alias("built_from"),
                F.count("*").alias("row_count"),
                count_if(isnull(column["name"])).alias("null_count"),
                lit(table_info["comment"]).alias("model_description"),
                lit(column["comment"]).alias("column_description"),
            )
            for column in table_info["columns"]
        ]
        return (
            spark.table(name)
            .agg(array(*columns).alias("columns"))
            .select(inline("columns"))
        )

    return union_all(
        profile_columns(name, model.built_from)
        for name, model in (STAGING_MODELS | MART_MODELS).items()
    )


def run_staging_tests(
    spark: SparkSession, tests: dict[str, list[ColumnTest]] = STAGING_TESTS
) -> StagingReport:
    """Run the data quality tests on the staging views. Failures are reported without stopping the remaining tests."""
    results = durable(
        union_all(
            run_column_tests(model, spark.table(model), tests[model]) for model in tests
        )
    )
    error_count = results.filter(col("status") == "error").count()
    if error_count:
        logger.error("the staging tests failed: %d of them found errors", error_count)
    return StagingReport(results, failed=error_count > 0)


def _write_mart(mart: DataFrame, name: str, folder: str) -> DataFrame:
    commented_columns = [
        col(column).alias(column, metadata={"comment": COLUMN_DESCRIPTIONS[column]})
        for column in mart.columns
    ]
    return write_table(
        mart.select(*commented_columns), name, folder, MART_MODELS[name].description
    )
