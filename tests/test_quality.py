"""Tests for the SQL layer and data quality checks, using deliberately invalid data."""

from pyspark.sql.functions import col

from skyledger.operators.quality import (
    ColumnTest,
    check_constraints,
    not_null,
    run_column_tests,
)
from skyledger.operators.signals import derive_signals
from skyledger.operators.star import build_dim_date, build_facts
from skyledger.operators.sheet import sheet_to_rule_table
from skyledger.plans import sql_layer
from skyledger.sources.sheet import read_threshold_sheet
from tests.building import make_df, make_input_df, readings, rows, make_series


def test_column_tests_count_nulls_and_duplicates():
    model_df = make_df(
        "site int, code string",
        (1, "a"),
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, "b"),
        (2, None),
        (2, None),
    )
    column_tests = [
        *not_null("site", "code"),
        ColumnTest("code", "unique", "warn", within=("site",)),
    ]
    results_df = run_column_tests("model", model_df, column_tests)
    assert rows(
        results_df, "column_name", "test", "rows_checked", "failures", "status"
    ) == [
        ("code", "not_null", 7, 2, "error"),
        ("code", "unique", 7, 1, "warn"),
        ("site", "not_null", 7, 0, "pass"),
    ]


def test_null_result_counts_as_constraint_violation():
    assert rows(
        check_constraints(
            readings(*make_series([1, -1, None])), {"positive": col("value") > 0}
        )
    ) == [("positive", 3, 2)]


def test_staging_tests_fail_on_errors_but_not_warnings(spark):
    def run_checks(*observations):
        readings_df = readings(*observations)
        sql_layer.create_staging_views(
            build_dim_date(readings_df),
            build_facts(readings_df),
            derive_signals(readings_df.distinct()),
        )
        report = sql_layer.run_staging_tests(spark)
        violations = rows(
            report.results.filter("failures > 0"), "column_name", "status"
        )
        return report.failed, report.results.count(), violations

    assert run_checks(*make_series([1]), *make_series([1])) == (
        False,
        20,
        [("observation_id", "warn")],
    )
    assert run_checks(*make_series([1, None])) == (True, 20, [("value", "error")])


def test_sheet_mart_reports_ignored_lines(spark, tmp_path):
    lines = [
        (1, "TMAX", 90.0, "F"),
        (2, "TMAX", 104.0, "F"),
        (3, "TMAX", 1.0, "K"),
        (4, None, None, None),
    ]
    mart_df = sql_layer.build_sheet_mart(
        readings(*make_series([40, 41])),
        make_input_df("imperial_thresholds", *lines),
        tmp_path,
    )
    assert rows(mart_df, "value", "threshold") == [(41, 40)]
    ignored_lines = rows(spark.table("ignored_sheet_lines"), "line_no", "verdict")
    assert ignored_lines == [(1, "overridden"), (3, "unusable"), (4, "unusable")]


def test_last_line_takes_precedence_in_unnumbered_sheet(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text(
        "datatype,threshold,unit\nTMAX,104,F\nTMAX,95,F\n"
    )
    assert rows(
        sheet_to_rule_table(read_threshold_sheet(spark, str(tmp_path / "sheet.csv")))
    ) == [("TMAX", 35, None)]
