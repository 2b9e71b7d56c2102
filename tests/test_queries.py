"""Check each query that has reference SQL against DuckDB's result on the same tables."""

from importlib import import_module

import pytest

from skyledger.queries import all_queries
from tests.comparing import assert_matches_sql

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, SQL_STATEMENTS[name])


def test_only_estimate_queries_lack_reference_sql():
    assert {
        QUERIES[name].__module__ for name in QUERIES.keys() - SQL_STATEMENTS.keys()
    } == {"skyledger.queries.estimates"}


@pytest.mark.parametrize(
    "name, column", [("dim_date", "date"), ("extreme_cold_days_by_decade", "decade")]
)
def test_ordered_queries_sort_ascending(spark, awkward_dir, name, column):
    values = [row[column] for row in QUERIES[name](spark, awkward_dir).collect()]
    assert len(values) > 1 and values == sorted(values)
