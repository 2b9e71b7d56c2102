"""Compare Spark results with DuckDB's over the same tables."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.schemas import INPUT_SCHEMAS

# The engines sum doubles in different orders, so a value rounded to six decimals may differ in the last digit.
FLOAT_TOLERANCE = 1.01e-6


def open_tables(
    data_dir: str, tables: Iterable[str] = INPUT_SCHEMAS
) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each of the ``tables`` in ``data_dir``."""
    connection = duckdb.connect()
    for name in tables:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(
    result: DataFrame, data_dir: str, query: str, tables: Iterable[str] = INPUT_SCHEMAS
) -> None:
    """Assert that ``result`` has the columns, types and rows returned by ``query``, ignoring row order."""
    with open_tables(data_dir, tables) as connection:
        expected = connection.sql(query).to_arrow_table()
    actual = result.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if actual_row != expected_row:
            assert all(
                map(_values_match, actual_row, expected_row)
            ), f"{actual_row} is not {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def get_type_name(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {data_type.value_type}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, get_type_name(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table):
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in sorted_table.columns
    ]
    return zip(*(column.to_pylist() for column in columns))


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=FLOAT_TOLERANCE)
    return actual == expected
