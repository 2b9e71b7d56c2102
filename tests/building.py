"""Helpers for building small DataFrames and collecting results as plain tuples."""

import json
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import INPUT_SCHEMAS, READING_SCHEMA
from tests.awkward import make_arrow_table

NOON = datetime(2025, 6, 1, 12, tzinfo=timezone.utc)


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is 2024-01-01."""
    return date(2024, 1, 1) + timedelta(days=number - 1)


def make_df(schema: str, *data: tuple) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(schema, list(data)))


def make_input_df(table_name: str, *data: tuple) -> DataFrame:
    return make_df(INPUT_SCHEMAS[table_name], *data)


def readings(*data: tuple) -> DataFrame:
    return make_df(READING_SCHEMA, *data)


def make_series(
    values: list[float | None],
    datatype: str = "TMAX",
    station: str = "A",
    first_day: int = 1,
) -> list[tuple]:
    """Build readings for one series on consecutive days."""
    return [
        (station, day(first_day + offset), datatype, value)
        for offset, value in enumerate(values)
    ]


def log(*data: tuple) -> DataFrame:
    """Build an ingestion log with the given readings loaded in order, one minute apart."""
    return make_input_df(
        "readings",
        *[
            (seq, *row, 1, NOON + timedelta(minutes=seq))
            for seq, row in enumerate(data)
        ],
    )


def record(day_number: int, station: str | None = "A", **measurements) -> dict:
    return {"DATE": f"{day(day_number)}T00:00:00", "STATION": station, **measurements}


def page(
    page_id: int,
    body: list | str | None,
    status: int | None = 200,
    request_id: int = 1,
    offset: int = 0,
):
    return (
        page_id,
        request_id,
        offset,
        status,
        NOON,
        json.dumps(body) if isinstance(body, list) else body,
    )


def rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect all rows as tuples in ascending order, nulls first."""
    selected_df = result.select(*columns) if columns else result
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def collect_by_date(result: DataFrame, column: str) -> list:
    return [value for _, value in rows(result, "date", column)]


def to_local_path(directory: str | Path) -> Path:
    return Path(str(directory).removeprefix("file:"))


def list_data_files(directory: str | Path) -> set[Path]:
    files = set(to_local_path(directory).rglob("part-*"))
    assert files, f"no data files in {directory}"
    return files
