"""Small input tables covering many edge cases. All stations, values and malformed strings are synthetic."""

import json
import math
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from skyledger.schemas import DOCUMENTED_DATATYPES, INPUT_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}

# The last two sort differently by code point than in UTF-16.
STATIONS = ["A", "a", "A ", "", "B/x=1", "é", "é", "～", "\U0001f327"]
DATATYPES = [*DOCUMENTED_DATATYPES, "TMAX", "TMIN", "tmax", "TMAX ", "", "TEMPÉRATURE"]
VALUES_IN_TENTHS = [
    350,
    351,
    378,
    379,
    400,
    -200,
    -201,
    -372,
    -373,
    250,
    251,
    500,
    762,
    763,
    1524,
    0,
    -5,
    -9999,
    None,
]
RAW_CELL_VALUES = [
    "320",
    " 400 ",
    "+5",
    "-250",
    "-0",
    "007",
    "T",
    "",
    " ",
    "3.5",
    "1e2",
    "NaN",
    "1_0",
    "12\n",
    "\t12",
    "٣",
]
RAW_CELL_VALUES += ["9223372036854775808", None, None]
DATE_STRINGS = [
    "2024-02-29",
    "2025-12-30T23:00:00-08:00",
    "2025-12-31",
    "2026-01-01",
    "2016-01-01",
    "2016-01-01 x",
]
DATE_STRINGS += [
    "2015-12-31",
    "2014-02-27",
    "2023-02-29",
    "2024-1-5",
    " 2024-01-05",
    "20240105",
    "",
    None,
]
MALFORMED_BODIES = [
    None,
    "",
    "[",
    "null",
    "{}",
    '{"DATE":"2024-01-01"}',
    '["x"]',
    "[null]",
    "[[]]",
    "[{}] x",
    "[{}]]",
]
MALFORMED_BODIES += ["[{},1]", "[{'DATE':'2024-01-01'}]", '[{"TMAX":"1"}']
MIDNIGHT = datetime(2025, 12, 1, tzinfo=timezone.utc)


def make_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows and a flat DDL schema."""
    fields = [
        (name, ARROW_TYPES[type_name])
        for name, type_name in (column.split() for column in schema.split(", "))
    ]
    return pa.table(
        [[row[index] for row in rows] for index in range(len(fields))],
        pa.schema(fields),
    )


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables to ``output_dir``. Tables that are not provided are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate the rows of each input table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "readings": _add_duplicates(rng, _readings(rng)),
        "reading_updates": _add_duplicates(rng, _generate_updates(rng)),
        "daily_records": _add_duplicates(rng, _records(rng)),
        "fetch_requests": _requests(rng),
        "monthly_archive": [],
        "api_pages": _add_duplicates(rng, _generate_pages(rng)),
        "stations": [
            ("A", 1, "FIPS:07", "both"),
            ("a", 1, None, "crossed"),
            ("A ", 1, "FIPS:07:113", "none"),
            ("", 2, "FIPS:", None),
            ("B/x=1", None, "08", "unknown"),
            ("é", 3, " 07", "both"),
            ("～", 4, "FIPS:99", "both"),
            ("\U0001f327", 4, "FIPS:09", "crossed"),
            ("silent", 5, "silent", None),
        ],
        "cursor_files": [
            ("A", '{"last_run_date": "2016-01-01"}'),
            ("a", '{"runs": [1], "last_run_date": "2015-12-31"}'),
            ("A ", '{"last_run_date": "2025-12-31"}'),
            ("", '{"last_run_date": "2026-01-01"}'),
            ("B/x=1", '{"last_run_date": "2004-02-29"}'),
            ("é", '[{"last_run_date": "2020-01-01"}]'),
            ("～", '{"last_run_date": "2020-01-01T00:00"}'),
            ("\U0001f327", '{"last_run_date": "2020-01-01"} x'),
            ("silent", '{"last_run_date": "2020-02-29"}'),
            ("retired", None),
        ],
        "location_lookup": [
            ("07", "North", "NO", "Upland"),
            ("08", "North", "NO", "Upland"),
            ("09", "Süd", "SU", "Coast"),
            ("silent", "East", "EA", "Coast"),
        ],
        "threshold_rules": [
            ("both", "TMAX", 35.0, -20.0),
            ("both", "TMIN", None, -20.0),
            ("crossed", "TMAX", 0.0, 37.8),
            ("none", "TMAX", None, None),
        ],
        "imperial_thresholds": [
            (1, "TMAX", 95.0, "F"),
            (2, "TMAX", 100.04, "F"),
            (3, "TMAX", 1.0, "f"),
            (4, "TMIN", -4.0, "F"),
            (5, "SNOW", 3.0, "inches"),
            (6, "AWND", 25.0, "mph"),
            (7, "EVAP", 1.0, "inches"),
            (8, "PRCP", None, "inches"),
            (9, "", 1.0, "inches"),
            (10, None, None, None),
        ],
    }


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _generate_reading(rng: random.Random) -> tuple:
    start = rng.choice([date(1969, 12, 27), date(2014, 12, 27), date(2025, 11, 25)])
    day = None if rng.random() < 0.03 else start + timedelta(days=rng.randrange(12))
    tenths = rng.choice(VALUES_IN_TENTHS)
    return (
        rng.choice(STATIONS),
        day,
        rng.choice(DATATYPES),
        None if tenths is None else tenths / 10,
    )


def _readings(rng: random.Random) -> list[tuple]:
    readings = [_generate_reading(rng) for _ in range(4000)]
    for station, years in (("A", 3), ("a", 1)):
        for offset in range(365 * years):
            day = date(2001, 1, 1) + timedelta(days=offset)
            seasonal_delta = -150 * math.cos(offset / 58.1)
            readings.append(
                (station, day, "TMAX", int(seasonal_delta + rng.gauss(200, 40)) / 10)
            )
            readings.append((station, day, "TMIN", -3.3))
    timestamps = [
        MIDNIGHT + timedelta(hours=hours, microseconds=micros)
        for hours in (0, 24, 60)
        for micros in (-1, 0)
    ]
    return [
        (3 * seq - 50, *row, rng.randrange(3), rng.choice(timestamps))
        for seq, row in enumerate(readings)
    ]


def _generate_updates(rng: random.Random) -> list[tuple]:
    remarks = [
        None,
        "",
        " ",
        "null",
        'a "b", c\\',
        "two\nlines",
        "cr\rlf\r\n",
        " 積雪 ",
        "#",
        '"',
        '""',
    ]
    return [
        (seq - 10, *_generate_reading(rng), rng.choice(remarks)) for seq in range(600)
    ]


def _records(rng: random.Random) -> list[tuple]:
    return [
        (
            seq,
            rng.choice([*STATIONS, None]),
            rng.choice(DATE_STRINGS),
            *rng.choices(RAW_CELL_VALUES, k=7),
        )
        for seq in range(500)
    ]


def _requests(rng: random.Random) -> list[tuple]:
    days = [
        date.min,
        date(1969, 12, 31),
        date(1970, 1, 1),
        date(2015, 1, 2),
        date(2025, 11, 30),
        date.max,
    ]
    data_types = [None, "", "TMAX", " TMAX , PRCP,PRCP", "tmax,", "\tTMIN"]
    return [
        (
            request_id,
            rng.choices([*STATIONS, None], k=rng.randrange(4)),
            rng.choice(data_types),
            rng.choice(days),
            rng.choice(days),
            rng.choice([1, 2, 2, 3, 2**31 - 1]),
            MIDNIGHT,
        )
        for request_id in range(60)
    ]


def _generate_pages(rng: random.Random) -> list[tuple]:
    def generate_record() -> dict:
        fields = {
            "DATE": rng.choice(DATE_STRINGS),
            "STATION": rng.choice([*STATIONS, None]),
        }
        fields |= {
            key: rng.choice([*RAW_CELL_VALUES, 351, -7])
            for key in rng.sample([*DATATYPES, "Station", "a.b"], 3)
        }
        return {key: value for key, value in fields.items() if rng.random() < 0.9}

    delays = [-1, 0, 30_000_000, 30_000_001, 30_001_999, 90_000_000]
    return [
        (
            page_id,
            rng.randrange(5, 65),
            rng.choice([0, 0, 0, 1, 2, 2, 3, 4, 6, -2]),
            rng.choice([200] * 9 + [None, 502]),
            MIDNIGHT + timedelta(microseconds=rng.choice(delays)),
            (
                rng.choice(MALFORMED_BODIES)
                if rng.random() < 0.2
                else json.dumps([generate_record() for _ in range(page_id % 5)])
            ),
        )
        for page_id in range(400)
    ]
