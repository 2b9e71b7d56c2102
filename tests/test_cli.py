"""End-to-end CLI tests, from loading landed pages to querying with SQL."""

import uuid

import pandas as pd
import pytest

from skyledger.cli import main
from skyledger.sinks.lake import DATES, FACTS, RAW, Lake
from tests.awkward import write_tables
from tests.building import NOON, day, page, record, rows


@pytest.fixture
def inputs(tmp_path) -> str:
    tables = {
        "api_pages": [page(1, [record(1, TMAX="300"), record(2, TMAX="100")])],
        "stations": [("A", 1, "07", None)],
        "cursor_files": [("A", '{"last_run_date": "2024-01-02"}')],
        "daily_records": [(1, "A", "2024-01-03", "360", *[None] * 6)],
        "readings": [(1, "A", day(1), "TMAX", 40.0, 1, NOON)],
        "reading_updates": [(1, "A", day(2), "TMAX", 10.0, None)],
        "fetch_requests": [(7, ["A"], "TMAX", day(1), day(9), 2, NOON)],
    }
    return write_tables(tmp_path, tables)


def test_load_sql_and_check_commands(spark, inputs, tmp_path, capsys):
    lake_root, rules_path, output_path = (
        str(tmp_path / name) for name in ("lake", "rules.json", "answer")
    )
    (tmp_path / "rules.json").write_text('{"TMAX": {"above": 25}}')
    assert (
        main(["load", "--inputs", inputs, "--lake", lake_root, "--rules", rules_path])
        == 0
    )
    assert "loaded 2 readings" in capsys.readouterr().out
    assert (
        main(
            [
                "sql",
                "SELECT date, threshold FROM extreme_weather",
                "--lake",
                lake_root,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert rows(spark.read.parquet(output_path)) == [(day(1), 25)]
    assert main(["check", "--lake", lake_root, "--rules", rules_path]) == 0
    Lake(spark, lake_root).table(DATES).clear()
    assert main(["check", "--lake", lake_root, "--rules", rules_path]) == 1


def test_daily_run_extends_history_imported_from_station_files(spark, inputs, tmp_path):
    history = {
        "date": ["2024-01-01", "2024-01-02"],
        "type": "TMAX",
        "value": [30.0, float("nan")],
    }
    pd.DataFrame(history).to_parquet(tmp_path / "A_weather_data.parquet")
    path_args = ["--inputs", inputs, "--lake", str(tmp_path / "lake")]
    assert main(["import", *path_args, "--station-files", str(tmp_path)]) == 0
    assert main(["daily", *path_args, "--today", "2024-01-04"]) == 0
    assert rows(
        Lake(spark, tmp_path / "lake").read(FACTS),
        "station_id",
        "date",
        "value",
        "is_extreme",
    ) == [
        ("A", day(1), 30, False),
        ("A", day(2), None, False),
        ("A", day(3), 36, True),
    ]


def test_query_and_stream_commands(spark, inputs, tmp_path, capsys):
    assert main(["query", "hottest_days", "--inputs", inputs]) == 0
    assert "2024-01-01" in capsys.readouterr().out
    assert (
        main(["stream", "alerts", "--inputs", inputs, "--into", str(tmp_path / "job")])
        == 0
    )
    assert rows(spark.read.parquet(str(tmp_path / "job" / "alerts")), "value") == [
        (40,)
    ]


def test_check_fails_for_missing_lake(tmp_path):
    with pytest.raises(SystemExit, match="nothing has been loaded"):
        main(["check", "--lake", str(tmp_path / "misspelt")])


def test_fetch_requires_token(inputs, tmp_path, monkeypatch):
    monkeypatch.delenv("SKYLEDGER_TOKEN", raising=False)
    with pytest.raises(SystemExit, match="SKYLEDGER_TOKEN"):
        main(
            [
                "fetch",
                "--inputs",
                inputs,
                "--into",
                str(tmp_path / "pages"),
                "--url",
                "https://weather.invalid",
            ]
        )


def test_report_and_query_commands_read_from_loaded_lake(spark, inputs, tmp_path):
    def run_and_collect(*args: str) -> list[tuple]:
        output_path = str(tmp_path / uuid.uuid4().hex)
        assert main([*args, "--output", output_path]) == 0
        return rows(spark.read.parquet(output_path))

    lake_args = ["--lake", str(tmp_path / "lake")]
    rules_args = ["--rules", str(tmp_path / "rules.json")]
    (tmp_path / "rules.json").write_text(
        '{"TMAX": {"above": 25}, "TMIN": {"below": 0}}'
    )
    (tmp_path / "landed").mkdir()
    (tmp_path / "landed" / "page-1.json").write_text(
        page(1, [record(1, TMAX="300", TMIN="-10")])[-1]
    )
    assert (
        main(
            [
                "load",
                "--inputs",
                inputs,
                "--landed",
                str(tmp_path / "landed"),
                *lake_args,
                *rules_args,
            ]
        )
        == 0
    )
    expected = {
        "hottest_days": [(1, "A", day(1), 30)],
        "extreme_cold_days_by_decade": [(2020, 1)],
        "extremes_by_decade": [(2020, 2)],
        "extremes_by_season": [("Winter", 2, 1)],
        "extremes_by_datatype": [("TMAX", 1, 0.5), ("TMIN", 1, 0.5)],
        "annual_mean_temperatures": [(2024, 30, -1, 1, 1)],
        "compound_extreme_days": [("A", day(1), 2, "TMAX,TMIN")],
    }
    assert {
        name: run_and_collect("query", name, *lake_args) for name in expected
    } == expected
    assert ("hottest_days", "1", 30, "A", day(1)) in run_and_collect(
        "report", *lake_args
    )
    (tmp_path / "rules.json").write_text('{"TMAX": {"above": 45}}')
    assert (
        run_and_collect("query", "hottest_days", *lake_args, *rules_args)
        == run_and_collect("query", "hottest_days", "--inputs", inputs, *rules_args)
        == []
    )
    assert run_and_collect(
        "query", "load_windows", "--inputs", inputs, "--today", "2024-01-05"
    ) == [("A", day(2), day(4))]
    with pytest.raises(SystemExit, match="not a lake"):
        main(["query", "batch_load", *lake_args])


def test_corrections_stream_is_seeded_from_history(spark, inputs, tmp_path):
    assert (
        main(
            [
                "stream",
                "corrections",
                "--inputs",
                inputs,
                "--into",
                str(tmp_path / "job"),
            ]
        )
        == 0
    )
    assert rows(
        spark.read.parquet(str(tmp_path / "job" / "observations")), "value"
    ) == [(10,), (40,)]


def test_replan_creates_request_for_incomplete_fetch(spark, inputs, tmp_path):
    assert main(["replan", "--inputs", inputs, "--into", str(tmp_path / "again")]) == 0
    requests_df = spark.read.parquet(str(tmp_path / "again" / "fetch_requests.parquet"))
    assert rows(requests_df, "station_ids", "data_types", "start_date", "end_date") == [
        (["A"], "TMAX", day(1), day(9))
    ]


def test_station_csv_import_keeps_last_line_per_key(spark, inputs, tmp_path):
    csv_dir = tmp_path / "files"
    lake = Lake(spark, tmp_path / "lake")
    csv_dir.mkdir()
    (csv_dir / "A_weather_data.csv").write_text(
        "date,type,value\r\n2024-01-01,TMAX,1.0\r\n,TMAX,2.0\r\n2024-01-01,TMAX,\r\n"
    )
    (csv_dir / "B +é%_weather_data.csv").write_text(
        "date,type,value\n2024-01-01,TMAX ,40.5\n"
    )
    (csv_dir / "A_extreme_weather.csv").write_text(
        "date,type,value,threshold\n2024-01-09,TMAX,40.0,35.0\n"
    )
    for _ in range(2):
        assert (
            main(
                [
                    "import",
                    "--inputs",
                    inputs,
                    "--lake",
                    lake.root,
                    "--csv-files",
                    str(csv_dir),
                ]
            )
            == 0
        )
        assert rows(lake.read(RAW)) == [
            ("A", day(1), "TMAX", None),
            ("B +é%", day(1), "TMAX ", 40.5),
        ]
        assert rows(lake.undated_lines.read(), "station_id", "line_no", "value") == [
            ("A", 2, 2.0)
        ]
