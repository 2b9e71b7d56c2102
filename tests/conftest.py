"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from skyledger import Lake, build_session
from skyledger.operators.star import StationNetwork
from tests.awkward import generate_edge_case_tables, write_tables
from tests.building import make_input_df


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a non-UTC zone to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Honolulu",
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, tmp_path / "lake")


@pytest.fixture
def network() -> StationNetwork:
    stations = make_input_df(
        "stations", ("A", 1, "FIPS:07", None), ("B", 2, "FIPS:99", None)
    )
    return StationNetwork(
        stations, make_input_df("location_lookup", ("07", "North", "NO", "Upland"))
    )
