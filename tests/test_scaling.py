"""Scalability tests for physical plans, shuffle volume and skewed key handling."""

import random
import re
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from skyledger import session
from skyledger.operators import climate, neighbours, pages, revisions
from skyledger.operators.ranking import with_global_rank
from skyledger.queries import (
    all_queries,
    analytics,
    analytics_sql,
    audits_sql,
    ingest,
    reports,
    tables,
)
from skyledger.queries.inputs import read_non_null_readings
from skyledger.sources.tables import read_table
from tests.awkward import write_tables
from tests.building import NOON, day, log, page, record, rows, make_series
from tests.comparing import assert_matches_sql
from tests.measuring import measured_work

READ_ONLY_MODULES = {module.__name__ for module in (analytics, reports, tables)}


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query) -> str:
        query(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}$", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query",
    [
        query
        for query in all_queries().values()
        if query.__module__ in READ_ONLY_MODULES
    ],
)
def test_read_only_queries_avoid_python_udfs_and_use_only_equi_joins(plan_of, query):
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan_of(query))


def test_signals_deduplicate_before_shuffle_and_sort_once(plan_of):
    plan = plan_of(tables.weather_signals)
    assert "partial_max_by" in plan
    assert (
        count_plan_nodes(plan, "Exchange"),
        count_plan_nodes(plan, "Sort"),
        count_plan_nodes(plan, "SortAggregate"),
    ) == (2, 1, 0)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(reports.hottest_days)
    assert (
        re.search(r"PushedFilters: .*EqualTo\(datatype,TMAX\)", plan)
        and "TakeOrderedAndProject" in plan
    )
    assert "loaded_at" not in plan


def test_page_readings_are_parsed_once_and_deduplicated_without_sorting(plan_of):
    plan = plan_of(
        lambda *args: pages.get_latest_page_readings(
            pages.explode_pages(read_table(*args, "api_pages"))
        )
    )
    assert plan.count("from_json") == 1 and "Sort" not in plan


@pytest.mark.parametrize("query", [ingest.parse_pages, ingest.paged_fetch])
def test_only_duplicate_page_bodies_are_shuffled(spark, tmp_path, query):
    page_rows = [
        page(
            n, [record(1, NOTE=random.Random(n).randbytes(10_000).hex())], request_id=n
        )
        for n in range(50)
    ]
    request_rows = [(n, ["A"], None, day(1), day(1), 9, NOON) for n in range(50)]
    data_dir = write_tables(
        tmp_path,
        {"api_pages": [*page_rows, page_rows[0]], "fetch_requests": request_rows},
    )
    with measured_work(spark) as metrics:
        assert len(rows(query(spark, data_dir))) == 50
    assert metrics.bytes_shuffled < 3 * len(page_rows[0][-1])


def test_bounded_scan_shuffles_only_requested_rows(spark, tmp_path, capsys):
    history = [
        row for station in "ABC" for row in make_series([1] * 1000, station=station)
    ]
    input_tables = {
        "readings": [(seq, *row, 1, NOON) for seq, row in enumerate(history)],
        "fetch_requests": [(1, ["B"], None, day(1), day(31), 9, NOON)],
    }
    with measured_work(spark) as metrics:
        result_df = ingest.bounded_scan(spark, write_tables(tmp_path, input_tables))
        assert len(rows(result_df)) == 31
    result_df.explain("formatted")
    assert metrics.rows_shuffled < 70
    assert re.search(
        r"PushedFilters: .*date,2024-01-01\).*date,2024-01-31\)",
        capsys.readouterr().out,
    )


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing so small test inputs span multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_global_rank_is_contiguous_across_range_partitions(spark, many_ranges):
    ranked_df = with_global_rank(
        spark.range(1000).withColumn("crowd", lit(0)), "rank", "crowd", "id"
    )
    assert rows(ranked_df, "id", "rank") == [(i, i + 1) for i in range(1000)]


def test_version_history_with_skewed_keys_matches_sql(spark, awkward_dir, many_ranges):
    history_df = revisions.build_version_history(
        read_table(spark, awkward_dir, "readings"), max_window_rows=6
    )
    assert_matches_sql(history_df, awkward_dir, audits_sql.REVISION_HISTORY)


@pytest.mark.parametrize("longest_run", [1, 12, 300])
def test_versions_are_merged_across_partitions_of_skewed_key(
    spark, tmp_path, many_ranges, longest_run
):
    rng, values = random.Random(longest_run), []
    while len(values) < 600:
        values += [rng.choice([1.0, 2.0, None])] * rng.randint(1, longest_run)
    skewed_rows = [
        (
            seq,
            rng.choice("AAAB"),
            day(1),
            "TMAX",
            value,
            1,
            NOON + timedelta(seconds=rng.randrange(10**6)),
        )
        for seq, value in enumerate(values)
    ]
    data_dir = write_tables(tmp_path, {"readings": skewed_rows + skewed_rows[::7]})
    history_df = revisions.build_version_history(
        read_table(spark, data_dir, "readings"), max_window_rows=50
    )
    assert_matches_sql(history_df, data_dir, audits_sql.REVISION_HISTORY)


def test_version_history_supports_point_in_time_queries():
    history_df = revisions.build_version_history(
        log(*make_series([1]), *make_series([None, 2]))
    )
    assert rows(revisions.get_readings_as_of(history_df, NOON)) == make_series([1])
    assert rows(
        revisions.get_readings_as_of(history_df, NOON.replace(hour=13))
    ) == make_series([None, 2])


def test_tiling_site_does_not_change_station_pairs(spark, sample_dir):
    temperatures_df = climate.filter_temperatures(
        read_non_null_readings(spark, sample_dir)
    )
    stations_df = read_table(spark, sample_dir, "stations")
    pairs_df = neighbours.compare_station_pairs(
        temperatures_df, stations_df, tile_stations=1
    )
    assert_matches_sql(pairs_df, sample_dir, analytics_sql.NEIGHBOUR_AGREEMENT)


def test_scratch_folder_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in session.scratch_folder(
        spark, "test"
    )


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
