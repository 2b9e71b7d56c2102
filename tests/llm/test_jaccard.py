"""Tests that near-duplicate grouping gives the same connected components as an all-pairs comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, lit, sort_array

from skyledger import session
from skyledger.llm import components, jaccard, skew
from skyledger.llm.frames import workspace
from skyledger.llm.jaccard import (
    drop_near_duplicates,
    group_near_duplicates,
    jaccard_join,
)
from tests.building import make_df, rows
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    replace_random_words,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    add_conflicting_columns,
)


def assert_components_match(doc_rows, shingle_size, threshold_percent):
    grouped_df = group_near_duplicates(
        add_conflicting_columns(documents(*doc_rows)), shingle_size, threshold_percent
    )
    assert rows(grouped_df, "doc_id", "n_shingles", "component_id") == sort_rows(
        brute_force.find_connected_components(doc_rows, shingle_size, threshold_percent)
    )
    return grouped_df


def make_numbered_words(first: int, last: int) -> str:
    return " ".join(f"w{n}" for n in range(first, last + 1))


def test_threshold_is_inclusive_and_grouping_is_transitive():
    docs = documents(
        (4, make_numbered_words(1, 17)),
        (3, make_numbered_words(1, 20)),
        (2, make_numbered_words(4, 20).upper()),
        (1, make_numbered_words(5, 23)),
    )
    result = jaccard_join(docs, words=1, percent=85, fragments=3)
    assert rows(result.members, "doc_id", "component_id", "component_size") == [
        (1, 1, 1),
        (2, 2, 3),
        (3, 2, 3),
        (4, 2, 3),
    ]
    endpoints = sort_array(array("set_id_a", "set_id_b"))
    assert rows(result.links, endpoints, "n_shared", "n_united") == [
        ([2, 3], 17, 20),
        ([3, 4], 17, 20),
    ]


def test_handles_edge_case_rows_and_empty_tables():
    short_docs = [
        (20, "One two"),
        (21, "one\tTWO"),
        (22, "one two three"),
        (23, "É"),
        (24, "é"),
    ]
    assert_conflicting_columns_preserved(
        assert_components_match([*make_edge_case_rows(), *short_docs], 4, 85)
    )
    assert_components_match([], 4, 85)


def test_dense_random_sets_with_salting_and_without_broadcasts(monkeypatch):
    monkeypatch.setattr(session, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 8)
    rng = random.Random(5)
    doc_rows = [
        (n, " ".join(map(str, rng.sample(range(22), rng.randint(1, 12)))))
        for n in range(250)
    ]
    assert_components_match(doc_rows, 1, 65)


def test_every_link_option_returns_all_edges_between_distinct_sets():
    doc_rows = [
        (n, replace_random_words(generate_text(n % 2, 60), n % 30, n % 3))
        for n in range(40)
    ]
    shingle_sets = [brute_force.shingles(text, 2) for _, text in doc_rows]
    set_ids = [shingle_sets.index(shingle_set) for shingle_set in shingle_sets]
    overlaps = [
        (
            [a, b],
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(sorted(set(set_ids)), 2)
    ]
    result = jaccard_join(documents(*doc_rows), words=2, percent=80, every_link=True)
    assert rows(result.members, "doc_id", "set_id") == list(enumerate(set_ids))
    edges = rows(
        result.links, sort_array(array("set_id_a", "set_id_b")), "n_shared", "n_united"
    )
    assert (
        edges == [edge for edge in overlaps if 100 * edge[1] >= 80 * edge[2]]
        and len(edges) > 40
    )


def test_large_near_duplicate_group_is_exact_without_comparing_all_pairs(monkeypatch):
    pair_counts = []
    original_sum_overlaps = jaccard._sum_partial_overlaps

    def sum_overlaps_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_sum_overlaps(pairs, *args)

    monkeypatch.setattr(jaccard, "_sum_partial_overlaps", sum_overlaps_spy)
    near_duplicates = [
        (n, replace_random_words(generate_text(0, 150), n, 1 + n % 4))
        for n in range(600)
    ]
    boilerplate = [
        (1000 + n, f"{generate_text(0, 60)} {generate_text(n + 1, 40)}")
        for n in range(200)
    ]
    assert_components_match(near_duplicates + boilerplate, 4, 85)
    assert sum(pair_counts) < 20 * len(near_duplicates)


def test_drop_near_duplicates_keeps_one_row_per_group():
    doc_rows = [
        (None, generate_text(1, 90)),
        (7, generate_text(1, 90)),
        (5, replace_random_words(generate_text(1, 90), 0, 1)),
        (8, None),
        (8, None),
    ]
    docs = add_conflicting_columns(
        documents(
            *doc_rows,
            (9, generate_text(2, 90)),
            (9, generate_text(2, 90)),
            (None, generate_text(3, 90)),
        )
    )
    deduplicated_df = drop_near_duplicates(docs.withColumn("n_shingles", lit("mine")))
    assert deduplicated_df.columns == [*docs.columns, "n_shingles"]
    assert rows(deduplicated_df, "doc_id", "n_shingles") == [
        (doc_id, "mine") for doc_id in (None, 5, 8, 8, 9)
    ]


def test_graphs_too_large_for_one_task_are_contracted(spark, monkeypatch):
    monkeypatch.setattr(components, "MAX_EDGES_PER_TASK", 30)
    path = [(n, n + 1) for n in range(99)]
    star = [(100, n) for n in range(101, 200)]
    pairs = [(200, 201), (203, 202)]
    with workspace(spark, "test") as store:
        labels = components.connected_components(
            make_df("a bigint, b bigint", *path, *star, *pairs), 200, store
        )
        groups = rows(
            labels.groupBy("label")
            .agg(F.min("node"), F.max("node"), count("*"))
            .drop("label")
        )
    assert groups == [(0, 99, 100), (100, 199, 100), (200, 201, 2), (202, 203, 2)]


def test_small_graph_edges_are_partitioned_across_tasks(spark, monkeypatch):
    edges = [(10 * group, 10 * group + n) for group in range(20) for n in range(1, 4)]
    original_join_up = components._join_up

    def checked_join_up(batches):
        batches = list(batches)
        if sum(map(len, batches)) == len(edges):
            raise RuntimeError("one task got the whole graph")
        return original_join_up(batches)

    monkeypatch.setattr(components, "_join_up", checked_join_up)
    with workspace(spark, "test") as store:
        labels = components.connected_components(
            make_df("a bigint, b bigint", *edges), len(edges), store
        )
        groups = rows(
            labels.groupBy("label")
            .agg(F.min("node"), F.max("node"), count("*"))
            .drop("label")
        )
        assert components.connected_components(
            make_df("a bigint, b bigint"), 0, store
        ).isEmpty()
    assert groups == [(10 * group, 10 * group + 3, 4) for group in range(20)]


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError):
        jaccard_join(documents(), percent=0)
