"""Tests that decontamination finds every n-gram shared with the benchmark, with no false positives."""

import random

import pytest

from skyledger.llm import decontamination
from skyledger.llm.decontamination import drop_contaminated, find_contamination
from tests.building import make_df, rows
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    add_conflicting_columns,
)


def benchmark(*data):
    return make_df("item_id bigint, text string", *data)


def assert_hits_match(doc_rows, items, window_size=10, ngram_size=7):
    flagged_df = find_contamination(
        add_conflicting_columns(documents(*doc_rows)),
        benchmark(*items),
        window_size,
        ngram_size,
    )
    expected = brute_force.contamination(doc_rows, items, window_size)
    assert rows(flagged_df, "doc_id", "n_words", "hit_words", "item_ids") == sort_rows(
        expected
    )
    return flagged_df


def test_matches_ten_words_but_not_nine_ignoring_case_and_punctuation():
    docs = documents(
        (1, "so B, c-d e_f g h i J k!"),
        (2, "b c d e f g h i j x"),
        (3, "a Short one."),
        (4, "short"),
    )
    items = benchmark(
        (10, "a b c d e f g h i j k l"), (9, "b c d e f g h i j k"), (2, "short one")
    )
    assert rows(
        find_contamination(docs, items), "doc_id", "n_hit", "item_ids", "contaminated"
    ) == [
        (1, 10, ["10", "9"], True),
        (2, 0, [], False),
        (3, 2, ["2"], True),
        (4, 0, [], False),
    ]
    clean_df = drop_contaminated(
        docs.withColumnRenamed("doc_id", "n_hit").selectExpr("*", "n_hit AS doc_id"),
        items,
    )
    assert clean_df.columns == ["n_hit", "text", "doc_id"] and rows(
        clean_df, "n_hit"
    ) == [(2,), (4,)]


def test_handles_edge_case_rows_and_empty_tables_in_both_inputs():
    items = [
        (1, None),
        (2, "?!"),
        (3, generate_text(3, 30)),
        (3, generate_text(3, 30)),
        (None, generate_text(1, 12)),
        (4, "again " * 40),
        (5, "END"),
    ]
    assert_conflicting_columns_preserved(
        assert_hits_match(
            make_edge_case_rows(), [*items, (6, generate_text(6, 220_000)[-150:])]
        )
    )
    assert_hits_match([], items)
    assert_hits_match([(1, "words")], [])


@pytest.mark.parametrize(("window", "gram"), [(10, 7), (10, 1), (9, 9)])
def test_two_token_vocabulary_matches_brute_force_with_saturated_filter(
    monkeypatch, window, gram
):
    monkeypatch.setattr(decontamination, "FILTER_WORDS", 1)
    rng = random.Random(gram)
    doc_rows, items = (
        [
            (n, " ".join(rng.choices("ab", k=rng.randint(6, max_words))))
            for n in range(n_rows)
        ]
        for n_rows, max_words in ((80, 40), (8, 16))
    )
    assert_hits_match(doc_rows, items, window, gram)
