"""Tests for exact substring deduplication at the word and byte level."""

import random

import pytest
from pyspark.sql.functions import size

from skyledger import session
from skyledger.llm import repeats
from skyledger.llm.substring_dedup import remove_repeated_words
from skyledger.llm.suffix_dedup import remove_repeated_bytes
from tests.building import rows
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


def assert_words_match(content, window):
    deduped_df = remove_repeated_words(
        add_conflicting_columns(documents(*content)), window
    )
    expected = brute_force.without_repeated_words(content, window)
    assert rows(deduped_df, "doc_id", "n_words", "n_removed", "kept_text") == sort_rows(
        expected
    )
    return deduped_df


def assert_bytes_match(content, length):
    deduped_df = remove_repeated_bytes(
        add_conflicting_columns(documents(*content)), length
    )
    expected = brute_force.without_repeated_bytes(content, length)
    assert rows(
        deduped_df, "doc_id", "n_bytes", "n_removed", size("removed"), "kept_bytes"
    ) == sort_rows(expected)
    return deduped_df


def test_removes_all_occurrences_but_keeps_repeats_shorter_than_window():
    docs = documents(
        (1, "a b c d e"), (2, "x  b\nc\td y"), (3, "b c z C d e"), (4, "p q r - p q r")
    )
    assert rows(remove_repeated_words(docs, 3), "doc_id", "removed", "kept_text") == [
        (1, [(1, 4)], "a e"),
        (2, [(1, 4)], "x y"),
        (3, [], "b c z C d e"),
        (4, [(0, 3), (4, 7)], "-"),
    ]


def test_byte_matches_may_overlap_but_do_not_cross_document_boundaries():
    docs = documents(
        (1, "ababab!"), (2, "wx"), (3, "yz"), (4, "wxyz"), (5, "123é"), (6, "123è")
    )
    assert rows(remove_repeated_bytes(docs, 4), "doc_id", "kept_bytes") == [
        (1, b"!"),
        (2, b"wx"),
        (3, b"yz"),
        (4, b"wxyz"),
        (5, b"\xa9"),
        (6, b"\xa8"),
    ]


@pytest.mark.parametrize(
    ("check", "window"), [(assert_words_match, 35), (assert_bytes_match, 400)]
)
def test_handles_edge_case_rows_and_empty_input(check, window):
    assert_conflicting_columns_preserved(check(make_edge_case_rows(), window))
    check([], window)


@pytest.mark.parametrize(
    ("check", "window"),
    [(assert_words_match, 1), (assert_words_match, 12), (assert_bytes_match, 25)],
)
def test_deduplicates_two_letter_texts_when_every_minimiser_is_a_hot_key(
    monkeypatch, check, window
):
    monkeypatch.setattr(repeats, "MAX_PIECES_PER_MINIMISER", 3)
    rng = random.Random(window)
    check(
        [(n, " ".join(rng.choices("ab", k=rng.randrange(90)))) for n in range(60)],
        window,
    )


@pytest.mark.parametrize(
    ("check", "window"), [(assert_words_match, 35), (assert_bytes_match, 200)]
)
def test_handles_large_near_duplicate_cluster_without_broadcasts(
    monkeypatch, check, window
):
    monkeypatch.setattr(repeats, "MAX_PIECES_PER_MINIMISER", 20)
    monkeypatch.setattr(session, "MAX_BROADCAST_ROWS", 0)
    check(
        [
            (
                n,
                (
                    replace_random_words(generate_text(0, 120), n, n % 4)
                    if n % 3
                    else generate_text(n, 80)
                ),
            )
            for n in range(300)
        ],
        window,
    )
