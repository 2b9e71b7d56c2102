"""Check the executor-side kernels against plain Python reference implementations."""

import os

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import arrays
from skyledger.llm.identifiers import PII_KINDS, find_seed_spans
from skyledger.llm.shingles import compute_shingle_sets
from skyledger.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from skyledger.llm.text import split_words
from tests.llm import brute_force

fast_settings = settings(deadline=None, max_examples=300, database=None)
texts_strategy = st.lists(
    st.none() | st.text("aAb \n\x00é", max_size=40), min_size=1, max_size=6
)


@fast_settings
@given(st.lists(st.integers(1, 3), max_size=60), st.integers(1, 12))
def test_suffix_array_and_lcp_match_brute_force(symbols, repeats):
    text = [*symbols * repeats, 0]
    suffixes = build_suffix_array(np.array(text, np.uint16))
    assert suffixes.tolist() == sorted(range(len(text)), key=lambda pos: text[pos:])
    predecessors, lcp = compute_permuted_lcp(np.array(text, np.uint16), suffixes)
    assert lcp.tolist() == [
        len(os.path.commonprefix([text[pos:-1], text[prev_pos:-1]]))
        for pos, prev_pos in enumerate(predecessors)
    ]


@fast_settings
@given(texts_strategy)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words(pa.array(texts, pa.string()))
    expected = list(map(brute_force.words_of, texts))
    assert words.sizes().tolist() == list(map(len, expected))
    tokens = sum(expected, [])
    hashes = words.symbols.tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


@fast_settings
@given(texts_strategy, st.integers(1, 5))
def test_hashed_shingles_preserve_intersection_sizes(texts, length):
    hashed = [
        set(hashes.tolist())
        for hashes in compute_shingle_sets(pa.array(texts, pa.string()), length)
    ]
    expected = [brute_force.shingles(text, length) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in expected for b in expected
    ]


def test_minimisers_select_leftmost_minimum_hash_across_blocks(monkeypatch):
    monkeypatch.setattr(arrays, "_BLOCK_WINDOWS", 7)
    symbols = np.random.default_rng(1).integers(0, 3, 500)
    run_starts, positions, _ = arrays.find_minimiser_runs(symbols, 3, 11)
    expected = [
        pos + int(np.argmin(arrays.ngram_hashes(symbols[pos : pos + 11], 3) >> 32))
        for pos in range(490)
    ]
    assert np.repeat(positions, np.diff(run_starts, append=490)).tolist() == expected


# Fragments of synthetic addresses and numbers.
@settings(fast_settings, max_examples=2000)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@._ -+(0é",
                "b.c",
                "@d.e",
                "1.",
                "255.",
                "256",
                "+1 555",
                "4111",
                "1111 ",
                "1111",
            ]
        )
    )
)
def test_seed_spans_match_reference_patterns(fragments):
    text = "".join(fragments)
    assert [
        (PII_KINDS[kind], start, end) for start, kind, end in find_seed_spans(text)
    ] == brute_force.seed_spans(text)
