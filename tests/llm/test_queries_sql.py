"""Check the exact reports against DuckDB reference queries over unhashed word windows."""

import random

import pytest

from skyledger.llm import queries, queries_sql
from skyledger.llm.tables import SCHEMAS
from tests.comparing import assert_matches_sql
from tests.llm.corpora import replace_random_words, generate_text, write_corpus

REPORTS = ("jaccard_components", "repeated_words", "contamination")


@pytest.fixture(scope="module")
def edge_dir(tmp_path_factory) -> str:
    """Write a corpus with passages just below, at and above each window length, with varied whitespace and case."""
    rng = random.Random(3)
    shared_words = generate_text(0, 400).split()

    def join_with_random_whitespace(words: list[str]) -> str:
        return "".join(
            word + rng.choice([" ", "\t", "\r\n", "\x0b\x0c"]) for word in words
        )

    passages = [
        shared_words[50 * n : 50 * n + length]
        for n, length in enumerate((9, 10, 11, 34, 35, 36))
    ]
    texts = [
        join_with_random_whitespace([f"in{n}", *passage, f"out{n}"])
        for n, passage in enumerate(passages * 2)
    ]
    texts += [replace_random_words(generate_text(1, 100), n, n) for n in range(6)]
    texts += [
        None,
        "",
        " \n",
        "Éa Bc",
        "Éa bC",
        "éa bc",
        "éa\xa0bc",
        "éa\x1fbc",
        "echo " * 35,
        "twice " * 36,
    ]
    items = [
        (10, ", ".join(shared_words).upper()),
        (9, " ".join(passages[2])),
        (9, "ÉA-BC"),
        (None, "echo"),
        (4, None),
    ]
    docs = [(n, text, None, None, None) for n, text in enumerate(texts)]
    return write_corpus(
        tmp_path_factory.mktemp("edges"), documents=docs, benchmark=items
    )


@pytest.mark.parametrize("tables", ["larger_sample_dir", "edge_dir"])
@pytest.mark.parametrize("report", REPORTS)
def test_report_matches_reference_sql(spark, request, report, tables):
    data_dir = request.getfixturevalue(tables)
    result = getattr(queries, report)(spark, data_dir)
    assert_matches_sql(result, data_dir, getattr(queries_sql, report.upper()), SCHEMAS)
