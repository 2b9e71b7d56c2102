"""Tests for seed PII detection and context pattern bootstrapping. All addresses and numbers are synthetic."""

from pyspark.sql.functions import col, inline

from skyledger import session
from skyledger.llm.identifiers import find_mentions
from skyledger.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_spans,
)
from tests.building import rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    add_conflicting_columns,
)

SEED_DOCS = [(n, f"Please call me on +1 555 010 00{n:02d}") for n in range(20)]
# Local numbers in the seed context, the same numbers in a second context, and a new number only in the second context.
LOCAL_NUMBER_DOCS = [(100 + n, f"Or call me on 555-010{n}") for n in range(5)]
REPEATED_NUMBER_DOCS = [(200 + n, f"Fax line: 555-010{n}") for n in range(5)]
SECOND_HOP_DOCS = [(300, "Fax line: 555-0199")]
NON_PII_DOCS = [
    (400, "Order number 555-0777 ships"),
    (401, "call me on Tuesday"),
    (402, "call me on 2024-05-01"),
]


def collect_discovered_spans(docs, config=BootstrapConfig()):
    spans = (
        find_personal_data(docs, config)
        .select("doc_id", "text", inline("spans"))
        .filter("NOT is_seed")
    )
    return {
        doc_id: (kind, text[start:end])
        for doc_id, kind, text, start, end in rows(
            spans, "doc_id", "kind", "text", "start", "end"
        )
    }


def test_each_bootstrap_round_expands_by_one_context(monkeypatch):
    docs = documents(
        *SEED_DOCS,
        *LOCAL_NUMBER_DOCS,
        *REPEATED_NUMBER_DOCS,
        *SECOND_HOP_DOCS,
        *NON_PII_DOCS,
    )
    first_round = {
        doc_id: ("phone", text[-8:])
        for doc_id, text in LOCAL_NUMBER_DOCS + REPEATED_NUMBER_DOCS
    }
    assert collect_discovered_spans(docs, BootstrapConfig(rounds=1)) == first_round
    monkeypatch.setattr(session, "MAX_BROADCAST_ROWS", 0)
    assert collect_discovered_spans(docs) == {**first_round, 300: ("phone", "555-0199")}


def test_detects_long_identifiers_without_truncation():
    # These tokens are synthetic test data.
    tokens = [
        "k9" * 400,
        f"https://example.test/{'path/' * 200}7",
        f"{'x' * 70}_y",
        f"{'a:' * 200_000}1",
    ]
    for token in tokens:
        assert find_mentions(f"see {token}. Then") == [(4, None, 4 + len(token))]
    assert find_mentions(f"1 {'a:' * 200_000} {'@:' * 200_000} {'x' * 400_000}") == []
    assert find_mentions("abc:kim at example dot test") == [(4, None, 27)]
    discovered = collect_discovered_spans(
        documents(*SEED_DOCS, (500, f"Please call me on {tokens[0]}"))
    )
    assert discovered[500][1] == tokens[0]


def test_duplicate_seeds_and_low_precision_contexts_yield_no_patterns():
    duplicates = [(n, "Please call me on +1 555 010 0001") for n in range(30)]
    low_precision = [
        (50 + n, f"see item {f'10.0.0.{n}' if n < 4 else f'part-{n}'}")
        for n in range(20)
    ]
    assert (
        collect_discovered_spans(
            documents(*duplicates, *low_precision, *LOCAL_NUMBER_DOCS)
        )
        == {}
    )


def test_accepts_shared_context_and_resolves_pii_kind_by_token_shape():
    addresses = [(n, f"Contact: user{n}@example.com") for n in range(5)]
    numbers = [(10 + n, f"Contact: +1 555 010 00{n:02d}") for n in range(4)]
    unseen = {
        20: ("phone", "555 0142"),
        21: ("email", "kim at example dot org"),
        22: ("email", "kim_lee"),
    }
    unseen_records = [
        (doc_id, f"Contact: {text}") for doc_id, (_, text) in unseen.items()
    ]
    docs = documents(*addresses, *numbers, *unseen_records, (23, "Contact:5550143"))
    assert collect_discovered_spans(docs) == {**unseen, 23: ("phone", "5550143")}


def test_stop_word_only_contexts_yield_no_patterns():
    assert (
        collect_discovered_spans(
            documents(
                *((n, f"one of the 10.0.0.{n}") for n in range(9)),
                (9, "end of the covid-19"),
            )
        )
        == {}
    )


def test_detects_obfuscated_emails_and_redacts_all_spans():
    seeds = [(n, f"Write to user{n}@example.com") for n in range(6)]
    records = [
        (10, "é Write to kim [at] example [dot] org"),
        (11, "1.2.3.4@example.com, 4111 1111 1111 1111!"),
        (12, None),
    ]
    pii_df = find_personal_data(documents(*seeds, *records)).filter("doc_id >= 10")
    assert rows(pii_df, "doc_id", redact_spans(col("text"), col("spans"))) == [
        (10, "é Write to [email]"),
        (11, "[email], [card]!"),
        (12, None),
    ]


def test_handles_edge_case_rows_and_empty_input():
    long_text = f"{'a' * 300_000} {'1' * 300_000} {'@:' * 150_000} \U0001f600 10.0.0.1"
    records = [
        *make_edge_case_rows(),
        (None, "a@b.c"),
        (20, "a@b.c"),
        (20, "a@b.c"),
        (20, "1.2.3.256"),
        (21, long_text),
    ]
    pii_df = find_personal_data(add_conflicting_columns(documents(*records)))
    assert_conflicting_columns_preserved(pii_df)
    assert pii_df.count() == len(records)
    assert rows(
        pii_df.select("doc_id", inline("spans")), "doc_id", "kind", "start", "end"
    ) == [
        (None, "email", 0, 5),
        (20, "email", 0, 5),
        (20, "email", 0, 5),
        (21, "ip", len(long_text) - 8, len(long_text)),
    ]
    assert find_personal_data(documents()).isEmpty()
