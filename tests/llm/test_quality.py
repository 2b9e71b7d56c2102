"""Tests that the label model learns rule accuracies without labels and its posterior rejects synthetic low-quality text."""

import numpy as np
import pytest

from skyledger.llm.quality import (
    LabelingRule,
    fit_label_model,
    compute_text_metrics,
    score_quality,
)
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

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def fit_and_score(docs):
    metrics_df = compute_text_metrics(docs)
    return score_quality(metrics_df, fit_label_model(metrics_df))


def test_label_model_recovers_true_accuracies_and_outperforms_all_must_pass_baseline():
    rng = np.random.default_rng(3)
    accuracies = [0.95, 0.9, 0.85, 0.7, 0.55]
    true_labels = rng.random(4000) < 0.7
    rule_labels = np.where(
        (rng.random((4000, 5)) < accuracies) == true_labels[:, None], 1, -1
    )
    votes = rule_labels * (rng.random((4000, 5)) < 0.8)
    schema = "good boolean, " + ", ".join(f"v{n} int" for n in range(5))
    votes_df = make_df(schema, *zip(true_labels.tolist(), *votes.T.tolist()))
    metrics_df = votes_df.selectExpr("*", "99 AS n_words", "false AS base_failed")
    model = fit_label_model(
        metrics_df, [LabelingRule(f"v{n}", f"v{n} < 0", f"v{n} > 0") for n in range(5)]
    )
    assert list(model.accuracies().values()) == pytest.approx(accuracies, abs=0.03)
    scored_df = score_quality(metrics_df, model)
    assert (
        scored_df.filter("kept = good").count() > 3750
        and scored_df.filter("(size(objections) = 0) = good").count() < 2800
    )


def test_correlated_abstentions_are_not_learned_as_a_class():
    pattern_counts = {
        "++++++": 400,
        "...+++": 580,
        "-..-++": 10,
        "++++--": 10,
        "+++-++": 5,
    }
    votes_df = make_df(
        "ballot string",
        *(
            (pattern,)
            for pattern, count in pattern_counts.items()
            for _ in range(count)
        ),
    )
    metrics_df = votes_df.selectExpr("*", "99 AS n_words", "false AS base_failed")
    rules = [
        LabelingRule(f"v{n}", *(f"substr(ballot, {n}, 1) = '{sign}'" for sign in "-+"))
        for n in range(1, 7)
    ]
    model = fit_label_model(metrics_df, rules)
    negative, abstain, positive = model.evidence().T
    assert (negative <= 0).all() and not abstain.any() and (positive >= 0).all()
    assert (
        score_quality(metrics_df, model)
        .filter("size(objections) = 0 AND NOT kept")
        .isEmpty()
    )


def test_drops_low_quality_text_but_keeps_prose_with_one_negative_vote():
    clean = [(n, generate_text(n, 120)) for n in range(200)]
    non_english = [
        (200 + n, generate_text(n, 120, small="ja ei mut")) for n in range(4)
    ]
    all_caps = [
        (300 + n, generate_text(n, 120).upper().replace(" ", "!! ")) for n in range(15)
    ]
    keyword_lists = [
        (400 + n, generate_text(n, 120, small="kalo").replace(" ", " | "))
        for n in range(15)
    ]
    scored_df = fit_and_score(
        documents(*clean, *non_english, *all_caps, *keyword_lists)
    )
    assert rows(scored_df.filter("kept"), "doc_id") == [(n,) for n in range(204)]
    assert rows(scored_df.filter("doc_id = 200"), "objections") == [(["stop words"],)]


def test_handles_edge_case_rows_threshold_boundaries_and_empty_input():
    def make_numbered_text(start, count):
        return " ".join(f"word{n} the" for n in range(start, start + count // 2))

    half_repeated = f"{make_numbered_text(0, 20)} a {make_numbered_text(100, 38)} b {make_numbered_text(0, 20)}"
    boundary_rows = [
        (20, make_numbered_text(0, 50)),
        (21, make_numbered_text(0, 50)[6:]),
        (22, half_repeated),
        (23, half_repeated.replace(" b ", " ")),
    ]
    records = [
        *make_edge_case_rows(),
        *boundary_rows,
        (24, "<a> #1\n \n \n<a> #1\n<a> #1\r\n50% & more"),
    ]
    scored_df = fit_and_score(add_conflicting_columns(documents(*records)))
    assert_conflicting_columns_preserved(scored_df)
    assert rows(scored_df, "doc_id", *BASE_METRIC_COLUMNS) == sort_rows(
        (doc_id, *brute_force.compute_base_counts(text)) for doc_id, text in records
    )
    assert rows(scored_df.filter("kept"), "doc_id") == [
        (doc_id,) for doc_id in (None, None, 4, 5, 5, 6, 6, 10, 20, 22)
    ]
    assert fit_and_score(documents()).isEmpty()
