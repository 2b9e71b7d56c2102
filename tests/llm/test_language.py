"""Tests for language identification: training on labelled rows and predicting, including out-of-vocabulary words."""

from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from skyledger.llm.language import (
    _count_features,
    identify_languages,
    filter_by_language_score,
    fit_language_model,
)
from tests.building import make_df, rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.measuring import measured_work

# Two synthetic languages, each defined as (syllables, stop words).
SOFT = ("ka lo mi nu pe ra si to vu ze", "the of and to")
HARD = ("brö grä schtu krö pfä zwü", "und der")


def make_labelled_df(*records):
    return make_df("text string, lang string", *records)


def predict(model, text: str) -> tuple[str, float]:
    [language], [score] = model.predict(pa.array([text]))
    return language, score


@pytest.fixture(scope="module")
def training():
    records = [
        (generate_text(n, 200, *vocab), lang)
        for lang, vocab in (("soft", SOFT), ("hard", HARD))
        for n in range(10)
    ]
    return make_labelled_df(
        *records, (None, "soft"), ("12 34", "digits"), ("qqq", None)
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training)


def test_known_word_takes_precedence_over_character_ngrams():
    model = fit_language_model(
        make_labelled_df(("abab zzz zzz", "first"), ("ababab aba bab baba", "second"))
    )
    assert [predict(model, word)[0] for word in ("ABAB", "abababab")] == [
        "first",
        "second",
    ]


def test_unseen_words_back_off_to_character_unigrams(model):
    assert [
        predict(model, word)[0]
        for word in ("kalominupera", "gräbröpfäzwükrö", "qöq", "qiq")
    ] == ["soft", "hard", "hard", "soft"]


def test_capped_model_respects_max_entries_and_classifies_held_out_text(training):
    model = fit_language_model(training, max_entries=240)
    assert 100 < len(model.gains) <= 240
    assert {predict(model, generate_text(100 + n, 8, *HARD))[0] for n in range(50)} == {
        "hard"
    }


@pytest.mark.parametrize("max_entries", [0, 240])
def test_broadcast_limit_does_not_change_predictions(training, model, max_entries):
    texts = [
        generate_text(n, 1 + n % 3, *vocab) for n in range(30) for vocab in (SOFT, HARD)
    ]
    texts += [
        "kalominupera brögrä brögrä",
        "gräbröpfäzwükrö the",
        "qöq",
        "qiq qiq",
        "漢字",
        "12",
        "",
        None,
    ]
    records = [
        *enumerate(texts),
        *enumerate(texts[:5]),
        *((None, text) for text in texts),
    ]
    capped_model = fit_language_model(training, max_entries=max_entries)
    predictions_df = identify_languages(
        add_conflicting_columns(documents(*records)), capped_model
    )
    assert_conflicting_columns_preserved(predictions_df)
    actual = rows(predictions_df, "text", "lang_pred", "score")
    assert len(actual) == len(records)
    for text, language, score in actual:
        assert (language, pytest.approx(score, abs=1e-12)) == predict(model, text or "")


def test_non_broadcast_words_are_shuffled_without_frequent_ngrams(spark):
    words = [
        "".join(parts)
        for syllables, _ in (SOFT, HARD)
        for parts in product(syllables.split()[:5], repeat=5)
    ]
    training = make_labelled_df(
        (" ".join(words[:3125:2]), "soft"), (" ".join(words[3125::2]), "hard")
    )
    full_model = fit_language_model(training)
    capped_model = fit_language_model(training, max_entries=1500)
    texts = [" ".join(words[start::125]) for start in range(125)]
    with measured_work(spark) as metrics:
        actual = rows(
            identify_languages(documents(*enumerate(texts)), capped_model),
            "doc_id",
            "lang_pred",
            "score",
        )
    assert capped_model.rest is not None and metrics.rows_shuffled < 3 * len(words)
    expected = [predict(full_model, text) for text in texts]
    assert [
        (language, pytest.approx(score, abs=1e-12)) for _, language, score in actual
    ] == expected


def test_feature_counts_are_preserved_when_task_buffer_overflows(monkeypatch):
    words = [
        (lang, word.encode())
        for lang in ("a", "b")
        for word in generate_text(1, 200, *SOFT).split()
    ]
    vocabulary = pa.Table.from_pylist(
        [{"lang": lang, "text": word, "count": 2} for lang, word in words]
    )

    def compute_counts() -> pa.Table:
        return pa.Table.from_batches(_count_features(vocabulary.to_batches(30)))

    full_counts = compute_counts()
    monkeypatch.setattr("skyledger.llm.language._HELD_COUNTS", 300)
    partial_counts = compute_counts()
    keys = ["lang", "level", "feature"]
    sums = [
        table.to_pandas().groupby(keys)["count"].sum().to_dict()
        for table in (full_counts, partial_counts)
    ]
    assert sums[0] == sums[1] and len(sums[0]) == len(full_counts) < len(partial_counts)


def test_ties_resolve_to_first_language_in_sort_order():
    assert predict(
        fit_language_model(make_labelled_df(("same", "b"), ("same", "a"))), "same"
    ) == ("a", 0.5)


def test_handles_edge_case_rows_and_empty_input(model):
    assert model.languages == ["hard", "soft"]
    predictions_df = identify_languages(
        add_conflicting_columns(
            documents(*make_edge_case_rows(), (11, "12 + 3 = ½"), (12, "漢字"))
        ),
        model,
    )
    assert_conflicting_columns_preserved(predictions_df)
    assert rows(predictions_df.where("score = 0"), "doc_id", "lang_pred") == [
        *((doc_id, "und") for doc_id in (None, 1, 2, 3)),
        (9, "hard"),
        (11, "und"),
        (12, "hard"),
    ]
    assert (
        predictions_df.where(
            "lang_pred = 'soft' AND score BETWEEN 0.99 AND 1 AND doc_id IN (5, 6, 10)"
        ).count()
        == 5
    )
    assert identify_languages(documents(), model).isEmpty()
    assert predict(fit_language_model(make_labelled_df()), "anything") == ("und", 0.0)


def test_filter_returns_only_identified_rows_unchanged(model):
    docs = documents(
        (1, generate_text(99, 5)), (2, None), (3, "123"), (4, "漢字")
    ).withColumn("score", lit("mine"))
    assert rows(filter_by_language_score(docs, model)) == [
        (1, generate_text(99, 5), "mine")
    ]


def test_model_does_not_retain_arrow_pool_memory(model):
    assert all(
        column.flags.owndata for column in (model.features, model.speakers, model.gains)
    )
