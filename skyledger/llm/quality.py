"""Estimate document quality with weak supervision, without labeled data.

Each labeling rule votes good or bad on a document, or abstains. Each rule's accuracy on good and on bad documents
is estimated from the agreement between rules using expectation-maximisation (Dawid and Skene 1979). A document's
quality is its posterior probability of being good. A single bad vote from an unreliable rule therefore does not
filter out a document, as it would if every rule had to pass.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, exp, expr, lit, when

from skyledger.llm.arrays import (
    spans_to_mask,
    ngram_hashes,
    duplicate_mask,
    expand_spans,
    hash_integers,
    segment_sums,
)
from skyledger.llm.frames import expand_struct, unwrap_rows, wrap_rows
from skyledger.llm.stop_words import STOP_WORDS
from skyledger.llm.text import WordBatch, apply_text_udf, split_words

BAD, ABSTAIN, GOOD = 0, 1, 2

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_exclamations",
    "n_letter_words",
    "n_stop_words",
    "n_repeat_words",
    "n_stutters",
    "n_lines",
    "n_dup_lines",
)

_REPEAT_WINDOW = 3
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class LabelingRule:
    """A rule that votes bad if the SQL condition ``bad`` holds, otherwise good if ``good`` holds, or else abstains."""

    name: str
    bad: str
    good: str

    def vote(self) -> Column:
        """Return a column that evaluates to ``BAD``, ``ABSTAIN`` or ``GOOD``."""
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


RULES = (
    LabelingRule(
        "symbols", bad="n_symbols > 0.1 * n_words", good="n_symbols < 0.02 * n_words"
    ),
    LabelingRule(
        "capitals",
        bad="n_capitals > 0.3 * word_chars",
        good="n_capitals < 0.1 * word_chars",
    ),
    LabelingRule(
        "exclamations",
        bad="n_exclamations > 0.2 * n_words",
        good="n_exclamations < 0.03 * n_words",
    ),
    LabelingRule(
        "letters",
        bad="n_letter_words < 0.8 * n_words",
        good="n_letter_words > 0.9 * n_words",
    ),
    LabelingRule(
        "stop words",
        bad="n_stop_words < 0.05 * n_words",
        good="n_stop_words > 0.12 * n_words",
    ),
    LabelingRule(
        "word length",
        bad="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        good="word_chars BETWEEN 4 * n_words AND 7 * n_words",
    ),
    LabelingRule(
        "repeated phrases",
        bad="n_repeat_words > 0.4 * n_words",
        good="n_repeat_words < 0.2 * n_words",
    ),
    LabelingRule(
        "stutters",
        bad="n_stutters > 0.15 * n_words",
        good="n_stutters < 0.05 * n_words",
    ),
    LabelingRule(
        "repeated lines",
        bad="n_dup_lines > 0.3 * n_lines",
        good="n_dup_lines < 0.1 * n_lines",
    ),
)
# The model is fitted on counts per vote combination, so this caps its input at 3 ** 12 rows.
MAX_RULES = 12


@dataclass(frozen=True)
class LabelModel:
    """The class prior ``good_share`` and the class-conditional vote probabilities ``chances[rule, is_good, vote]``."""

    rules: tuple[LabelingRule, ...]
    good_share: float
    chances: np.ndarray

    def accuracies(self) -> dict[str, float]:
        """Return the estimated accuracy of each rule, ignoring abstentions."""
        joint = self.chances * np.array([1 - self.good_share, self.good_share])[:, None]
        correct = joint[:, 0, BAD] + joint[:, 1, GOOD]
        incorrect = joint[:, 0, GOOD] + joint[:, 1, BAD]
        return dict(
            zip(
                (rule.name for rule in self.rules),
                (correct / (correct + incorrect)).tolist(),
            )
        )

    def prior_odds(self) -> float:
        """Return the prior log odds that a document is good."""
        return float(np.log(self.good_share / (1 - self.good_share)))

    def evidence(self) -> np.ndarray:
        """Return the log-likelihood ratio that each vote of each rule adds to the log odds."""
        return np.log(self.chances[:, 1] / self.chances[:, 0])


def compute_text_metrics(
    docs: DataFrame, stop_words: frozenset[str] = STOP_WORDS
) -> DataFrame:
    """Add ``COUNT_COLUMNS`` for each full ``text``, and ``base_failed`` to flag short or mostly repetitive texts.

    Words are split on ASCII whitespace. ``n_repeat_words`` counts words covered by a trigram that occurs more than
    once in the text, ``n_stutters`` counts words equal to the previous word, and ``n_dup_lines`` counts non-blank
    lines that duplicate an earlier line. Null or empty text gets all-zero counts and is flagged. See the package
    docstring for the handling of duplicate rows, extra columns and empty tables.
    """
    schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    metrics = wrap_rows(
        docs,
        expand_struct(
            apply_text_udf(
                partial(_compute_batch_metrics, sorted(stop_words)), schema, "text"
            )
        ),
    )
    base_failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )
    return unwrap_rows(metrics, *COUNT_COLUMNS, base_failed.alias("base_failed"))


def fit_label_model(
    metrics: DataFrame, rules: Sequence[LabelingRule] = RULES, max_rounds: int = 500
) -> LabelModel:
    """Estimate rule accuracies from their votes on all documents with at least ``MIN_WORDS`` words.

    Shorter texts are excluded because the ratios that the rules check are mostly noise there.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    vote_counts = (
        metrics.filter(col("n_words") >= MIN_WORDS)
        .groupBy(array(*(rule.vote() for rule in rules)))
        .count()
    )
    rows = sorted(vote_counts.collect())
    votes = np.array([combination for combination, _ in rows], np.int64).reshape(
        -1, len(rules)
    )
    return _run_em(
        tuple(rules), votes, np.array([count for _, count in rows]), max_rounds
    )


def score_quality(
    metrics: DataFrame, model: LabelModel, min_quality: float = 0.5
) -> DataFrame:
    """Add ``quality`` (the probability of being good) and ``kept`` (at least ``min_quality`` and not ``base_failed``).

    Also adds ``objections``, the names of the rules that voted bad.
    """
    evidence = sum(
        lit(log_ratios)[rule.vote()]
        for rule, log_ratios in zip(model.rules, model.evidence().tolist())
    )
    quality = 1 / (1 + exp(-model.prior_odds() - evidence))
    failed_rules = array_compact(
        array(*(when(rule.vote() == BAD, rule.name) for rule in model.rules))
    )
    is_kept = ~col("base_failed") & (quality >= min_quality)
    return metrics.withColumns(
        {"quality": quality, "objections": failed_rules, "kept": is_kept}
    )


def _run_em(
    rules: tuple[LabelingRule, ...],
    votes: np.ndarray,
    counts: np.ndarray,
    max_rounds: int,
) -> LabelModel:
    # Ten pseudo-counts per class identify the good class and regularise the fit on tiny or entirely clean corpora.
    # They assume that a rule rarely votes bad on a good document, but detects only some types of bad document.
    pseudo_counts = np.array([[4.0, 1.5, 4.5], [0.1, 0.9, 9.0]])
    one_hot = np.eye(3, dtype=bool)[votes]
    p_good = 0.5 ** (votes == BAD).sum(axis=1)
    for _ in range(max_rounds):
        weights = np.stack([1 - p_good, p_good]) * counts
        vote_counts = pseudo_counts + np.einsum("cb,brv->rcv", weights, one_hot)
        good_share = (weights[1].sum() + pseudo_counts[1].sum()) / (
            counts.sum() + pseudo_counts.sum()
        )
        model = LabelModel(
            rules, float(good_share), _estimate_vote_probabilities(vote_counts)
        )
        previous = p_good
        p_good = 1 / (
            1
            + np.exp(
                -model.prior_odds() - np.einsum("rv,brv->b", model.evidence(), one_hot)
            )
        )
        if np.allclose(p_good, previous, rtol=0, atol=1e-9):
            break
    return model


def _estimate_vote_probabilities(vote_counts: np.ndarray) -> np.ndarray:
    """Return the maximum-likelihood probabilities, given that abstaining is uninformative and no rule is below chance.

    Without these constraints, the two classes could converge to two styles of clean text, or swap labels.
    """
    totals = vote_counts.sum(axis=1, keepdims=True)
    p_abstain = totals[..., ABSTAIN] / totals.sum(axis=2)
    per_class, pooled = (
        counts[..., BAD] / (counts[..., BAD] + counts[..., GOOD])
        for counts in (vote_counts, totals)
    )
    bad_rate = np.where(per_class[:, :1] >= per_class[:, 1:], per_class, pooled)
    return np.stack(
        np.broadcast_arrays(
            (1 - p_abstain) * bad_rate, p_abstain, (1 - p_abstain) * (1 - bad_rate)
        ),
        axis=2,
    )


def _compute_batch_metrics(stop_words: list[str], texts: pa.Array) -> dict:
    words = split_words(texts)
    raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    lines = [[line for line in text.split(b"\n") if line.strip()] for text in raw_texts]

    def count_bytes(byte_values: bytes) -> np.ndarray:
        return np.array(
            [len(text) - len(text.translate(None, byte_values)) for text in raw_texts]
        )

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return segment_sums(values, words.bounds)

    stop_word_forms = [
        form for word in stop_words for form in (word, word.capitalize())
    ]
    content = np.frombuffer(words.content, np.uint8)
    is_letter = ((content | 32) - np.uint8(ord("a")) < 26) | (content >= 0x80)
    is_adjacent_repeat = (words.symbols == np.roll(words.symbols, -1)) & spans_to_mask(
        len(words.symbols), *words.windows(2)
    )
    return {
        "n_words": words.sizes(),
        "word_chars": sum_per_text(words.stops - words.starts)
        - count_bytes(_CONTINUATION_BYTES),
        "n_symbols": count_bytes(SYMBOLS),
        "n_capitals": count_bytes(string.ascii_uppercase.encode()),
        "n_exclamations": count_bytes(b"!"),
        "n_letter_words": sum_per_text(np.logical_or.reduceat(is_letter, words.starts)),
        "n_stop_words": sum_per_text(
            np.isin(
                words.symbols,
                split_words(pa.array(stop_word_forms, pa.string())).symbols,
            )
        ),
        "n_repeat_words": sum_per_text(_repeated_window_mask(words)),
        "n_stutters": sum_per_text(is_adjacent_repeat),
        "n_lines": np.array(list(map(len, lines))),
        "n_dup_lines": np.array(
            [len(text_lines) - len(set(text_lines)) for text_lines in lines]
        ),
    }


def _repeated_window_mask(words: WordBatch) -> np.ndarray:
    starts = expand_spans(*words.windows(_REPEAT_WINDOW))
    repeated = starts[
        duplicate_mask(
            ngram_hashes(words.symbols, _REPEAT_WINDOW)[starts]
            ^ hash_integers(words.owners(starts))
        )
    ]
    return spans_to_mask(len(words.symbols), repeated, repeated + _REPEAT_WINDOW)
