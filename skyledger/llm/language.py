"""Identify document languages with a word-level model that backs off to character n-grams.

Implements HeLI (Jauhiainen, Lindén and Jauhiainen 2016). A word in any language's vocabulary is scored by its log
frequency in each language. An out-of-vocabulary word gets the mean score of its longest known character n-grams,
backing off as far as unigrams. A language that lacks a known word or n-gram receives a fixed penalty.

The model is not pruned. The most frequent features (the head) are broadcast. Each block of texts looks up the
remaining features it may need in a single join, so the lookup only shuffles hashes and matching entries.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    count,
    explode,
    floor,
    lit,
    log,
    log2,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from skyledger.llm.arrays import (
    Spans,
    factorize,
    ngram_hashes,
    expand_spans,
    mask_to_spans,
    hash_integers,
)
from skyledger.llm.frames import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    expand_struct,
    join_on_doc_key,
    unwrap_rows,
    workspace,
    wrap_rows,
)
from skyledger.llm.text import WordBatch, split_batches, apply_text_udf, split_words
from skyledger.session import durable

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 5

_SPACE = ord(" ")
_WHOLE_WORD = 0
_PREDICTION_SCHEMA = "lang_pred string, score double"
_PARTIAL_SCORES_SCHEMA = "block long, totals array<double>, n_words long, has_letter boolean, rare binary, wanted array<long>"
# A task merges its buffered feature counts once the buffer exceeds this many rows.
_HELD_COUNTS = 500_000


@dataclass(frozen=True)
class LanguageModel:
    """Sparse log frequencies, with one entry per observed (feature, language) pair. A feature is a word or n-gram.

    Entries are sorted by ``features``, which are 64-bit hashes. ``speakers`` are indexes into ``languages``, and
    ``gains`` are log-likelihood ratios relative to a language that lacks the feature.

    The in-memory arrays hold either all of a feature's entries or none. Any remaining entries are in ``rest``.
    """

    languages: list[str]
    features: np.ndarray
    speakers: np.ndarray
    gains: np.ndarray
    rest: DataFrame | None = None

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Return each text's most likely language and its probability. Only ``identify_languages`` uses ``rest``."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        words = _tokenize(texts)
        unique_indices, inverse = factorize(words.symbols)
        totals = _sum_per_text(
            words, _score_words([self], words, unique_indices), inverse
        )
        return _select_best_language(
            self.languages, totals, words.sizes(), _has_letter(texts)
        )


def fit_language_model(docs: DataFrame, max_entries: int = 2_000_000) -> LanguageModel:
    """Fit a model by counting words and n-grams in all rows of ``docs`` that have a ``text`` and a ``lang``.

    At most ``max_entries`` entries are collected and broadcast, and the rest stay in a DataFrame. The limit affects
    how ``identify_languages`` executes, but not its result.
    """
    labelled = docs.dropna(subset="lang").select(
        col("lang").cast("string"), make_valid_utf8("text").alias("text")
    )
    vocabulary = _sum_counts(
        labelled.mapInArrow(_count_words, "lang string, text binary, count long")
    )
    features = vocabulary.mapInArrow(
        _count_features, "lang string, level int, feature long, count long"
    )
    with workspace(docs.sparkSession, "languages") as store:
        # Repartition by feature once, so the aggregation and the cross-language ranking share a shuffle.
        counts = store(
            _with_frequency_bands(_sum_counts(features.repartition("feature")))
        )
        agg_exprs = (
            F.sum("count").alias("total"),
            F.min("count").alias("rarest"),
            count("*").alias("entries"),
        )
        level_stats = store(counts.groupBy("lang", "level").agg(*agg_exprs))
        stats_rows = level_stats.collect()
        languages = sorted({row.lang for row in stats_rows})
        # Smoothing: treat an unseen feature as ten times rarer than the rarest feature in any language.
        penalty = float(
            np.log(10 * max((row.total / row.rarest for row in stats_rows), default=1))
        )
        head, rest = _entries(counts, level_stats, languages, penalty), None
        if sum(row.entries for row in stats_rows) > max_entries:
            head, rest = _split_by_frequency(head, max_entries)
        entries = _collect_sorted(head.select("feature", "speaker", "gain"))
    return LanguageModel(languages, *entries, rest)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``, based only on the full ``text``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is empty. Ties go to
    the language that sorts first, with score 0 if none of the letters is known. See the package docstring for how
    duplicate rows, extra columns and empty DataFrames are handled.
    """
    return unwrap_rows(_with_predictions(docs, model), "lang_pred", "score")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose language ``identify_languages`` detects with at least ``min_score``."""
    predicted = _with_predictions(docs, model)
    return unwrap_rows(
        predicted.where(
            (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
        )
    )


def _with_predictions(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the wrapped rows with ``lang_pred`` and ``score`` columns."""
    head = _broadcast_model(docs.sparkSession, model)
    text = make_valid_utf8("text")
    if model.rest is None:
        return wrap_rows(
            docs,
            expand_struct(
                apply_text_udf(partial(_predict, head), _PREDICTION_SCHEMA, text)
            ),
        )
    # doc_id is optional, but including it reduces skew by spreading duplicate texts across tasks.
    key_cols = xxhash64(
        "doc_id" if "doc_id" in docs.columns else F.length("text")
    ), xxhash64("text")
    key_cols = [column.alias(name) for column, name in zip(key_cols, DOC_KEY)]
    with workspace(docs.sparkSession, "languages") as store:
        texts = docs.select(*key_cols, text.alias("text"))
        partial_scores = store(
            texts.mapInArrow(
                partial(_score_frequent_words, head),
                f"{DOC_KEY_SCHEMA}, {_PARTIAL_SCORES_SCHEMA}",
            )
        )
        # Features are deduplicated within each block, so a heavily repeated word cannot skew this join.
        matches = partial_scores.select(
            "block", explode("wanted").alias("feature")
        ).join(model.rest, "feature")
        matches_by_block = matches.withColumnRenamed("block", "asked_by").groupBy(
            "asked_by"
        )
        cogrouped = (
            partial_scores.drop("wanted").groupBy("block").cogroup(matches_by_block)
        )
        scored = cogrouped.applyInArrow(
            partial(_finalize_predictions, head),
            f"{DOC_KEY_SCHEMA}, {_PREDICTION_SCHEMA}",
        )
        predictions = durable(store(scored.dropDuplicates(list(DOC_KEY))))
    return join_on_doc_key(wrap_rows(docs, *key_cols), predictions)


def _broadcast_model(spark: SparkSession, model: LanguageModel) -> Broadcast:
    return spark.sparkContext.broadcast(vars(replace(model, rest=None)))


def _score_words(
    shards: Sequence[LanguageModel], words: WordBatch, word_indices: np.ndarray
) -> np.ndarray:
    """Return the gains of the selected words, one row per language. The model ``shards`` must not share features."""
    scores = _mean_gains(
        shards,
        words.symbols[word_indices],
        np.arange(len(word_indices)),
        len(word_indices),
    )
    for length in range(MAX_NGRAM_LENGTH, 0, -1):
        unknown = np.flatnonzero(~scores.any(axis=0))
        scores[:, unknown] = _mean_gains(
            shards, *_hash_ngrams(words, word_indices[unknown], length), len(unknown)
        )
    return scores


def _mean_gains(
    shards: Sequence[LanguageModel],
    features: np.ndarray,
    word_ids: np.ndarray,
    n_words: int,
) -> np.ndarray:
    """Return the mean gain of each word's known features per language, or 0 if none is known."""
    sums = np.zeros((len(shards[0].languages), n_words))
    n_known = np.zeros(n_words)
    for shard in shards:
        starts, stops = _find_entry_spans(shard, features)
        entry_indices = expand_spans(starts, stops)
        flat_indices = shard.speakers[entry_indices] * n_words + np.repeat(
            word_ids, stops - starts
        )
        sums += np.bincount(
            flat_indices, shard.gains[entry_indices], sums.size
        ).reshape(sums.shape)
        n_known += np.bincount(word_ids, stops > starts, n_words)
    return sums / np.maximum(n_known, 1)


def _find_entry_spans(model: LanguageModel, features: np.ndarray) -> Spans:
    """Return the span of each feature's entries in the model's arrays. Missing features get an empty span."""
    return tuple(
        model.features.searchsorted(features.view(np.int64), side)
        for side in ("left", "right")
    )


def _sum_per_text(
    words: WordBatch, scores: np.ndarray, inverse: np.ndarray
) -> np.ndarray:
    """Aggregate the distinct words' ``scores`` into a matrix with one row per language and one column per text."""
    word_counts = words.sizes()
    text_indices = np.repeat(np.arange(len(word_counts)), word_counts)
    return np.stack(
        [np.bincount(text_indices, row[inverse], len(word_counts)) for row in scores]
    ).astype(float)


def _select_best_language(
    languages: list[str],
    totals: np.ndarray,
    n_words: np.ndarray,
    has_letter: np.ndarray,
) -> tuple[list[str], np.ndarray]:
    # Words in a text are not independent, so scale the logits by the square root of the word count.
    odds = np.exp((totals - totals.max(axis=0)) / np.sqrt(np.maximum(n_words, 1)))
    labels = np.where(
        has_letter, np.array(languages, object)[totals.argmax(axis=0)], UNDETERMINED
    )
    return labels.tolist(), np.where(
        has_letter & totals.any(axis=0), 1 / odds.sum(axis=0), 0.0
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


def _tokenize(texts: pa.Array) -> WordBatch:
    """Split texts into lowercase words, defined as runs of letters and combining marks."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM]+", " "
    )
    return split_words(normalized, r"[a-z\x80-\xFF]")


def _hash_ngrams(
    words: WordBatch, word_indices: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes of the selected words, and the position of each n-gram's word in ``word_indices``.

    Words are padded with a space on each side to mark their boundaries. A lone space is not counted as an n-gram.
    """
    word_bytes = np.frombuffer(words.content, np.uint8)[
        expand_spans(words.starts[word_indices], words.stops[word_indices] + 1)
    ]
    code_points = np.frombuffer(
        f" {word_bytes.tobytes().decode()}".encode("utf-32-le"), "<u4"
    )
    (starts, stops), padding = mask_to_spans(code_points != _SPACE), int(length > 1)
    ngram_starts = starts - padding
    ngram_stops = np.maximum(stops + padding - length + 1, starts - padding)
    return ngram_hashes(code_points, length)[
        expand_spans(ngram_starts, ngram_stops)
    ], np.repeat(np.arange(len(word_indices)), ngram_stops - ngram_starts)


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*counts.drop("count").columns).agg(
        F.sum("count").alias("count")
    )


def _entries(
    counts: DataFrame, level_stats: DataFrame, languages: list[str], penalty: float
) -> DataFrame:
    """Add ``speaker`` (the language index) and ``gain`` (``penalty`` minus the negative log frequency)."""
    language_index = (
        array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    )
    gain = penalty - log(col("total") / col("count"))
    with_totals = counts.join(
        broadcast(level_stats.select("lang", "level", "total")), ["lang", "level"]
    )
    return with_totals.withColumns(
        {"speaker": language_index.cast("int"), "gain": gain}
    )


def _collect_sorted(entries: DataFrame) -> list[np.ndarray]:
    """Collect the columns, sorted by the first. Uses NumPy because Arrow's pool would never release the memory."""
    columns = [
        np.concatenate(
            [
                np.empty(0, column.type.to_pandas_dtype()),
                *(chunk.to_numpy() for chunk in column.chunks),
            ]
        )
        for column in entries.toArrow().columns
    ]
    order = columns[0].argsort(kind="stable")
    return [column[order] for column in columns]


def _with_frequency_bands(counts: DataFrame) -> DataFrame:
    """Bucket features into narrow log-frequency bands, using the feature hash to break ties.

    There are at most a few thousand bands, so no task has to sort the vocabulary.
    """
    frequency = F.sum("count").over(Window.partitionBy("feature"))
    return counts.withColumn(
        "band", floor(64 * log2(frequency + pmod("feature", 1024) / 1024))
    )


def _split_by_frequency(
    entries: DataFrame, max_entries: int
) -> tuple[DataFrame, DataFrame]:
    """Split into at most ``max_entries`` entries for the most frequent features, and ``LanguageModel.rest``."""
    band_counts = sorted(entries.groupBy("band").count().collect(), reverse=True)
    cutoff_band, _ = band_counts[
        np.cumsum([size for _, size in band_counts]).searchsorted(max_entries, "right")
    ]
    is_frequent = col("band") > cutoff_band
    return entries.where(is_frequent), durable(
        entries.where(~is_frequent).select("feature", "speaker", "gain")
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = _tokenize(batch["text"])
        row_indices = np.repeat(np.arange(len(batch)), words.sizes())
        positions, counts = _count_language_features(
            batch["lang"], row_indices, words.symbols
        )
        word_bytes = pa.array(words.pack(positions, positions + 1), pa.binary())
        yield pa.record_batch(
            {
                "lang": batch["lang"].take(row_indices[positions]),
                "text": word_bytes,
                "count": counts,
            }
        )


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a task's feature counts, pre-aggregated in a bounded buffer."""
    buffer = []
    for counts in _hash_features(batches):
        buffer.append(counts)
        if sum(map(len, buffer)) > _HELD_COUNTS:
            buffer = [_merge_counts(buffer)]
            if 2 * len(buffer[0]) > _HELD_COUNTS:
                yield buffer.pop()
    if buffer:
        yield _merge_counts(buffer)


def _merge_counts(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    batch = pa.concat_batches(batches)
    features, weights = (batch[name].to_numpy() for name in ("feature", "count"))
    positions, counts = _count_language_features(
        batch["lang"], np.arange(len(batch)), features, weights
    )
    return (
        batch.drop_columns("count")
        .take(positions)
        .append_column("count", pa.array(counts))
    )


def _hash_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash and count the vocabulary's words and n-grams, weighting each word by its number of occurrences."""
    for batch in split_batches(batches):
        words = split_words(batch["text"])
        all_indices = np.arange(len(batch))
        for level in range(MAX_NGRAM_LENGTH + 1):
            features, row_indices = (
                (words.symbols, all_indices)
                if level == _WHOLE_WORD
                else _hash_ngrams(words, all_indices, level)
            )
            positions, counts = _count_language_features(
                batch["lang"],
                row_indices,
                features,
                batch["count"].to_numpy()[row_indices],
            )
            columns = {
                "lang": batch["lang"].take(row_indices[positions]),
                "level": np.full(len(positions), level, np.int32),
            }
            yield pa.record_batch(
                {
                    **columns,
                    "feature": features[positions].view(np.int64),
                    "count": counts,
                }
            )


def _count_language_features(
    labels: pa.Array,
    row_indices: np.ndarray,
    features: np.ndarray,
    weights: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative position and the total count for each distinct (language, feature) pair."""
    language_ids = labels.dictionary_encode().indices.to_numpy().astype(np.uint64)
    positions, inverse = factorize(hash_integers(features) + language_ids[row_indices])
    return positions, np.bincount(inverse, weights).astype(np.int64)


def _predict(model: Broadcast, texts: pa.Array) -> dict:
    languages, scores = LanguageModel(**model.value).predict(texts)
    return {"lang_pred": pa.array(languages, pa.string()), "score": scores}


def _score_frequent_words(
    head: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the gains of each text's frequent words, and store its remaining words in the ``rare`` column.

    Each sub-batch is one ``block``. A feature needed by its rare words is listed in ``wanted`` for only one text.
    """
    model = LanguageModel(**head.value)
    for block_id, batch in enumerate(
        split_batches(batches), TaskContext.get().partitionId() << 32
    ):
        words = _tokenize(batch["text"])
        unique_indices, inverse = factorize(words.symbols)
        scores = _mean_gains(
            [model],
            words.symbols[unique_indices],
            np.arange(len(unique_indices)),
            len(unique_indices),
        )
        is_rare = ~scores.any(axis=0)
        rare_indices = np.flatnonzero(is_rare[inverse])
        rare_words = _group_by_text(
            words,
            rare_indices,
            pa.array(words.pack(rare_indices, rare_indices + 1), pa.binary()),
        )
        partial_scores = {
            "block": np.full(len(batch), block_id, np.int64),
            "totals": pa.array(
                _sum_per_text(words, scores, inverse).T.tolist(), pa.list_(pa.float64())
            ),
            "n_words": words.sizes(),
            "has_letter": _has_letter(batch["text"]),
            "rare": pc.binary_join(rare_words, b" "),
            "wanted": _group_by_text(
                words, *_find_missing_features(model, words, unique_indices[is_rare])
            ),
        }
        yield pa.record_batch({name: batch[name] for name in DOC_KEY} | partial_scores)


def _group_by_text(
    words: WordBatch, positions: np.ndarray, values: pa.Array | np.ndarray
) -> pa.Array:
    """Group ``values`` into one list per text, based on their word ``positions``, which must be ascending."""
    return pa.ListArray.from_arrays(
        pa.array(positions.searchsorted(words.bounds), pa.int32()), values
    )


def _find_missing_features(
    model: LanguageModel, words: WordBatch, rare_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return word positions and hashes for the distinct features that rare words may need but the arrays lack.

    These are the words themselves and their n-grams, down to the first length with a match in the model's arrays.
    """
    positions = [rare_indices]
    features = [words.symbols[rare_indices]]
    for length in range(MAX_NGRAM_LENGTH, 0, -1):
        ngrams, word_ids = _hash_ngrams(words, rare_indices, length)
        is_missing = np.equal(*_find_entry_spans(model, ngrams))
        positions.append(rare_indices[word_ids[is_missing]])
        features.append(ngrams[is_missing])
        rare_indices = np.delete(rare_indices, word_ids[~is_missing])
    positions = np.concatenate(positions)
    features = np.concatenate(features)
    unique_indices, _ = factorize(features)
    sorted_indices = unique_indices[positions[unique_indices].argsort()]
    return positions[sorted_indices], features[sorted_indices].view(np.int64)


def _finalize_predictions(
    head: Broadcast, block: pa.Table, found: pa.Table
) -> pa.Table:
    """Score a block's rare words with the entries in ``found``, add the partial ``totals``, and pick the languages."""
    model, found = LanguageModel(**head.value), found.sort_by("feature")
    tail_model = LanguageModel(
        model.languages,
        *(found[name].to_numpy() for name in ("feature", "speaker", "gain")),
    )
    words = split_words(block["rare"])
    unique_indices, inverse = factorize(words.symbols)
    totals = _sum_per_text(
        words, _score_words([model, tail_model], words, unique_indices), inverse
    )
    totals += pc.list_flatten(block["totals"]).to_numpy().reshape(len(block), -1).T
    labels, scores = _select_best_language(
        model.languages,
        totals,
        block["n_words"].to_numpy(),
        block["has_letter"].to_numpy(),
    )
    return pa.table(
        {
            **{name: block[name] for name in DOC_KEY},
            "lang_pred": pa.array(labels, pa.string()),
            "score": scores,
        }
    )
