"""Detect benchmark contamination in training documents using winnowing.

Winnowing (Schleimer, Wilkerson and Aiken 2003) selects the n-gram with the minimum hash in each window of words
as a fingerprint. The selection depends only on the window, so a document and a benchmark item that share a window
also share its fingerprint. Both sides are joined on fingerprint, and each match is extended left and right by
comparing the actual words. Every shared window is therefore found, and hash collisions cannot cause false positives.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    pmod,
    reverse,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from skyledger.llm.arrays import ngram_hashes, find_minimiser_runs, expand_spans
from skyledger.llm.frames import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    expand_struct,
    join_on_doc_key,
    doc_key_columns,
    unwrap_rows,
    wrap_rows,
)
from skyledger.llm.skew import salted_join
from skyledger.llm.text import WordBatch, split_batches, apply_text_udf, split_words
from skyledger.session import durable

# After lowercasing A-Z, a word is a run of digits, a-z and non-ASCII characters.
WORD_CHARACTER = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
# Document fingerprints are prefiltered with a Bloom filter of this fixed size (32 MB). A benchmark with many
# millions of words raises the false positive rate, which increases runtime but does not affect results.
FILTER_WORDS = 1 << 22

_PRINT_SCHEMA = "fingerprint long, length int, start int, gram binary, before array<binary>, after array<binary>"
_PRINTS_PER_BATCH = 20_000


@dataclass(frozen=True)
class WinnowingConfig:
    """Winnowing parameters, in words: ``window`` is the minimum match length and ``gram`` is the n-gram size."""

    window: int
    gram: int

    def __post_init__(self):
        if not 1 <= self.gram <= self.window:
            raise ValueError(
                "a gram needs at least one word, and at most those of a window"
            )

    def select(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and hashes of the n-grams that have the minimum hash in some window within a text."""
        run_starts, positions, hashes = find_minimiser_runs(
            words.symbols, self.gram, self.window
        )
        text_starts, text_stops = (
            bounds[words.owners(positions)] for bounds in words.windows(self.window)
        )
        run_stops = np.append(run_starts, len(words.symbols))[1:]
        within_text = np.maximum(run_starts, text_starts) < np.minimum(
            run_stops, text_stops
        )
        return positions[within_text], hashes[within_text]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 7
) -> DataFrame:
    """Flag words in ``docs`` (``doc_id``, ``text``) that match a window of ``benchmark`` (``item_id``, ``text``).

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. Matching ignores ASCII
    case and punctuation. Null texts on either side have no words. Items are deduplicated by id, and an item with a
    null id flags words but is omitted from ``item_ids``. ``gram`` only affects performance.

    Adds ``n_words``, ``n_hit``, ``hit_words`` (positions in ascending order), ``item_ids`` (sorted strings) and
    ``contaminated``. See the package docs for how null ids, duplicate rows, extra columns and empty tables are handled.
    """
    scheme = WinnowingConfig(window, min(gram, window))
    items = benchmark.select(col("item_id").cast("string"), "text")
    winnowed = items.mapInArrow(
        partial(_fingerprint_items, scheme), f"item_id string, {_PRINT_SCHEMA}"
    )
    item_fingerprints = durable(winnowed.drop("start").distinct())
    short_lengths = [
        row.length
        for row in item_fingerprints.filter(col("length") < window)
        .select("length")
        .distinct()
        .collect()
    ]
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_fingerprints)
    )
    fingerprint_fn = partial(
        _fingerprint_documents, scheme, short_lengths, bloom_filter
    )
    doc_fingerprints = durable(
        docs.select(*doc_key_columns(), "text").mapInArrow(
            fingerprint_fn, f"{DOC_KEY_SCHEMA}, {_PRINT_SCHEMA}"
        )
    )

    spans = _match_fingerprints(doc_fingerprints, item_fingerprints, scheme)
    word_position = explode(sequence("start", col("stop") - 1)).alias("word")
    hit_words = (
        spans.select(*DOC_KEY, "start", "stop")
        .distinct()
        .select(*DOC_KEY, word_position)
    )
    hits = hit_words.unionByName(
        spans.select(*DOC_KEY, "item_id"), allowMissingColumns=True
    )
    agg_exprs = [
        sort_array(collect_set(name)).alias(f"{name}s") for name in ("word", "item_id")
    ]
    docs_with_counts = wrap_rows(
        docs,
        *doc_key_columns(),
        expand_struct(apply_text_udf(_count_words, "n_words long", "text")),
    )
    words, item_ids = (coalesce(name, array()) for name in ("words", "item_ids"))
    return unwrap_rows(
        join_on_doc_key(docs_with_counts, hits.groupBy(*DOC_KEY).agg(*agg_exprs)),
        "n_words",
        size(words).cast("long").alias("n_hit"),
        words.alias("hit_words"),
        item_ids.alias("item_ids"),
        isnotnull("words").alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged, including rows without text."""
    return unwrap_rows(
        find_contamination(wrap_rows(docs, "doc_id", "text"), benchmark, window).filter(
            "NOT contaminated"
        )
    )


def _match_fingerprints(
    doc_fingerprints: DataFrame, item_fingerprints: DataFrame, scheme: WinnowingConfig
) -> DataFrame:
    """Join on fingerprint and return ``DOC_KEY``, ``item_id`` and the span of matches that extend to a full window."""

    def common_prefix_length(doc_words: Column, item_words: Column) -> Column:
        length = lit(scheme.window - scheme.gram)
        for i in reversed(range(scheme.window - scheme.gram)):
            length = when(get(doc_words, i) == get(item_words, i), length).otherwise(i)
        return length

    renamed_items = item_fingerprints.withColumnsRenamed(
        {"before": "item_before", "after": "item_after"}
    )
    hits = salted_join(
        doc_fingerprints,
        renamed_items,
        ["fingerprint", "length", "gram"],
        salt=struct(*DOC_KEY, "start"),
    )
    start = col("start") - common_prefix_length(
        reverse("before"), reverse("item_before")
    )
    gram_length = when(col("length") == scheme.window, scheme.gram).otherwise(
        col("length")
    )
    stop = (
        col("start")
        + gram_length
        + common_prefix_length(col("after"), col("item_after"))
    )
    return hits.filter(stop - start >= col("length")).select(
        *DOC_KEY, "item_id", start.alias("start"), stop.alias("stop")
    )


def _build_bloom_filter(item_fingerprints: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter in which each fingerprint sets two bits in one of ``FILTER_WORDS`` 64-bit words."""
    bits = expr(
        "shiftleft(1L, int(fingerprint & 63)) | shiftleft(1L, int(shiftright(fingerprint, 6) & 63))"
    )
    slot = pmod(shiftright("fingerprint", 12), FILTER_WORDS)
    bits_by_slot = (
        item_fingerprints.groupBy(slot.alias("slot"))
        .agg(bit_or(bits).alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(FILTER_WORDS, np.int64)
    bloom_filter[bits_by_slot["slot"].to_numpy()] = bits_by_slot["bits"].to_numpy()
    return bloom_filter


def _bloom_might_contain(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bits = (1 << (hashes & 63)) | (1 << ((hashes >> 6) & 63))
    return words[(hashes >> 12) % len(words)] & bits == bits


def _tokenize(texts: pa.Array) -> WordBatch:
    return split_words(texts, WORD_CHARACTER, fold_case=True)


def _count_words(texts: pa.Array) -> dict:
    return {"n_words": _tokenize(texts).sizes()}


def _fingerprint_items(
    scheme: WinnowingConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fingerprint benchmark items. An item shorter than a window gets a single fingerprint covering all its words."""
    for batch in split_batches(batches):
        words = _tokenize(batch["text"])
        keys = batch.select(["item_id"])
        yield from _build_fingerprint_batches(
            scheme, keys, words, scheme.window, *scheme.select(words)
        )
        for length in set(words.sizes().tolist()) & set(range(1, scheme.window)):
            starts = words.bounds[:-1][words.sizes() == length]
            hashes = ngram_hashes(words.symbols, length)[starts].view(np.int64)
            yield from _build_fingerprint_batches(
                scheme, keys, words, length, starts, hashes
            )


def _fingerprint_documents(
    scheme: WinnowingConfig,
    short_lengths: list[int],
    passing: Broadcast,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Fingerprint documents, keeping only the hashes that pass the broadcast Bloom filter ``passing``.

    To match items shorter than a window, every n-gram with a length in ``short_lengths`` is also fingerprinted.
    """
    for batch in split_batches(batches):
        words = _tokenize(batch["text"])
        keys = batch.select(DOC_KEY)
        starts, hashes = scheme.select(words)
        is_candidate = _bloom_might_contain(passing.value, hashes)
        yield from _build_fingerprint_batches(
            scheme,
            keys,
            words,
            scheme.window,
            starts[is_candidate],
            hashes[is_candidate],
        )
        for length in short_lengths:
            hashes = ngram_hashes(words.symbols, length).view(np.int64)
            starts = np.flatnonzero(_bloom_might_contain(passing.value, hashes))
            starts = starts[starts < words.windows(length)[1][words.owners(starts)]]
            yield from _build_fingerprint_batches(
                scheme, keys, words, length, starts, hashes[starts]
            )


def _build_fingerprint_batches(
    scheme: WinnowingConfig,
    owners: pa.RecordBatch,
    words: WordBatch,
    length: int,
    all_starts: np.ndarray,
    hashes: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield batches of fingerprint rows, each with the surrounding words that a ``length``-word window can cover."""

    def build_word_lists(span_starts: np.ndarray, span_ends: np.ndarray) -> pa.Array:
        positions = expand_spans(span_starts, span_ends)
        packed_words = pa.array(words.pack(positions, positions + 1), pa.binary())
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(span_ends - span_starts)), packed_words
        )

    gram = scheme.gram if length == scheme.window else length
    for offset in range(0, len(all_starts), _PRINTS_PER_BATCH):
        starts = all_starts[offset : offset + _PRINTS_PER_BATCH]
        text_indices = words.owners(starts)
        yield pa.record_batch(
            {
                **{
                    name: owners[name].take(text_indices)
                    for name in owners.column_names
                },
                "fingerprint": hashes[offset : offset + _PRINTS_PER_BATCH],
                "length": np.full(len(starts), length, np.int32),
                "start": (starts - words.bounds[text_indices]).astype(np.int32),
                "gram": pa.array(words.pack(starts, starts + gram), pa.binary()),
                "before": build_word_lists(
                    np.maximum(starts + gram - length, words.bounds[text_indices]),
                    starts,
                ),
                "after": build_word_lists(
                    starts + gram,
                    np.minimum(starts + length, words.bounds[text_indices + 1]),
                ),
            }
        )
