"""Find and remove text windows that occur more than once in a corpus.

Consecutive windows with the same minimiser form a *piece*. Identical windows have identical minimisers, so
shuffling pieces by minimiser co-locates all copies of a window, and each shard can be searched independently.

The search identifies unique windows and treats the rest as duplicates. A unique window has exactly one source
document, whose key is carried through the aggregations. Even a passage shared by a third of the corpus is
therefore combined map-side before each shuffle, and never has to be joined back to its occurrences.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skyledger.llm.arrays import (
    Spans,
    find_minimiser_runs,
    expand_spans,
    group_start_mask,
    segment_sums,
    subtract_spans,
)
from skyledger.llm.frames import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    Materializer,
    expand_struct,
    join_on_doc_key,
    doc_key_columns,
    collect_per_document,
    workspace,
    wrap_rows,
)
from skyledger.llm.skew import lookup_join
from skyledger.llm.text import TokenBatch, split_batches, apply_text_udf
from skyledger.session import durable

# Skew threshold: if a minimiser has more distinct pieces, they are re-split using longer, and so rarer, minimisers.
MAX_PIECES_PER_MINIMISER = 512

_CENSUS_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, minimiser long, start int, stop int, occurrences int"
)
_PIECE_SCHEMA = f"{DOC_KEY_SCHEMA}, minimiser long, start int, copies long, text binary"
_SPAN_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, stop int"
_REMAINDER_SCHEMA = "n_units long, n_removed long, removed array<struct<start int, stop int>>, kept binary"


@dataclass(frozen=True)
class RepeatSearch:
    """The tokenizer, window size and per-shard duplicate detector for a search.

    ``split`` tokenizes texts into units, and ``window`` is the number of units per window. ``find`` takes the units
    of a shard's pieces, the window positions and the window length, and returns a mask of the duplicated windows.
    """

    split: Callable[[pa.Array], TokenBatch]
    window: int
    find: Callable[[TokenBatch, np.ndarray, int], np.ndarray]

    def __post_init__(self):
        if self.window < 1:
            raise ValueError("a window needs at least one unit")

    def gram_lengths(self) -> list[int]:
        """Return the minimiser lengths: a quarter of the window, then each with a quarter as many candidate n-grams."""
        lengths = [max(1, self.window // 4)]
        while lengths[-1] < self.window:
            lengths.append(self.window - (self.window - lengths[-1]) // 4)
        return lengths


def remove_repeats(docs: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return each ``row`` with its ``n_units``, ``n_removed``, the ``removed`` spans and the ``kept`` bytes."""
    rows = wrap_rows(docs, *doc_key_columns(), "text")
    texts = rows.drop("row")
    with workspace(docs.sparkSession, "repeats") as materialize:
        singletons = materialize(_find_unique_pieces(texts, search))
        annotated = join_on_doc_key(
            texts, collect_per_document(singletons, "unique", ["start", "stop"])
        )
        pieces = materialize(
            _deduplicate_pieces(
                annotated.mapInArrow(
                    partial(_pack_candidate_windows, search), _PIECE_SCHEMA
                )
            )
        )
        shards = (
            _split_skewed_minimisers(pieces, search, materialize)
            .repartition("minimiser")
            .sortWithinPartitions("minimiser")
        )
        verified_spans = shards.mapInArrow(
            partial(_search_shards, search), _SPAN_SCHEMA
        )
        unique_spans = durable(
            collect_per_document(
                singletons.unionByName(verified_spans), "unique", ["start", "stop"]
            )
        )
    remainder = apply_text_udf(
        partial(_strip_repeated_units, search), _REMAINDER_SCHEMA, "text", "unique"
    )
    return join_on_doc_key(rows, unique_spans).select("row", expand_struct(remainder))


def _find_unique_pieces(texts: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return pieces whose minimiser occurs once in the corpus. Their windows are unique, so their text isn't shuffled."""
    minimisers = texts.mapInArrow(partial(_extract_minimisers, search), _CENSUS_SCHEMA)
    location_aggs = [F.min(name).alias(name) for name in (*DOC_KEY, "start", "stop")]
    minimiser_counts = minimisers.groupBy("minimiser").agg(
        F.sum("occurrences").alias("occurrences"), *location_aggs
    )
    return minimiser_counts.filter("occurrences = 1").select(*DOC_KEY, "start", "stop")


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    """Merge identical pieces. The document key and ``start`` are only meaningful when ``copies`` is 1."""
    location_aggs = [F.min(name).alias(name) for name in (*DOC_KEY, "start")]
    return pieces.groupBy("minimiser", "text").agg(
        F.sum("copies").alias("copies"), *location_aggs
    )


def _split_skewed_minimisers(
    pieces: DataFrame, search: RepeatSearch, materialize: Materializer
) -> DataFrame:
    """Re-split the pieces of skewed minimisers. At worst, skew disappears once minimisers span the whole window."""
    unskewed = []
    for gram in search.gram_lengths()[1:]:
        hot_keys = materialize(
            pieces.groupBy("minimiser")
            .count()
            .filter(col("count") > MAX_PIECES_PER_MINIMISER)
        )
        if not (n_hot_keys := hot_keys.count()):
            break
        flagged = lookup_join(pieces, hot_keys, n_hot_keys, "minimiser", salt="text")
        unskewed.append(flagged.filter("count IS NULL").drop("count"))
        repacked = flagged.filter("count IS NOT NULL").mapInArrow(
            partial(_repack_pieces, search, gram), _PIECE_SCHEMA
        )
        pieces = materialize(_deduplicate_pieces(repacked))
    return reduce(DataFrame.unionByName, unskewed, pieces)


def _split_into_pieces(
    units: TokenBatch, window: int, gram: int
) -> tuple[np.ndarray, ...]:
    """Group windows into pieces. Return each piece's text index, window span, minimiser and minimiser count."""
    run_starts, _, minimisers = find_minimiser_runs(units.symbols, gram, window)
    text_starts, text_stops = units.windows(window)
    boundaries = np.unique(np.concatenate([run_starts, text_starts, text_stops]))
    starts = boundaries[:-1]
    stops = boundaries[1:]
    row_indices = units.owners(boundaries[:-1])
    within_text = starts < text_stops[row_indices]
    starts = starts[within_text]
    stops = stops[within_text]
    row_indices = row_indices[within_text]
    minimisers = minimisers[np.searchsorted(run_starts, starts, side="right") - 1]
    # Periodic text produces consecutive runs with the same minimiser. Merge them, up to a bounded length.
    is_group_start = group_start_mask(row_indices, minimisers)
    chunk_ids = (starts - starts[is_group_start][np.cumsum(is_group_start) - 1]) // (
        2 * window
    )
    first_runs = np.flatnonzero(group_start_mask(row_indices, minimisers, chunk_ids))
    occurrences = np.diff(first_runs, append=len(starts))
    return (
        row_indices[first_runs],
        starts[first_runs],
        stops[first_runs + occurrences - 1],
        minimisers[first_runs],
        occurrences,
    )


def _extract_minimisers(
    search: RepeatSearch, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        units = search.split(batch["text"])
        row_indices, starts, stops, minimisers, occurrences = _split_into_pieces(
            units, search.window, search.gram_lengths()[0]
        )
        text_offsets = units.bounds[row_indices]
        span_columns = _cast_to_int32(
            start=starts - text_offsets,
            stop=stops - text_offsets,
            occurrences=occurrences,
        )
        yield pa.record_batch(
            {
                **_take_doc_keys(batch, row_indices),
                "minimiser": minimisers,
                **span_columns,
            }
        )


def _pack_candidate_windows(
    search: RepeatSearch, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack the windows of each document that are not yet known to be unique into pieces."""
    for batch in split_batches(batches):
        units = search.split(batch["text"])
        starts, stops = _non_unique_spans(units, search.window, batch["unique"])
        row_indices = units.owners(starts)
        segments = {
            **_take_doc_keys(batch, row_indices),
            "start": starts - units.bounds[row_indices],
            "copies": np.ones_like(starts),
            "text": pa.array(
                units.pack(starts, stops + search.window - 1), pa.binary()
            ),
        }
        yield from _repack_pieces(
            search, search.gram_lengths()[0], [pa.record_batch(segments)]
        )


def _repack_pieces(
    search: RepeatSearch, gram: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split text segments into pieces using minimisers of length ``gram``."""
    for batch in split_batches(batches):
        units = search.split(batch["text"])
        pieces = np.stack(_split_into_pieces(units, search.window, gram))
        for row_indices, starts, stops, minimisers, _ in np.array_split(
            pieces, 1 + pieces.shape[1] // 10_000, axis=1
        ):
            yield pa.record_batch(
                {
                    **_take_doc_keys(batch, row_indices),
                    "minimiser": minimisers,
                    **_cast_to_int32(
                        start=starts
                        - units.bounds[row_indices]
                        + batch["start"].to_numpy()[row_indices]
                    ),
                    "copies": batch["copies"].take(row_indices),
                    "text": pa.array(
                        units.pack(starts, stops + search.window - 1), pa.binary()
                    ),
                }
            )


def _search_shards(
    search: RepeatSearch, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of windows that occur exactly once, keyed by source document."""
    for shard in filter(
        len, map(_drop_fully_duplicated_minimisers, _rebatch_by_minimiser(batches))
    ):
        units = search.split(shard["text"])
        windows = expand_spans(*units.windows(search.window))
        is_only_copy = shard["copies"].to_numpy()[units.owners(windows)] == 1
        unique = windows[is_only_copy & ~search.find(units, windows, search.window)]
        row_indices = units.owners(unique)
        run_starts = np.flatnonzero(
            group_start_mask(row_indices, unique - np.arange(len(unique)))
        )
        starts = (
            unique - units.bounds[row_indices] + shard["start"].to_numpy()[row_indices]
        )[run_starts]
        span_columns = _cast_to_int32(
            start=starts, stop=starts + np.diff(run_starts, append=len(unique))
        )
        yield pa.record_batch(
            {**_take_doc_keys(shard, row_indices[run_starts]), **span_columns}
        )


def _drop_fully_duplicated_minimisers(shard: pa.RecordBatch) -> pa.RecordBatch:
    """Drop minimisers whose pieces are all duplicated, since none of their windows can be unique."""
    minimisers = shard["minimiser"].to_numpy()
    return shard.filter(
        np.isin(minimisers, minimisers[shard["copies"].to_numpy() == 1])
    )


def _rebatch_by_minimiser(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch pieces sorted by minimiser into small shards, so that no minimiser spans two shards."""
    pending = []
    for batch in split_batches(batches):
        shard = pa.concat_batches([*pending, batch])
        minimisers = shard["minimiser"].to_numpy()
        last_group_start = np.searchsorted(minimisers, minimisers[-1])
        if last_group_start:
            yield shard[:last_group_start]
        pending = [shard[last_group_start:]]
    yield from pending


def _strip_repeated_units(
    search: RepeatSearch, texts: pa.Array, unique: pa.Array
) -> dict:
    """Remove from each text the units covered by any window outside its ``unique`` spans."""
    units = search.split(texts)
    starts, stops = _non_unique_spans(units, search.window, unique)
    stops = stops + search.window - 1
    is_new_span = group_start_mask(units.owners(starts)) | (starts > np.roll(stops, 1))
    starts = starts[is_new_span]
    stops = stops[np.roll(is_new_span, -1)]
    span_bounds = np.searchsorted(starts, units.bounds)
    text_offsets = units.bounds[units.owners(starts)]
    removed = pa.record_batch(
        _cast_to_int32(start=starts - text_offsets, stop=stops - text_offsets)
    ).to_struct_array()

    kept_starts, kept_stops = subtract_spans(units.windows(1), (starts, stops))
    parts = units.pack(kept_starts, kept_stops)
    part_bounds = np.searchsorted(kept_starts, units.bounds).tolist()
    return {
        "n_units": units.sizes(),
        "n_removed": segment_sums(stops - starts, span_bounds),
        "removed": pa.ListArray.from_arrays(span_bounds, removed),
        "kept": pa.array(
            [
                units.separator.join(parts[a:b])
                for a, b in zip(part_bounds, part_bounds[1:])
            ],
            pa.binary(),
        ),
    }


def _non_unique_spans(units: TokenBatch, window: int, unique: pa.Array) -> Spans:
    """Return the window spans that are not covered by each text's ``unique`` spans."""
    spans = unique.flatten()
    text_offsets = np.repeat(
        units.bounds[:-1], pc.list_value_length(unique).fill_null(0).to_numpy()
    )
    return subtract_spans(
        units.windows(window),
        tuple(
            text_offsets + spans.field(name).to_numpy() for name in ("start", "stop")
        ),
    )


def _take_doc_keys(batch: pa.RecordBatch, rows: np.ndarray) -> dict[str, pa.Array]:
    return {name: batch[name].take(rows) for name in DOC_KEY}


def _cast_to_int32(**columns: np.ndarray) -> dict[str, np.ndarray]:
    return {name: column.astype(np.int32) for name, column in columns.items()}
