"""NumPy utilities for spans and hashes. A span is a half-open index range ``[start, stop)``."""

import numpy as np

_BLOCK_WINDOWS = 1 << 16
_LOW_HALF = np.uint64(0xFFFFFFFF)
# Constants of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

Spans = tuple[np.ndarray, np.ndarray]


def expand_spans(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return the indices covered by each span, concatenated in span order."""
    lengths = stops - starts
    return np.arange(lengths.sum()) + np.repeat(stops - np.cumsum(lengths), lengths)


def spans_to_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside any span."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def mask_to_spans(mask: np.ndarray) -> Spans:
    """Return the maximal spans where ``mask`` is true."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def subtract_spans(spans: Spans, excluded: Spans) -> Spans:
    """Subtract ``excluded`` from ``spans``. Each set must be disjoint, and each excluded span inside one span."""
    starts = np.sort(np.concatenate([spans[0], excluded[1]]))
    stops = np.sort(np.concatenate([spans[1], excluded[0]]))
    return starts[starts < stops], stops[starts < stops]


def group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any of ``columns``."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct value, in ascending value order, and each element's code in that order."""
    distinct, inverse = np.unique(values, return_inverse=True)
    indices = np.empty(len(distinct), np.int64)
    indices[inverse] = np.arange(len(values))
    return indices, inverse


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once, found by sorting."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values between each pair of consecutive offsets."""
    prefix_sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits. Distinct integers never collide."""
    hashes = values.astype(np.uint64) + _GOLDEN
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        hashes ^= hashes >> shift
        hashes *= multiplier
    return hashes ^ (hashes >> 31)


def ngram_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of every n-gram of ``length`` symbols, combining shorter n-gram hashes by doubling."""
    hashes, width = hash_integers(symbols), 1
    while width < length:
        step = min(width, length - width)
        prefix_hashes = hashes[:-step] * (_MIX_1 + np.uint64(2 * width))
        prefix_hashes ^= prefix_hashes >> 32
        hashes = prefix_hashes + hashes[step:]
        width = width + step
    return hashes


def find_minimiser_runs(
    symbols: np.ndarray, gram: int, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the minimiser (lowest-hash n-gram, leftmost on ties) of every sliding window of ``window`` symbols.

    For each run of windows sharing a minimiser, returns the first window's index and the minimiser's position and hash.
    Selection depends only on a window's content, so identical windows have the same minimiser at the same offset.
    """
    block_runs = [np.empty((3, 0), np.int64)]
    for offset in range(0, len(symbols) - window + 1, _BLOCK_WINDOWS):
        hashes = ngram_hashes(
            symbols[offset : offset + _BLOCK_WINDOWS + window - 1], gram
        )
        # Pack the position into the low 32 bits, so the minimum also gives the argmin.
        minima = (hashes & ~_LOW_HALF) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        n_grams = window - gram + 1
        while width < n_grams:
            step = min(width, n_grams - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        run_starts = np.flatnonzero(group_start_mask(minima))
        positions = (minima[run_starts] & _LOW_HALF).astype(np.int64)
        block_runs.append(
            np.stack(
                [
                    offset + run_starts,
                    offset + positions,
                    hashes[positions].view(np.int64),
                ]
            )
        )
    runs = np.concatenate(block_runs, axis=1)
    return tuple(runs[:, group_start_mask(runs[1])])
