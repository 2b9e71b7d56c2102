"""Build the suffix array (SA-IS) and permuted longest-common-prefix (PLCP) array for a single task's shard.

Sorting follows Nong, Zhang and Chan (2009), "Linear suffix array construction by almost pure induced-sorting".
PLCP follows Kärkkäinen, Manzini and Puglisi (2009), "Permuted longest-common-prefix array". A text is an
array of small integers terminated by a unique zero sentinel.
"""

import numpy as np

_PENDING = -1
_MAX_STRIDE = 256


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    is_s_type = _classify_suffix_types(text)
    is_lms = is_s_type & ~np.roll(is_s_type, 1)
    lms_positions = np.flatnonzero(is_lms)
    # Inducing from the leftmost S-type (LMS) suffixes, in any order, sorts the LMS substrings.
    partially_sorted = _induced_sort(
        text, is_s_type, lms_positions[np.argsort(text[lms_positions], kind="stable")]
    )
    sorted_lms = partially_sorted[is_lms[partially_sorted]]
    reduced_text = _rank_lms_substrings(text, is_lms, sorted_lms)
    if reduced_text.max() + 1 < len(reduced_text):
        sorted_lms = lms_positions[build_suffix_array(reduced_text)]
    return _induced_sort(text, is_s_type, sorted_lms)


def compute_permuted_lcp(
    text: np.ndarray, suffix_array: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each text position, its predecessor in the suffix array and the length of their common prefix."""
    positions = np.arange(len(text))
    predecessors = np.empty_like(suffix_array)
    predecessors[suffix_array] = np.roll(suffix_array, 1)
    # Skip reducible positions: if both suffixes follow the same symbol, the LCP is the previous position's minus one.
    pending = np.flatnonzero(np.roll(text, 1) != text[predecessors - 1])
    lcp, stride = np.zeros(len(text), np.int64), 8
    padded = np.concatenate([text, np.zeros(_MAX_STRIDE, text.dtype)])
    while len(pending):
        windows = np.lib.stride_tricks.sliding_window_view(padded, stride)
        mismatches = (
            windows[pending + lcp[pending]]
            != windows[predecessors[pending] + lcp[pending]]
        )
        first_mismatch = mismatches.argmax(axis=1)
        is_full_match = (first_mismatch == 0) & ~mismatches[:, 0]
        lcp[pending] += np.where(is_full_match, stride, first_mismatch)
        pending = pending[is_full_match]
        stride = min(2 * stride, _MAX_STRIDE)
    return predecessors, np.maximum.accumulate(positions + lcp) - positions


def _classify_suffix_types(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. The first differing symbol determines the type; the last suffix is S-type."""
    run_ends = np.flatnonzero(text[1:] != text[:-1])
    return np.append(
        np.repeat(text[run_ends] < text[run_ends + 1], np.diff(run_ends, prepend=-1)),
        True,
    )


def _rank_lms_substrings(
    text: np.ndarray, is_lms: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the reduced text: the rank of each LMS substring, in text order. Equal substrings share a rank."""
    lms_indices = (np.cumsum(is_lms) - 1)[sorted_lms]
    lengths = np.diff(np.flatnonzero(is_lms), append=len(text) - 1)[lms_indices] + 1
    is_new_rank = np.append(False, lengths[1:] != lengths[:-1])
    pending = 1 + np.flatnonzero(~is_new_rank[1:])
    offset = 0
    while len(pending):
        mismatches = (
            text[sorted_lms[pending] + offset] != text[sorted_lms[pending - 1] + offset]
        )
        is_new_rank[pending[mismatches]] = True
        offset += 1
        pending = pending[~mismatches & (lengths[pending] > offset)]
    ranks = np.empty(len(sorted_lms), np.int32)
    ranks[lms_indices] = np.cumsum(is_new_rank)
    return ranks


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_suffixes: np.ndarray
) -> np.ndarray:
    """Place ``lms_suffixes`` at the ends of their buckets, then induce the L-type suffixes followed by the S-type."""
    bucket_sizes = np.bincount(text)
    bucket_ends = np.cumsum(bucket_sizes)
    n_s_type = np.bincount(text[is_s_type], minlength=len(bucket_sizes))
    is_s_slot = np.arange(len(text)) >= np.repeat(bucket_ends - n_s_type, bucket_sizes)
    # Position 0 has no suffix to its left and induces nothing, so it can also mark unused slots.
    slots = np.where(is_s_slot, 0, _PENDING)
    symbols = text[lms_suffixes]
    slots[
        (bucket_ends - np.cumsum(np.bincount(symbols, minlength=len(bucket_sizes))))[
            symbols
        ]
        + np.arange(len(lms_suffixes))
    ] = lms_suffixes
    _induce_pass(slots, text, ~is_s_type, bucket_ends - bucket_sizes)
    slots[1:][is_s_slot[1:]] = _PENDING
    _induce_pass(
        slots[::-1], text, np.append(is_s_type[:-1], False), len(text) - bucket_ends
    )
    return slots


def _induce_pass(
    slots: np.ndarray,
    text: np.ndarray,
    is_target_type: np.ndarray,
    next_free: np.ndarray,
) -> None:
    """For each slot, put the suffix one position to its left in its bucket's next free slot if it has the target type.

    All slots before the first pending one are already final, so each iteration processes them as one batch.
    """
    cursor, lookahead = 0, 256
    while cursor < len(slots):
        is_pending = slots[cursor : cursor + lookahead] == _PENDING
        n_ready = is_pending.argmax() or len(is_pending)
        suffixes = slots[cursor : cursor + n_ready] - 1
        suffixes = suffixes[is_target_type[suffixes]]
        suffixes = suffixes[text[suffixes].argsort(kind="stable")]
        symbols = text[suffixes]
        slots[
            next_free[symbols] + np.arange(len(symbols)) - symbols.searchsorted(symbols)
        ] = suffixes
        np.add.at(next_free, symbols, 1)
        cursor = cursor + n_ready
        lookahead = max(256, 4 * n_ready)
