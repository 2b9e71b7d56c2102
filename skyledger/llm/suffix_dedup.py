"""Remove repeated byte sequences using suffix arrays.

The criterion follows Lee et al. (2022), "Deduplicating training data makes language models better". A corpus-wide
suffix array does not fit on one machine, so ``repeats`` partitions the text by content, sending equal substrings to
the same shard. Each shard builds its own suffix array by induced sorting and finds duplicates from its LCP values.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyledger.llm.frames import unwrap_rows
from skyledger.llm.repeats import RepeatSearch, remove_repeats
from skyledger.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from skyledger.llm.text import TokenBatch, split_bytes

_END_OF_SHARD = 0
_END_OF_PIECE = 1
_FIRST_BYTE = 2


def remove_repeated_bytes(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that occurs more than once, within or across documents.

    Requires ``doc_id`` and ``text``. Substrings never span documents, may overlap their duplicates, and are matched
    on the original input. All occurrences are removed, including the first, so duplicate documents and rows of at
    least ``length`` bytes become empty. Nothing is removed from null, empty or shorter texts.

    Adds ``n_bytes``, ``n_removed``, ``removed`` (the maximal spans of removed bytes) and ``kept_bytes``, which is
    binary because a span boundary may split a multi-byte character. See the package docs for how null IDs, other
    columns and empty tables are handled.
    """
    deduplicated = remove_repeats(
        docs, RepeatSearch(split_bytes, length, _find_repeated_prefixes)
    )
    return unwrap_rows(
        deduplicated,
        col("n_units").alias("n_bytes"),
        "n_removed",
        "removed",
        col("kept").alias("kept_bytes"),
    )


def _find_repeated_prefixes(
    pieces: TokenBatch, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the suffixes at ``starts`` that share a ``length``-byte prefix with a suffix array neighbour."""
    text = np.insert(
        pieces.symbols.astype(np.uint16) + _FIRST_BYTE, pieces.bounds[1:], _END_OF_PIECE
    )
    text[-1] = _END_OF_SHARD
    predecessors, lcp = compute_permuted_lcp(text, build_suffix_array(text))
    is_repeated = lcp >= length
    is_repeated[predecessors[is_repeated]] = True
    return is_repeated[starts + pieces.owners(starts)]
