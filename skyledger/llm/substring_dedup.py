"""Remove repeated word sequences using super-k-mer partitioning.

This follows k-mer counting (Li et al. 2013, "Memory efficient minimum substring partitioning"), with words in place
of bases. Consecutive windows that share a minimiser are shuffled to its bucket as one packed string, a super-k-mer.
Each bucket unpacks and sorts its windows to get exact counts. The ``repeats`` module handles the partitioning.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyledger.llm.arrays import duplicate_mask
from skyledger.llm.frames import unwrap_rows
from skyledger.llm.repeats import RepeatSearch, remove_repeats
from skyledger.llm.text import TokenBatch, split_words


def remove_repeated_words(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once, within or across documents.

    Requires ``doc_id`` and ``text``. Words are split on ASCII whitespace and compared without normalization. All
    occurrences are removed, including the first, so duplicate documents and rows of at least ``window`` words become
    empty. Duplicates are detected on the original input. Nothing is removed from null, empty or shorter texts.

    Adds ``n_words``, ``n_removed``, ``removed`` (the maximal spans of removed words) and ``kept_text`` (the remaining
    words, joined by single spaces). See the package docs for how null IDs, other columns and empty tables are handled.
    """
    deduplicated = remove_repeats(
        docs, RepeatSearch(split_words, window, _find_duplicate_windows)
    )
    kept_text = col("kept").cast("string").alias("kept_text")
    return unwrap_rows(
        deduplicated, col("n_units").alias("n_words"), "n_removed", "removed", kept_text
    )


def _find_duplicate_windows(
    words: TokenBatch, starts: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of a bucket's duplicate windows. Words are dictionary-encoded to rule out hash collisions."""
    word_ids = (
        pa.array(words.content.split(), pa.binary())
        .dictionary_encode()
        .indices.to_numpy()
    )
    windows = np.lib.stride_tricks.sliding_window_view(word_ids, window)[starts]
    return duplicate_mask(windows.view(f"V{window * word_ids.itemsize}").ravel())
