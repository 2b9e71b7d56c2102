"""Tokenize a batch of texts into one flat sequence of bytes or words for vectorized processing with NumPy."""

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from skyledger.llm.arrays import (
    Spans,
    expand_spans,
    mask_to_spans,
    hash_integers,
    group_start_mask,
)

# A word is a run of any characters except ASCII whitespace.
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
# Approximate amount of text a task processes at a time. Intermediate arrays are several times larger than the text.
BATCH_BYTES = 1 << 20


@dataclass
class TokenBatch:
    """The tokens (bytes or words) of a batch of texts. Text ``i`` spans tokens ``bounds[i]`` to ``bounds[i + 1]``.

    ``symbols`` holds one integer per token, and equal tokens have equal symbols.
    """

    content: bytes
    symbols: np.ndarray
    bounds: np.ndarray

    separator = b""

    def sizes(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.diff(self.bounds)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each token position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def windows(self, length: int) -> Spans:
        """Return, for each text, the span of start positions where a window of ``length`` tokens fits in the text."""
        return self.bounds[:-1], np.maximum(
            self.bounds[:-1], self.bounds[1:] - length + 1
        )

    def pack(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """Return the tokens of each non-empty span as one byte string."""
        return [
            self.content[start:stop]
            for start, stop in zip(starts.tolist(), stops.tolist())
        ]


@dataclass
class WordBatch(TokenBatch):
    """A batch of word tokens. Symbols are 64-bit hashes; ``starts`` and ``stops`` are byte offsets into ``content``."""

    starts: np.ndarray
    stops: np.ndarray

    separator = b" "

    def pack(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """Return the words of each non-empty span, joined by single spaces."""
        return [
            b" ".join(segment.split())
            for segment in super().pack(self.starts[starts], self.stops[stops - 1])
        ]


def split_bytes(texts: pa.Array) -> TokenBatch:
    """Tokenize texts into UTF-8 bytes. A null text yields no tokens."""
    encoded_texts = _as_bytes(texts)
    content = b"".join(encoded_texts)
    return TokenBatch(
        content,
        np.frombuffer(content, np.uint8),
        np.cumsum([0, *map(len, encoded_texts)]),
    )


def split_words(
    texts: pa.Array, word_character: str = WORD_CHARACTER, fold_case: bool = False
) -> WordBatch:
    """Tokenize texts into runs of bytes matching ``word_character``, lowercasing A-Z first if ``fold_case`` is set.

    The pattern must exclude whitespace and match all non-ASCII bytes. A null text yields no words.
    """
    byte_table = bytes(range(256)).lower() if fold_case else bytes(range(256))
    word_bytes = set(b"".join(re.findall(word_character.encode(), byte_table)))
    encoded_texts = _as_bytes(texts)
    # Pad with trailing spaces so that the last word can be read in eight-byte blocks.
    content = b" ".join([*encoded_texts, b" " * 8]).translate(
        bytes(byte if byte in word_bytes else 32 for byte in byte_table)
    )
    starts, stops = mask_to_spans(np.frombuffer(content, np.uint8) != 32)
    bounds = np.searchsorted(
        starts, np.cumsum([0, *(len(text) + 1 for text in encoded_texts)])
    )
    return WordBatch(
        content, _hash_words(content, starts, stops), bounds, starts, stops
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``BATCH_BYTES`` in ``column``. A single larger row is never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        offsets = [
            *np.flatnonzero(group_start_mask(np.cumsum(sizes) // BATCH_BYTES)),
            len(batch),
        ]
        yield from (batch[start:stop] for start, stop in zip(offsets, offsets[1:]))


def apply_text_udf(
    func: Callable[..., dict],
    schema: str,
    text: Column | str,
    *extra_columns: Column | str
) -> Column:
    """Apply ``func`` as a struct-valued Arrow UDF. It takes slices of the input columns and returns an array per field."""

    @arrow_udf(schema)
    def process_batch(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), ["text", *map(str, range(1, len(columns)))]
        )
        results = [
            pa.record_batch(func(*chunk.columns)) for chunk in split_batches([batch])
        ]
        return pa.concat_batches(results).to_struct_array()

    return process_batch(text, *extra_columns)


def _as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def _hash_words(content: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash each word by summing the hashes of its eight-byte blocks, each keyed by its index within the word."""
    n_blocks = (stops - starts + 7) >> 3
    block_indices = expand_spans(np.zeros_like(n_blocks), n_blocks)
    block_starts = np.repeat(starts, n_blocks) + (block_indices << 3)
    padding_bits = (
        np.maximum(block_starts + 8 - np.repeat(stops, n_blocks), 0) << 3
    ).astype(np.uint64)
    uint64_view = np.ndarray(len(content) - 7, "<u8", content, strides=(1,))
    keys = hash_integers(np.arange(n_blocks.max(initial=0)))
    hashes = (
        hash_integers((uint64_view[block_starts] << padding_bits) ^ keys[block_indices])
        + padding_bits
    )
    return np.add.reduceat(hashes, np.cumsum(n_blocks) - n_blocks)
