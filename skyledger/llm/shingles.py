"""Convert documents to word shingle sets and filter out those that cannot be similar to any other document.

At most ``100 - percent`` percent of a set's shingles can be missing from a set that is ``percent`` percent similar.
A document with more *private* shingles (those in no other document) than that therefore has no match. This holds
for most documents and can be detected from any sufficiently large sample of the hash space. The prefilter counts
each document's private shingles in such a sample and passes only the remaining candidates to the join. It produces
no false negatives.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    monotonically_increasing_id,
    octet_length,
    xxhash64,
)

from skyledger.llm.arrays import (
    ngram_hashes,
    duplicate_mask,
    expand_spans,
    group_start_mask,
)
from skyledger.llm.frames import DOC_KEY, Materializer, expand_struct, doc_key_columns
from skyledger.llm.text import split_batches, apply_text_udf, split_words

# Input text per prefilter bucket, sized to keep each bucket under a million shingles.
TEXT_BYTES_PER_BUCKET = 4 << 20
MIN_BUCKETS = 256

_BLOCK_SCHEMA = "bucket long, shingles array<long>, owners array<long>"
_SET_SCHEMA = "n_shingles long, digest binary, shingles array<long>"
_SHARED_OWNER = 0


def compute_shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``words`` words as sorted 64-bit hashes.

    ASCII letters are lowercased. A text with fewer words yields one shingle, and a text with no words yields none.
    """
    tokens = split_words(texts, fold_case=True)
    # Zero-pad each text so that a short one still forms a full-length shingle.
    padded = np.zeros(len(tokens.symbols) + len(texts) * (words - 1), np.uint64)
    starts = tokens.bounds[:-1] + np.arange(len(texts)) * (words - 1)
    sizes = tokens.sizes()
    padded[expand_spans(starts, starts + sizes)] = tokens.symbols
    hashes = ngram_hashes(padded, words).view(np.int64)
    stops = starts + np.maximum(sizes - words + 1, np.minimum(sizes, 1))
    sorted_hashes = (
        np.sort(hashes[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    )
    return [shingles[group_start_mask(shingles)] for shingles in sorted_hashes]


def build_prefiltered_sets(
    docs: DataFrame, words: int, percent: int, materialize: Materializer
) -> DataFrame:
    """Materialize one row per document with its ``DOC_KEY``, a unique ``node`` ID and ``n_shingles``.

    Documents that pass the prefilter also get their ``shingles`` and a ``digest`` of that set.
    """
    texts = docs.select(*doc_key_columns(), "text").withColumn(
        "owner", xxhash64(*DOC_KEY).bitwiseOR(1)
    )
    sizes = materialize(texts.select("owner", octet_length("text").alias("bytes")))
    n_buckets = max(
        MIN_BUCKETS,
        (sizes.agg(F.sum("bytes")).first()[0] or 0) // TEXT_BYTES_PER_BUCKET,
    )
    # At this sampling fraction, a document is filtered out if about 60% of its shingles are private.
    share = min(1.0, 1.6 * (101 - percent) / 100)
    blocks = texts.select("owner", "text").mapInArrow(
        partial(_bucket_shingles, words, share, n_buckets), _BLOCK_SCHEMA
    )
    counts = blocks.groupBy("bucket").applyInArrow(
        _count_unshared_shingles, "owner long, n_private long"
    )
    # The owner is a hash and can collide, so ignore its count if it maps to more than one document.
    all_counts = counts.unionByName(
        sizes.select("owner", lit(1).alias("n_texts")), allowMissingColumns=True
    )
    totals = all_counts.groupBy("owner").agg(
        F.sum("n_private").alias("n_private"), F.sum("n_texts").alias("n_texts")
    )
    joined = texts.join(
        materialize(totals.filter("n_texts = 1")).hint("shuffle_hash"), "owner", "left"
    )
    set_struct = apply_text_udf(
        partial(_build_set_columns, words, percent),
        _SET_SCHEMA,
        "text",
        coalesce("n_private", lit(0)),
    )
    return materialize(
        joined.select(*DOC_KEY, expand_struct(set_struct)).withColumn(
            "node", monotonically_increasing_id()
        )
    )


def _bucket_shingles(
    words: int, share: float, n_buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one block per bucket and batch. A shingle in several texts of a batch is emitted once, marked as shared."""
    max_hash = min(int(share * 2**64), 2**64 - 1) - 2**63
    for batch in split_batches(batches):
        sets = [
            hashes[: hashes.searchsorted(max_hash, "right")]
            for hashes in compute_shingle_sets(batch["text"], words)
        ]
        shingles, first_idx, counts = np.unique(
            np.concatenate(sets), return_index=True, return_counts=True
        )
        owners = np.where(
            counts > 1,
            _SHARED_OWNER,
            np.repeat(batch["owner"].to_numpy(), list(map(len, sets)))[first_idx],
        )
        buckets = shingles % n_buckets
        order = np.lexsort((owners, buckets))
        bucket_starts = np.flatnonzero(group_start_mask(buckets[order]))
        offsets = np.append(bucket_starts, len(order))
        yield pa.record_batch(
            {
                "bucket": buckets[order][bucket_starts],
                "shingles": pa.ListArray.from_arrays(offsets, shingles[order]),
                "owners": pa.ListArray.from_arrays(offsets, owners[order]),
            }
        )


def _count_unshared_shingles(bucket: pa.Table) -> pa.Table:
    shingles, owners = (
        bucket[name].combine_chunks().flatten().to_numpy()
        for name in ("shingles", "owners")
    )
    owners, counts = np.unique(
        owners[~duplicate_mask(shingles) & (owners != _SHARED_OWNER)],
        return_counts=True,
    )
    return pa.table({"owner": owners, "n_private": counts})


def _build_set_columns(
    words: int, percent: int, texts: pa.Array, n_private: pa.Array
) -> dict:
    sets = compute_shingle_sets(texts, words)
    sizes = np.array(list(map(len, sets)))
    candidate_mask = (sizes > 0) & (
        100 * (sizes - n_private.to_numpy()) >= percent * sizes
    )
    candidate_sets = [
        shingles if is_candidate else None
        for shingles, is_candidate in zip(sets, candidate_mask)
    ]
    digests = [
        None if shingles is None else hashlib.blake2b(shingles, digest_size=16).digest()
        for shingles in candidate_sets
    ]
    return {
        "n_shingles": sizes,
        "digest": pa.array(digests, pa.binary()),
        "shingles": pa.array(candidate_sets, pa.list_(pa.int64())),
    }
