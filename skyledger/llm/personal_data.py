"""Detect personal data (PII) by bootstrapping from rule-based matches to the contexts in which they appear.

The method follows Snowball (Agichtein and Gravano 2000). Rule-based matches are the seeds. Context patterns are
extracted from the words around each seed and each other identifier-like string. Patterns and distinct strings
(instances) form a bipartite graph, which Spark scores iteratively:

* A pattern's confidence is the confidence-weighted fraction of its instances that belong to the kinds it supports.
  A pattern may support several kinds, e.g. ``contact : _`` supports both addresses and phone numbers.
* An instance takes the confidence of the best trusted pattern it occurs in. Among that pattern's kinds, it is
  assigned the one it resembles, falling back to the most frequent.

For example, ``call me on _`` is learned as a phone number pattern and then matches a number with no country code.
Discovered instances feed into the next round with a lower weight than seeds, which limits semantic drift.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from skyledger.llm.frames import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    Materializer,
    join_on_doc_key,
    doc_key_columns,
    collect_per_document,
    unwrap_rows,
    workspace,
    wrap_rows,
)
from skyledger.llm.identifiers import (
    PII_KINDS,
    extract_context_patterns,
    find_mentions,
    guess_kind,
)
from skyledger.llm.skew import lookup_join
from skyledger.llm.text import split_batches
from skyledger.session import durable, create_empty_dataframe

_MENTION_FIELDS = {
    "start": pa.int32(),
    "kind": pa.int32(),
    "end": pa.int32(),
    "instance": pa.string(),
    "resembles": pa.int32(),
    "patterns": pa.list_(pa.string()),
}
_MENTION_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, kind int, end int, instance string, resembles int, patterns array<string>"


@dataclass(frozen=True)
class BootstrapConfig:
    """A pattern needs ``min_support`` distinct instances to support a kind, and ``min_confidence`` to be trusted."""

    rounds: int = 3
    min_confidence: float = 0.5
    min_support: int = 3


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start``, ``end``, ``confidence`` and ``is_seed`` of each PII match.

    Requires ``doc_id`` and ``text``. Offsets are zero-based code points with an exclusive end. Spans are sorted by
    start, then in ``PII_KINDS`` order. Seeds are always included, and may overlap if their kinds differ. Every
    mention of a discovered identifier is tagged; ties between kinds go to the one listed first. Null or empty text
    yields no spans. Duplicate texts and rows add no evidence, because only distinct instances are counted.
    See the package docstring for the handling of null ids, extra columns and empty tables.
    """
    texts = docs.select(*doc_key_columns(), make_valid_utf8("text").alias("text"))
    # Hash instances and their context patterns so that the raw strings are never written to scratch storage.
    hashed_columns = {
        "instance": xxhash64("instance"),
        "patterns": transform("patterns", lambda pattern: xxhash64(pattern)),
    }
    with workspace(docs.sparkSession, "personal-data") as materialize:
        mentions = materialize(
            texts.mapInArrow(_extract_mentions, _MENTION_SCHEMA)
            .withColumns(hashed_columns)
            .distinct()
        )
        discovered, n_discovered = _bootstrap(mentions, config, materialize)
        seeds = mentions.filter("kind IS NOT NULL").withColumns(
            {"confidence": lit(1.0), "is_seed": lit(True)}
        )
        non_seeds = lookup_join(
            mentions.filter("kind IS NULL").drop("kind"),
            discovered,
            n_discovered,
            "instance",
            struct(*DOC_KEY),
        )
        labeled = seeds.unionByName(
            non_seeds.filter("kind IS NOT NULL").withColumn("is_seed", lit(False))
        )
        spans = durable(
            collect_per_document(
                labeled, "spans", ["start", "kind", "end", "confidence", "is_seed"]
            )
        )
    named_spans = transform(
        sort_array("spans"),
        lambda span: span.withField("kind", lit(list(PII_KINDS))[span["kind"]]),
    )
    return unwrap_rows(
        join_on_doc_key(wrap_rows(docs, *doc_key_columns()), spans),
        coalesce(named_spans, array()).alias("spans"),
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a placeholder for its kind, e.g. ``[email]``. Overlapping spans are merged."""

    def redact_span(acc: Column, span: Column) -> Column:
        gap = substr(text, acc["end"] + 1, span["start"] - acc["end"])
        segment = when(
            span["start"] >= acc["end"], concat(gap, lit("["), span["kind"], lit("]"))
        ).otherwise("")
        return struct(
            concat(acc["text"], segment).alias("text"),
            greatest(acc["end"], span["end"]).alias("end"),
        )

    initial = struct(lit("").alias("text"), lit(0).alias("end"))
    return aggregate(
        spans,
        initial,
        redact_span,
        lambda acc: concat(acc["text"], substr(text, acc["end"] + 1)),
    )


def _bootstrap(
    mentions: DataFrame, config: BootstrapConfig, materialize: Materializer
) -> tuple[DataFrame, int]:
    """Return the ``instance``, ``kind`` and ``confidence`` of non-seed matches of trusted patterns, and the row count."""
    occurrences = mentions.select(
        explode("patterns").alias("pattern"), "instance", "resembles", "kind"
    )
    edges = materialize(
        occurrences.groupBy("pattern", "instance", "resembles").agg(
            F.min("kind").alias("seed_kind")
        )
    )
    discovered = create_empty_dataframe(
        mentions.sparkSession, "instance long, kind int, confidence double"
    )
    n_discovered = 0
    for _ in range(config.rounds):
        trusted = materialize(
            _score_patterns(
                lookup_join(edges, discovered, n_discovered, "instance", "pattern"),
                config,
            )
        )
        if not (n_trusted := trusted.count()):
            break
        votes = lookup_join(
            edges.filter("seed_kind IS NULL"), trusted, n_trusted, "pattern", "instance"
        )
        discovered = materialize(_select_best_kind(votes.filter("kind IS NOT NULL")))
        n_previous = n_discovered
        n_discovered = discovered.count()
        if n_discovered == n_previous:
            break
    return discovered, n_discovered


def _score_patterns(edges: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return the trusted patterns. Adding one to the instance count smooths down the confidence of rare patterns."""
    kind = coalesce("seed_kind", "kind")
    weight = when(col("seed_kind").isNotNull(), 1.0).otherwise(col("confidence"))

    def aggregate_kind(kind_index: int) -> Column:
        aggregates = count_if(kind == kind_index).alias("support"), F.sum(
            when(kind == kind_index, weight)
        ).alias("weight")
        return struct(lit(kind_index).alias("kind"), *aggregates)

    pattern_stats = edges.groupBy("pattern").agg(
        array(*map(aggregate_kind, range(len(PII_KINDS)))), count("*")
    )
    supported_kinds = F.filter(
        "kinds", lambda stats: stats["support"] >= config.min_support
    )
    supported_weight = aggregate(
        supported_kinds, lit(0.0), lambda acc, stats: acc + stats["weight"]
    )
    # Round so that floating-point summation order across tasks cannot push a pattern over or under the threshold.
    confidence = F.round(supported_weight / (col("instances") + 1), 9).alias(
        "confidence"
    )
    scored = pattern_stats.toDF("pattern", "kinds", "instances").select(
        "pattern", confidence, inline(supported_kinds)
    )
    return scored.filter(col("confidence") >= config.min_confidence).drop("weight")


def _select_best_kind(votes: DataFrame) -> DataFrame:
    is_mismatch = ~col("kind").eqNullSafe(col("resembles"))
    sort_key = struct(
        (-col("confidence")).alias("doubt"), is_mismatch, -col("support"), "kind"
    )
    best = votes.groupBy("instance").agg(F.min(sort_key).alias("best"))
    return best.select(
        "instance", "best.kind", (-col("best.doubt")).alias("confidence")
    )


def _extract_mentions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        rows = [
            (row_index, start, kind, end, *_extract_mention_features(text, start, end))
            for row_index, text in enumerate(batch["text"].to_pylist())
            for start, kind, end in find_mentions(text)
        ]
        if rows:
            row_indices, *columns = zip(*rows)
            fields = {
                name: pa.array(column, dtype)
                for (name, dtype), column in zip(_MENTION_FIELDS.items(), columns)
            }
            yield pa.record_batch(
                {
                    **{name: batch[name].take(list(row_indices)) for name in DOC_KEY},
                    **fields,
                }
            )


def _extract_mention_features(
    text: str, start: int, end: int
) -> tuple[str, int | None, list[str]]:
    instance = text[start:end].lower()
    return instance, guess_kind(instance), extract_context_patterns(text, start, end)
