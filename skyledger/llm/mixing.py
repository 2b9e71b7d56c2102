"""Mix corpus sources to target weights with exact word counts, using only DataFrame operations.

Each document gets a hash-based sort key, which gives every source a deterministic pseudorandom order. The key space
is split into ranges. A document's prefix sum is its prefix sum within the range plus the totals of earlier ranges, so
even a source that makes up a third of the corpus is summed across many tasks. Each source then contributes as many
full epochs as fit in its word budget, plus a partial epoch that uses up the remainder.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    regexp_extract_all,
    sequence,
    try_element_at,
    when,
)

from skyledger.llm.frames import deterministic_uniform, unwrap_rows, wrap_rows
from skyledger.llm.text import WORD_CHARACTER
from skyledger.operators.ranking import with_global_rank
from skyledger.session import durable

RANGES_PER_PARTITION = 4

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each document. Requires ``doc_id``, ``text`` and ``source``.

    The budget is ``share`` of the total word count, split across sources by ``weights``. Pass either a mapping, where
    missing sources get weight 0, or a sequence that is cycled over the sources in code point order. Null is its own
    source and sorts last. Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed.

    Adds ``size`` (the word count, split on ASCII whitespace), the per-source ``source_size`` and ``target``, and
    ``taken``, which includes repeats and sums to the rounded target. Null or empty texts have size 0 and contribute
    nothing. Rows with the same id, text and source are sampled in arbitrary order. See the package docstring for how
    null ids, extra columns and empty DataFrames are handled.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or share < 0 or max_epochs < 1:
        raise ValueError(
            "give weights and a share that are not negative, and at least one epoch"
        )
    n_ranges = RANGES_PER_PARTITION * int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sort_key = deterministic_uniform(lit(seed), "doc_id", "text")
    keyed = wrap_rows(
        docs,
        # Non-null join key that sorts in the order in which weights are assigned.
        coalesce(concat(lit("0"), col("source").cast("string")), lit("1")).alias(
            "source_key"
        ),
        coalesce(regexp_count("text", lit(f"{WORD_CHARACTER}+")), lit(0))
        .cast("long")
        .alias("size"),
        sort_key.alias("key"),
    ).withColumn("range_no", floor(col("key") * n_ranges))

    range_sizes = durable(
        keyed.groupBy("source_key", "range_no").agg(F.sum("size").alias("size"))
    )
    sources = _with_weights(
        range_sizes.groupBy("source_key").agg(F.sum("size").alias("source_size")),
        weights,
    )
    offsets = range_sizes.select(
        "source_key",
        "range_no",
        _exclusive_running_sum(["source_key"], "range_no").alias("offset"),
    )
    range_plan = offsets.join(_with_targets(sources, share, max_epochs), "source_key")

    prefix_sum = col("offset") + _exclusive_running_sum(
        ["source_key", "range_no"], "key", "row.doc_id", "size"
    )
    budget = F.round("target").cast("long")
    epoch_size = greatest("source_size", lit(1))
    partial_epoch_words = least(
        greatest(budget % epoch_size - prefix_sum, lit(0)), "size"
    )
    sampled_words = (
        call_function("div", budget, epoch_size) * col("size") + partial_epoch_words
    )
    joined = keyed.join(range_plan.hint("shuffle_hash"), ["source_key", "range_no"])
    return unwrap_rows(
        joined, "size", "source_size", "target", sampled_words.alias("taken")
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Apply ``plan_mix`` and return each row once per epoch that samples from it, with the input's columns.

    At most one row per source has its ``text`` truncated, after the last word that fits in the budget.
    """
    plan = plan_mix(
        wrap_rows(docs, "doc_id", "text", "source"), weights, share, max_epochs, seed
    ).filter("taken > 0")
    exploded = plan.withColumn("left", explode(sequence("taken", lit(1), -col("size"))))
    text, remaining = col("row.text"), col("left")
    return unwrap_rows(
        exploded,
        when(remaining < col("size"), _truncate_to_words(text, remaining))
        .otherwise(text)
        .alias("text"),
    )


def _exclusive_running_sum(partition_cols: list[str], *order_cols: str) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(window) - col("size")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        source_keys = ["1" if source is None else f"0{source}" for source in weights]
        weight_map = map_from_arrays(
            lit(source_keys), lit([float(weight) for weight in weights.values()])
        )
        return durable(
            sources.withColumn(
                "weight", coalesce(try_element_at(weight_map, "source_key"), lit(0.0))
            )
        )
    weight_index = ((col("rank") - 1) % len(weights)).cast("int")
    ranked = with_global_rank(sources, "rank", "source_key")
    return durable(
        ranked.withColumn(
            "weight", lit([float(weight) for weight in weights])[weight_index]
        )
    )


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    weight = col("weight")
    max_words = max_epochs * col("source_size")
    scale = 0.0
    while True:
        is_capped = scale * weight > max_words
        agg_exprs = (
            F.sum("source_size"),
            F.sum(when(is_capped, max_words)),
            F.sum(when(~is_capped, weight)),
        )
        total_words, capped_words, uncapped_weight = (
            value or 0 for value in sources.agg(*agg_exprs).first()
        )
        if (
            not uncapped_weight
            or (next_scale := (share * total_words - capped_words) / uncapped_weight)
            <= scale
        ):
            return sources.select(
                "source_key",
                "source_size",
                least(scale * weight, max_words).alias("target"),
            )
        scale = next_scale


def _truncate_to_words(text: Column, n_words: Column) -> Column:
    """Truncate ``text`` after its first ``n_words`` words."""
    words_with_whitespace = regexp_extract_all(
        text, lit(rf"\G[\x20\x09-\x0D]*+{WORD_CHARACTER}+"), 0
    )
    return array_join(F.slice(words_with_whitespace, 1, n_words.cast("int")), "")
