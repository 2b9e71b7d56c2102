"""Group near-duplicate documents using an exact, vertically partitioned Jaccard join on word shingles.

The join follows Rong et al. (2017), "Fast and scalable distributed set similarity joins for big data analytics":

1. Shingles are globally ordered by ascending frequency, and pivots split that order into balanced fragments.
2. The pivots split every set into disjoint segments, one per fragment.
3. Two sets form a candidate pair if they share a shingle early enough in both (prefix, length and position filters).
4. Each fragment computes a pair's partial overlap from its two segments alone, and the overlaps are summed per pair.

Identical sets are deduplicated first, and sets that share a prefix shingle are not compared all-pairs by default.
They are compared with one anchor, then with progressively larger tiers, but only until they are connected to that
anchor. A cluster of near-duplicates thus costs a few comparisons per member, and the components remain exact.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    lead,
    least,
    lit,
    log,
    log2,
    min_by,
    row_number,
    struct,
    to_json,
    when,
)

from skyledger.llm.components import connected_components
from skyledger.llm.frames import (
    DOC_KEY,
    Materializer,
    join_on_doc_key,
    doc_key_columns,
    deterministic_uniform,
    unwrap_rows,
    workspace,
    wrap_rows,
)
from skyledger.llm.shingles import build_prefiltered_sets
from skyledger.llm.skew import find_skewed_keys, lookup_join, salted_join
from skyledger.session import durable, create_empty_dataframe

# Approximate size ratio between consecutive tiers of a shingle's posting list.
TIER_GROWTH = 16

_CELLS_PER_DOUBLING = 16
_LINK_SCHEMA = "a long, b long, n_shared long, n_united long"


@dataclass(frozen=True)
class JaccardJoinResult:
    """Output of ``jaccard_join``.

    ``members`` has one row per distinct id and text: ``DOC_KEY``, ``n_rows``, ``n_shingles``, ``set_id``,
    ``component_id``, ``component_size`` and ``is_first``. Documents with identical sets are linked to each other,
    and their minimum id is their ``set_id``. ``links`` holds similar pairs of distinct sets: ``set_id_a``,
    ``set_id_b``, ``n_shared`` (intersection size) and ``n_united`` (union size).
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    fragments: int = 4,
    every_link: bool = False,
) -> JaccardJoinResult:
    """Link documents whose sets of ``words``-word shingles have a Jaccard similarity of at least ``percent`` percent.

    Requires ``doc_id`` and ``text``. Text is split on ASCII whitespace, A-Z are lowercased, and shingles are compared
    by 64-bit hash. A text with fewer than ``words`` words is a single shingle. A text that is null or has no words is
    never linked, even to a duplicate row. ``component_id`` is the minimum id in the connected component, and is null
    only if all its ids are null. ``fragments`` controls how the work is partitioned and does not affect the result.

    The returned links always span each component. With ``every_link``, all similar pairs are returned, which is
    quadratic in the size of a near-duplicate cluster.
    """
    if words < 1 or fragments < 1 or not 0 < percent <= 100:
        raise ValueError(
            "words and fragments must be positive, and percent must lie in 1..100"
        )
    with workspace(docs.sparkSession, "jaccard") as store:
        sets = build_prefiltered_sets(docs, words, percent, store)
        representatives = store(_deduplicate_sets(sets))
        distinct_sets = sets.join(
            representatives.select("node").hint("shuffle_hash"), "node", "left_semi"
        )
        segments = store(_split_into_segments(distinct_sets, percent, fragments, store))
        links, labels = (_link_all_pairs if every_link else _link_by_tiers)(
            segments, percent, store
        )
        members, links = durable(
            _assign_components(sets, representatives, labels, store)
        ), durable(links)
    for side, other_side in (("a", "b"), ("b", "a")):
        links = salted_join(
            links,
            members.select("node", "set_id").toDF(side, f"set_id_{side}"),
            [side],
            salt=other_side,
        )
    return JaccardJoinResult(
        members.drop("node"),
        links.select("set_id_a", "set_id_b", "n_shared", "n_united"),
    )


def group_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``component_size`` (in rows), as defined by ``jaccard_join``.

    See the package docs for how null ids, duplicate rows, extra columns and empty tables are handled.
    """
    joined = join_on_doc_key(
        wrap_rows(docs, *doc_key_columns()), jaccard_join(docs, words, percent).members
    )
    return unwrap_rows(joined, "n_shingles", "component_id", "component_size")


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the minimum id (nulls last) in each ``jaccard_join`` component.

    Ties are broken by the smallest text hash, then by the row's JSON serialization. Rows without words are all kept.
    """
    members = jaccard_join(docs, words, percent).members
    first_rows = join_on_doc_key(
        wrap_rows(docs, *doc_key_columns()), members.filter("is_first"), "inner"
    )
    is_duplicate = (col("n_rows") > 1) & (col("n_shingles") > 0)
    deduplicated = (
        first_rows.filter(is_duplicate)
        .groupBy(*DOC_KEY)
        .agg(min_by("row", to_json("row")).alias("row"))
    )
    return unwrap_rows(
        first_rows.filter(~is_duplicate)
        .select("row")
        .unionByName(deduplicated.select("row"))
    )


def _dedup_sort_key() -> Column:
    return struct(isnull("doc_id").alias("lacks_id"), *DOC_KEY)


def _deduplicate_sets(sets: DataFrame) -> DataFrame:
    """Return one row per distinct set that passed the prefilter, with its representative ``node``."""
    grouped = sets.filter("digest IS NOT NULL").groupBy("digest")
    return grouped.agg(
        F.min("node").alias("node"),
        F.min(_dedup_sort_key()).alias("first"),
        F.count("*").alias("n_rows"),
    )


def _split_into_segments(
    sets: DataFrame, percent: int, fragments: int, store: Materializer
) -> DataFrame:
    """Return one row per set and fragment, with the segment's ``shingles`` and those in the set's ``prefix``.

    Shingles unique to one set sort first in the global order. They count toward ``size`` but cannot overlap, so
    they are omitted. In the prefix, ``rest`` is the number of shingles remaining in the set, including the current one.
    """
    postings = sets.select(
        "node", col("n_shingles").alias("size"), explode("shingles").alias("shingle")
    )
    counts = store(postings.groupBy("shingle").count().filter("count > 1"))
    postings_with_counts = salted_join(
        postings, counts, ["shingle"], salt="node", crowded=find_skewed_keys(counts)
    )
    descending_window = Window.partitionBy("node").orderBy(
        desc("count"), desc("shingle")
    )
    ranked = postings_with_counts.withColumns(
        {
            "fragment": sum(
                (
                    (_order_bucket() > pivot).cast("int")
                    for pivot in _compute_pivots(counts, fragments)
                ),
                lit(0),
            ),
            "rest": row_number().over(descending_window).cast("long"),
            "previous": lead("shingle").over(descending_window),
        }
    )
    prefix_entry = when(
        100 * col("rest") >= percent * col("size"),
        struct("shingle", "rest", "previous"),
    )
    return ranked.groupBy("node", "size", "fragment").agg(
        collect_list("shingle").alias("shingles"),
        collect_list(prefix_entry).alias("prefix"),
    )


def _order_bucket() -> Column:
    """Map a shingle's position in the global order (by count, then hash) to one of at most a thousand buckets."""
    return floor(
        _CELLS_PER_DOUBLING * log2(col("count") + col("shingle") / 2.0**64 + 0.5)
    )


def _compute_pivots(counts: DataFrame, fragments: int) -> list[int]:
    """Return the inclusive upper bucket bounds that give each fragment about the same number of shingle occurrences."""
    histogram = sorted(counts.groupBy(_order_bucket()).agg(F.sum("count")).collect())
    if not histogram:
        return []
    cumulative = np.cumsum([count for _, count in histogram])
    return [
        histogram[i][0]
        for i in np.searchsorted(
            cumulative, cumulative[-1] * np.arange(1, fragments) / fragments
        )
    ]


def _meets_jaccard_threshold(
    overlap: Column, size_a: Column, size_b: Column, percent: int
) -> Column:
    """Check whether ``overlap`` is at least ``percent`` percent of the union, using integer arithmetic."""
    return (100 + percent) * overlap >= percent * (size_a + size_b)


def _build_prefix_index(segments: DataFrame, percent: int) -> DataFrame:
    """Build a tiered inverted index from each shingle to the sets where it could be the first shared with a similar set.

    In the smaller set of a similar pair, that shingle occurs early enough to match a set of equal size. Among such
    sets, the one where it occurs earliest is the posting list's ``anchor`` and forms tier 0. In a cluster of
    near-duplicates, this tends to be the original document.
    """
    size, remaining = col("size"), col("rest")
    postings = segments.select("node", "size", inline("prefix"))
    in_indexing_prefix = _meets_jaccard_threshold(remaining, size, size, percent)
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("length"),
        F.min(when(in_indexing_prefix, size)).alias("smallest"),
        min_by(
            "node",
            when(in_indexing_prefix, size - remaining + deterministic_uniform("node")),
        ).alias("anchor"),
    )
    postings_with_stats = salted_join(
        postings, shingle_stats.filter("length > 1"), ["shingle"], salt="node"
    )
    sampled_tier = greatest(
        ceil(log(float(TIER_GROWTH), deterministic_uniform("node") * col("length"))),
        lit(1),
    )
    tiered = postings_with_stats.withColumn(
        "tier", when(col("node") == col("anchor"), 0).otherwise(sampled_tier)
    )
    return tiered.filter(
        _meets_jaccard_threshold(remaining, size, col("smallest"), percent)
    ).drop("smallest")


def _link_by_tiers(
    segments: DataFrame, percent: int, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return verified links that span every component, and the ``label`` of each linked ``node``.

    The components are exact. If two sets in a posting list end up in different components, one of them was never
    connected to the list's anchor. It was therefore compared with every tier, including the other set.
    """
    prefix_index = store(_build_prefix_index(segments, percent))
    links = create_empty_dataframe(segments.sparkSession, _LINK_SCHEMA)
    n_links = 0
    labels = create_empty_dataframe(segments.sparkSession, "node long, label long")
    for tier in range((prefix_index.agg(F.max("tier")).first()[0] or 0) + 1):
        postings = prefix_index.filter(col("length") >= TIER_GROWTH ** (tier - 1))
        for join_key, salt in (("node", "shingle"), ("anchor", "node")):
            labelled = lookup_join(
                postings, labels.toDF(join_key, "label"), 2 * n_links, join_key, salt
            )
            postings = labelled.withColumn(
                f"{join_key}_label", coalesce("label", join_key)
            ).drop("label")
        unconnected = postings.filter("node_label != anchor_label")
        pairs = store(
            _generate_candidate_pairs(
                unconnected, postings.filter(col("tier") == tier), percent
            )
        )
        if pairs.isEmpty():
            continue
        new_links = store(_sum_partial_overlaps(pairs, segments, percent))
        if n_new_links := new_links.count():
            links = links.unionByName(new_links)
            n_links = n_links + n_new_links
            labels = connected_components(links, n_links, store)
    return links, labels


def _link_all_pairs(
    segments: DataFrame, percent: int, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Like ``_link_by_tiers``, but compare every set with every tier to return all links."""
    postings = store(_build_prefix_index(segments, percent)).withColumn(
        "node_label", col("node")
    )
    links = store(
        _sum_partial_overlaps(
            store(_generate_candidate_pairs(postings, postings, percent)),
            segments,
            percent,
        )
    )
    return links, connected_components(links, links.count(), store)


def _generate_candidate_pairs(
    probe_postings: DataFrame, tier_postings: DataFrame, percent: int
) -> DataFrame:
    """Return the pairs (``a``, ``b``) of a probe set and a tier set that are not yet connected and could be similar."""
    fields = ("node", "node_label", "size", "rest", "previous")
    other_postings = tier_postings.select(
        "shingle", *(col(name).alias(f"other_{name}") for name in fields)
    )
    joined = salted_join(
        probe_postings.select("shingle", *fields),
        other_postings,
        ["shingle"],
        salt="node",
    )
    # Sets that also share the previous shingle are paired in that shingle's posting list.
    is_first_match = coalesce(col("previous") != col("other_previous"), lit(True))
    could_match = _meets_jaccard_threshold(
        least("rest", "other_rest"), col("size"), col("other_size"), percent
    )
    candidates = joined.filter(
        (col("node_label") != col("other_node_label")) & is_first_match & could_match
    )
    pair_columns = least("node", "other_node").alias("a"), greatest(
        "node", "other_node"
    ).alias("b")
    return candidates.select(*pair_columns).distinct()


def _sum_partial_overlaps(
    pairs: DataFrame, segments: DataFrame, percent: int
) -> DataFrame:
    """Sum each pair's per-fragment overlaps and keep the pairs that meet the Jaccard threshold."""

    def get_segments(side: str) -> DataFrame:
        column_mapping = {
            "node": side,
            "size": f"size_{side}",
            "shingles": f"shingles_{side}",
        }
        return segments.drop("prefix").withColumnsRenamed(column_mapping)

    skewed_keys = find_skewed_keys(
        pairs.select(explode(array("a", "b")).alias("node")).groupBy("node").count()
    )
    pairs_with_a = salted_join(
        pairs, get_segments("a"), ["a"], salt="b", crowded=skewed_keys
    )
    segment_pairs = salted_join(
        pairs_with_a,
        get_segments("b"),
        ["b", "fragment"],
        salt="a",
        crowded=skewed_keys,
    )
    partial_overlap = F.size(array_intersect("shingles_a", "shingles_b"))
    overlaps = segment_pairs.groupBy("a", "b", "size_a", "size_b").agg(
        F.sum(partial_overlap).alias("n_shared")
    )
    similar_pairs = overlaps.filter(
        _meets_jaccard_threshold(col("n_shared"), col("size_a"), col("size_b"), percent)
    )
    return similar_pairs.selectExpr(
        "a", "b", "n_shared", "size_a + size_b - n_shared AS n_united"
    )


def _assign_components(
    sets: DataFrame, copies: DataFrame, labels: DataFrame, store: Materializer
) -> DataFrame:
    """Assign each component its first document's id. Documents excluded by the prefilter are singleton components."""
    n_sets = copies.count()
    joined = lookup_join(copies, labels, n_sets, "node", salt="digest")
    labelled = store(joined.withColumn("label", coalesce("label", "node")))
    components = labelled.groupBy("label").agg(
        F.min("first").alias("first"), F.sum("n_rows").alias("component_size")
    )
    set_ids = labelled.select("digest", "label", col("first.doc_id").alias("set_id"))
    components_by_digest = lookup_join(
        set_ids, components, n_sets, "label", salt="digest"
    ).drop("label")
    distinct_docs = sets.groupBy(*DOC_KEY, "n_shingles", "digest").agg(
        F.count("*").alias("n_rows"), F.min("node").alias("node")
    )
    first_doc = coalesce("first", _dedup_sort_key())
    return lookup_join(
        distinct_docs, components_by_digest, n_sets, "digest", salt="node"
    ).select(
        *DOC_KEY,
        "node",
        "n_rows",
        "n_shingles",
        coalesce("set_id", "doc_id").alias("set_id"),
        first_doc["doc_id"].alias("component_id"),
        coalesce("component_size", lit(1)).alias("component_size"),
        (first_doc == _dedup_sort_key()).alias("is_first"),
    )
