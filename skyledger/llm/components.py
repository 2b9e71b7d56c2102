"""Distributed connected components using local contraction.

The method is that of Łącki, Mirrokni and Włodarczyk (2018), "Connected components at scale via local
contractions". Stars and cliques, the typical shapes of near-duplicate clusters, collapse in a single round.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from skyledger.llm.frames import Materializer
from skyledger.llm.skew import salted_join
from skyledger.session import create_empty_dataframe

# Approximate maximum edges per partition. Each task reduces its partition to star graphs before contraction.
MAX_EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, n_edges: int, materialize: Materializer
) -> DataFrame:
    """Map each ``node`` of the ``n_edges`` edges (``a``, ``b``) to a ``label``, its component's representative node."""
    if not n_edges:
        return create_empty_dataframe(edges.sparkSession, "node long, label long")
    n_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        n_edges // MAX_EDGES_PER_TASK + 1,
    )
    partitioned = edges.select("a", "b").repartition(n_partitions, "a", "b")
    edges = materialize(
        partitioned.mapInArrow(_join_up, "node long, label long").toDF("a", "b")
    )
    mappings = []
    while n_edges:
        mappings.append(_label_by_two_hop_min(edges, len(mappings), materialize))
        relabelled = _relabel(
            _relabel(edges, mappings[-1], "a", salt="b"), mappings[-1], "b", salt="a"
        )
        canonical_edges = relabelled.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges = materialize(canonical_edges.filter("a != b").distinct())
        n_edges = edges.count()
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = materialize(_relabel(mapping, labels, "label", salt="node"))
    return labels


def _label_by_two_hop_min(
    edges: DataFrame, seed: int, materialize: Materializer
) -> DataFrame:
    """Label each node with the node within two hops that has the lowest hash for the given ``seed``."""

    def select_min_label(candidates: DataFrame) -> DataFrame:
        return materialize(
            candidates.groupBy("node").agg(
                min_by("choice", xxhash64("choice", lit(seed))).alias("label")
            )
        )

    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), array("a", "b").alias("ends")
    )
    neighbours = endpoints.select("node", explode("ends").alias("choice"))
    return select_min_label(
        _relabel(neighbours, select_min_label(neighbours), "choice", salt="node")
    )


def _relabel(rows: DataFrame, labels: DataFrame, column: str, salt: str) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged.

    Rows are deduplicated first, because salting cannot spread identical rows across partitions.
    """
    joined = salted_join(
        rows.distinct(),
        labels.select("node", "label").toDF(column, "new_name"),
        [column],
        salt,
        "left",
    )
    return joined.withColumn(column, coalesce("new_name", column)).select(*rows.columns)


def _join_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label one partition's components in memory, hooking each tree to its smallest neighbour and compressing paths."""
    endpoints = [
        np.empty((2, 0), np.int64),
        *(np.stack([batch["a"], batch["b"]]) for batch in batches),
    ]
    nodes, node_indices = np.unique(
        np.concatenate(endpoints, axis=1), return_inverse=True
    )
    (left, right), roots = node_indices.reshape(2, -1), np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    yield pa.record_batch({"node": nodes, "label": nodes[roots]})
