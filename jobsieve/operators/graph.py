"""Connected components for grouping transitively linked records."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from jobsieve.operators.skew import lookup_join
from jobsieve.sources.scratch import materialize

# At the default Arrow batch size of 10,000 rows, a task holds 500,000 edges in memory at a time.
_BATCHES_PER_CHUNK = 50


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list ``(a, b)`` with a ``component``, a member node's id.

    Node ids are 64-bit integers, and nodes with only self-loops are omitted. Each iteration
    partitions the edges by node. Each task contracts its local components into the member that
    comes first in hash order, and the next iteration processes the remaining edges between those
    roots. The number of iterations is logarithmic in the length of the longest chain, and the
    edges of a high-degree node are split across tasks like any other skewed partition.
    """
    iterations = [_merge_within_partitions(edges)]
    while not (
        local_roots := _merge_within_partitions(_build_root_edges(iterations[-1]))
    ).isEmpty():
        iterations.append(local_roots)

    components = _select_component_roots(iterations.pop())
    for local_roots in reversed(iterations):
        components = with_component(
            _select_component_roots(local_roots), "component", components
        )
    return materialize(components)


def with_component(
    df: DataFrame,
    node_column: str,
    components: DataFrame,
    output_column: str = "component",
) -> DataFrame:
    """Set ``output_column`` to each node's component id. Isolated nodes use their own id."""
    component_lookup = components.selectExpr(
        f"node AS {node_column}", "component AS _found"
    )
    joined = lookup_join(df, component_lookup, node_column)
    return joined.withColumn(output_column, coalesce("_found", node_column)).drop(
        "_found"
    )


def union_pairs(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorized union-find on index pairs. ``parent`` maps each index to its set's minimum."""
    while (roots_differ := parent[left] != parent[right]).any():
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    return parent


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer, which is bijective."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def _merge_within_partitions(edges: DataFrame) -> DataFrame:
    """Run union-find per partition chunk, returning each node's local ``root`` in each chunk.

    ``at_home`` is true if the node is the source of an edge in that chunk, not just a neighbour.
    """
    bidirectional_edges = edges.where("a <> b").selectExpr(
        "stack(2, a, b, b, a) AS (node, neighbour)"
    )
    local_roots = bidirectional_edges.hint("rebalance", "node").mapInArrow(
        _find_local_roots, "node bigint, root bigint, at_home boolean"
    )
    return materialize(local_roots)


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        edges = pa.Table.from_batches(chunk)
        endpoints = np.concatenate(
            [edges["node"].to_numpy(), edges["neighbour"].to_numpy()]
        )
        _, first_indices, inverse = np.unique(
            splitmix64(endpoints), return_index=True, return_inverse=True
        )
        nodes, (src, dst) = endpoints[first_indices], inverse.reshape(2, -1)
        parent = union_pairs(np.arange(len(nodes)), src, dst)
        is_source = np.bincount(src, minlength=len(nodes)) > 0
        yield pa.record_batch(
            {"node": nodes, "root": nodes[parent], "at_home": is_source}
        )


def _select_component_roots(local_roots: DataFrame) -> DataFrame:
    return (
        local_roots.where("at_home")
        .groupBy("node")
        .agg(F.min("root").alias("component"))
    )


def _build_root_edges(local_roots: DataFrame) -> DataFrame:
    canonical_root = F.min(when(col("at_home"), col("root"))).over(
        Window.partitionBy("node")
    )
    return local_roots.select(col("root").alias("a"), canonical_root.alias("b"))
