"""Connected components by iterative graph contraction, within and then across partitions."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, min_by, xxhash64

from windsock.llm.frames import broadcast_if_small
from windsock.sources.scratch import materialize


def connected_components(edges_df: DataFrame, edges_per_task: int = 2**20) -> DataFrame:
    """Label each `node` with its `component`, identified by a representative node.

    `edges_df` has two columns of integer node ids. Each iteration repartitions the edges evenly
    and reduces each partition to star graphs. Every node then merges into the lowest-ranked of
    itself and its neighbours, and fully contracted components drop out. Ranking alternates between
    node id, which collapses the stars immediately, and a reseeded hash, which makes any graph
    converge in a logarithmic number of iterations. Each iteration is materialized to survive
    executor loss.
    """
    edges_df = edges_df.toDF("node", "other")
    merge_history = []
    for iteration in count():
        edges_df = materialize(edges_df.filter("node != other").distinct(), "edges")
        edge_count = edges_df.count()
        if not edge_count:
            break
        partitioned_df = edges_df.repartition(edge_count // edges_per_task + 1)
        stars_df = materialize(
            partitioned_df.mapInArrow(_build_star_edges, "node long, other long"),
            "stars",
        )
        rank = xxhash64("other", lit(iteration)) if iteration % 2 else col("other")
        neighbours_df = stars_df.select(
            expr(
                "stack(4, node, other, other, node, node, node, other, other) AS (node, other)"
            )
        )
        merged_df = neighbours_df.groupBy("node").agg(
            min_by("other", rank).alias("component")
        )
        merge_history.append((materialize(merged_df, "merges"), 2 * edge_count))
        mapping_df = broadcast_if_small(*merge_history[-1])
        edges_df = _relabel_nodes(
            _relabel_nodes(stars_df, "node", mapping_df), "other", mapping_df
        )

    labels_df = edges_df.toDF("node", "component")
    max_label_rows = 0
    for mapping_df, max_nodes in reversed(merge_history):
        labels_df = (
            _relabel_nodes(
                mapping_df, "component", broadcast_if_small(labels_df, max_label_rows)
            )
            if max_label_rows
            else mapping_df
        )
        max_label_rows = max_nodes
    return labels_df


def find_component_roots(
    node_count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest node id in the component of each node from 0 to `node_count - 1`."""
    roots = np.arange(node_count)
    while ((left_roots := roots[left]) != (right_roots := roots[right])).any():
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _build_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield edges from each non-root node to the lowest node in its partition-local component."""
    if edge_arrays := [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]:
        nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
        roots = nodes[find_component_roots(len(nodes), *endpoints.reshape(2, -1))]
        yield pa.record_batch({"node": nodes, "other": roots}).filter(nodes != roots)


def _relabel_nodes(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    """Replace the node ids in `column` using `mapping_df`, leaving unmapped ids unchanged."""
    joined_df = df.join(mapping_df.toDF(column, "merged"), column, "left")
    return joined_df.withColumn(column, coalesce("merged", column)).select(df.columns)
