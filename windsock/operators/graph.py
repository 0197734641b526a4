"""Breadth-first search using iterative joins."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from windsock.sources.scratch import materialize


def find_shortest_paths(edges_df: DataFrame, start_nodes_df: DataFrame) -> DataFrame:
    """Find shortest paths over `edges_df` (`source`, `target`) from `start_nodes_df` (`node`).

    Returns each `node` reachable at any depth, with its `hops` and `previous`, its smallest
    predecessor on a shortest path. Visited nodes are materialised after each level, so neither the
    query plan nor the file listing grows with depth, and losing an executor recomputes at most one
    level. `edges_df` is scanned once per level, so the caller should materialise it.
    """
    null_node = lit(None).cast(start_nodes_df.schema["node"].dataType)
    visited_df = start_nodes_df.select(
        "node", null_node.alias("previous"), lit(0).alias("hops")
    )
    for hops in count():
        visited_df = materialize(visited_df, "paths")
        frontier_df = visited_df.filter(col("hops") == hops)
        if frontier_df.isEmpty():
            return visited_df
        visited_df = visited_df.unionByName(
            edges_df.join(
                frontier_df.select(col("node").alias("source")), "source", "left_semi"
            )
            .groupBy(col("target").alias("node"))
            .agg(F.min("source").alias("previous"), lit(hops + 1).alias("hops"))
            .join(visited_df, "node", "left_anti")
        )
