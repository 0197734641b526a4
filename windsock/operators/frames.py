"""DataFrame helpers for controlling caching, recomputation and parallelism."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit, struct

Result = TypeVar("Result")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, ensuring each is evaluated only once per row.

    With a plain `withColumn`, the optimiser inlines the expression into every downstream filter
    that uses it. Emitting the columns from a generator blocks that predicate pushdown.
    """
    struct_col = struct(*(column.alias(name) for name, column in columns.items()))
    return (
        rows.withColumn("once", struct_col)
        .selectExpr("*", "inline(array(once))")
        .drop("once")
    )


def repartition_for_parsing(source_df: DataFrame, *unique_cols: str) -> DataFrame:
    """Repartition a small source across all cores before parsing, by `unique_cols` if given.

    JSON compresses so well that a few row groups can take minutes to parse. A source with more
    partitions than cores already has enough parallelism and is not shuffled.
    """
    num_cores = source_df.sparkSession.sparkContext.defaultParallelism
    if source_df.isStreaming or source_df.rdd.getNumPartitions() > num_cores:
        return source_df
    return source_df.repartition(num_cores, *unique_cols)


def array_literal(values: Iterable[float], data_type: str) -> Column:
    """Build a numeric array literal. Unlike `lit`, this sends all values to the JVM in one call."""
    return from_json(lit(json.dumps(list(values))), f"array<{data_type}>")


@contextmanager
def kept(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` lazily and unpersist on exit. Lost blocks are recomputed from lineage."""
    # Without this, adaptive query execution cannot split or coalesce a cached plan's partitions.
    rows.sparkSession.conf.set(
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
    )
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` like `kept`, but eagerly, so concurrent actions do not each compute it."""
    with kept(rows):
        rows.count()
        yield rows


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings` to the session config, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently. Wait for all before raising the first failure."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
