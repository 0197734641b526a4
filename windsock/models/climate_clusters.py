"""Cluster cities by temperature and wind speed, so each can be compared with similar cities.

Uses k-means. MLlib samples initial centroids per partition, so its clusters depend on partitioning.
This implementation avoids that by sampling by hash and computing centroids as exact decimal means.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    hypot,
    lit,
    stddev_pop,
    xxhash64,
    zip_with,
)

from windsock.functions.means import exact_mean
from windsock.operators.frames import array_literal, kept
from windsock.sources.scratch import materialize

_FEATURE_COLUMNS = ("mean_temperature", "mean_windspeed")
_NUM_INIT_CANDIDATES = 256
_NUM_INIT_TRIALS = 200
_MAX_PASSES = 100
_CONVERGENCE_TOLERANCE = 0.003


def cluster_cities(readings_df: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Assign a `cluster_id`, ordered from coldest to warmest, to each city that has both means."""
    means_df = readings_df.groupBy("city").agg(
        exact_mean("temperature").alias("mean_temperature"),
        exact_mean("windspeed").alias("mean_windspeed"),
    )
    cities = materialize(means_df.dropna(), "city-means")
    if cities.isEmpty():
        return cities.withColumn("cluster_id", lit(0))
    scaled_df = cities.withColumns(dict(zip("xy", _standardise_features(cities))))
    num_cores = readings_df.sparkSession.sparkContext.defaultParallelism
    with kept(scaled_df.select("x", "y").repartition(num_cores)) as points_df:
        centroids = _run_kmeans(points_df, _init_centroids(points_df, num_clusters))
    return scaled_df.select(
        *cities.columns, _nearest_centroid(centroids).alias("cluster_id")
    )


def _standardise_features(cities: DataFrame) -> list[Column]:
    stats = cities.agg(
        *(array(avg(name), stddev_pop(name)) for name in _FEATURE_COLUMNS)
    ).first()
    scaled_cols = []
    for name, (mean, stddev) in zip(_FEATURE_COLUMNS, stats):
        mean, stddev = round(mean, 6), round(stddev, 6)
        scaled_cols.append((col(name) - mean) / stddev if stddev else lit(0.0))
    return scaled_cols


def _init_centroids(points_df: DataFrame, num_clusters: int) -> np.ndarray:
    """Try random initialisations on a hash-based sample and return the one with lowest inertia."""
    sample_rows = (
        points_df.distinct().orderBy(xxhash64("x", "y")).take(_NUM_INIT_CANDIDATES)
    )
    candidates = np.array(sample_rows)
    rng = np.random.default_rng(0)
    distances = ((candidates[:, None] - candidates) ** 2).sum(axis=2)
    trials = (
        rng.permutation(len(candidates))[:num_clusters] for _ in range(_NUM_INIT_TRIALS)
    )
    return candidates[
        min(trials, key=lambda indices: distances[indices].min(axis=0).sum())
    ]


def _run_kmeans(points_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm, one aggregation per iteration, until convergence or `_MAX_PASSES`."""
    mean_exprs = [avg(col(axis).cast("decimal(20, 9)")).cast("double") for axis in "xy"]
    for _ in range(_MAX_PASSES):
        previous = centroids.copy()
        for cluster_id, *centroid in (
            points_df.groupBy(_nearest_centroid(previous)).agg(*mean_exprs).collect()
        ):
            centroids[cluster_id] = centroid
        if np.abs(centroids - previous).max() <= _CONVERGENCE_TOLERANCE:
            break
    return np.array(sorted(centroids.tolist()))


def _nearest_centroid(centroids: np.ndarray) -> Column:
    distances = zip_with(
        *(array_literal(coordinates, "double") for coordinates in centroids.T.tolist()),
        lambda x, y: hypot(col("x") - x, col("y") - y),
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")
