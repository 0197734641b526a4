"""Readers for Parquet inputs: landed responses, exported staging tables and lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windsock.schemas import INPUT_SCHEMAS, Columns, to_ddl

_BATCH_BYTES_PER_CORE = 256 * 2**20
# With dynamic allocation, a cluster may have no executors yet when a stream starts.
_MIN_CORES = 16


def read_files(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema."""
    return spark.read.schema(to_ddl(columns)).parquet(path).selectExpr(*columns)


def stream_files(
    spark: SparkSession, path: str, columns: Columns, bytes_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file or directory tree as a stream, oldest files first.

    A backlog is processed in micro-batches of `bytes_per_batch`, by default a few tasks per core.
    """
    cores = max(spark.sparkContext.defaultParallelism, _MIN_CORES)
    reader = spark.readStream.schema(to_ddl(columns)).options(
        recursiveFileLookup=True,
        maxBytesPerTrigger=bytes_per_batch or cores * _BATCH_BYTES_PER_CORE,
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        maxFileAge="36500d",
    )
    return reader.parquet(path)


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the named input under `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input declared in `schemas.INPUT_SCHEMAS` from `data_dir`."""
    return read_files(spark, input_path(data_dir, name), INPUT_SCHEMAS[name])


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several inputs from `data_dir`."""
    return [read_input(spark, data_dir, name) for name in names]


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an input declared in `schemas.INPUT_SCHEMAS` from `data_dir`."""
    return stream_files(spark, input_path(data_dir, name), INPUT_SCHEMAS[name])
