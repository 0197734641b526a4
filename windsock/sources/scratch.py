"""Working folders under `spark.checkpoint.dir`, which every executor of a cluster can reach."""

from __future__ import annotations

import re
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path. Requires a checkpoint directory unless running in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="windsock-")
        context.setCheckpointDir(checkpoint_dir)
    return f"{checkpoint_dir.rstrip('/')}/windsock-{label}-{uuid4().hex}"


def is_scratch_path(path: str) -> bool:
    """Return whether `path` is inside a directory named by `new_scratch_path`."""
    return re.search(r"/windsock-[\w-]+-[0-9a-f]{32}/", path) is not None


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a scratch directory as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate
    size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
