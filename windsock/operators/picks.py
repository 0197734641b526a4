"""Deduplicate by key using an aggregation, so hot keys are reduced before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def get_last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the full row that sorts last by `order_by` for each key, plus any `extra_aggs`.

    Null keys are grouped together. `order_by` should break all ties.
    """
    value_cols = [name for name in df.columns if name not in (*key, *order_by)]
    last_rows = df.groupBy(*key).agg(
        F.max(struct(*order_by, *value_cols)).alias("last_row"), *extra_aggs
    )
    return last_rows.select("*", "last_row.*").drop("last_row")
