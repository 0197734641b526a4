"""Checks for unique and foreign key violations, since Parquet enforces neither constraint."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from windsock.operators.frames import union_all


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their count in `rows`. Keys containing nulls are ignored."""
    counts_df = df.dropna(subset=list(key)).groupBy(*key).agg(count("*").alias("rows"))
    return counts_df.filter(col("rows") > 1)


def count_orphan_rows(
    fact_df: DataFrame, references: Mapping[str, DataFrame]
) -> DataFrame:
    """Count `orphan_rows` per `foreign_key` and `missing_value` in a single pass over `fact_df`.

    `references` maps each foreign key column to a single-column DataFrame of its valid values.
    """
    stack_args = ", ".join(f"'{name}', string({name})" for name in references)
    key = ["foreign_key", "missing_value"]
    fact_keys_df = fact_df.selectExpr(f"stack({len(references)}, {stack_args})").toDF(
        *key
    )
    valid_keys_df = union_all(
        reference_df.toDF("value").selectExpr(f"'{name}'", "string(value)").toDF(*key)
        for name, reference_df in references.items()
    )
    return (
        fact_keys_df.groupBy(*key)
        .agg(count("*").alias("orphan_rows"))
        .join(valid_keys_df, key, "left_anti")
    )
