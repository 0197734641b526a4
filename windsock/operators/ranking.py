"""Rank rows without sorting an entire group in a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, lit

from windsock.operators.joins import lookup_join


def rank_descending(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Add `rank` (1 plus the number of rows in the group with a higher value) and `group_size`.

    The window runs over each group's histogram, so it stays small regardless of group size,
    provided the values have low cardinality, as rounded means and counts do.
    """
    group_window = Window.partitionBy(group_col)
    preceding_window = group_window.orderBy(desc(value_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    histogram = df.groupBy(group_col, value_col).count()
    ranks = histogram.select(
        group_col,
        value_col,
        (coalesce(F.sum("count").over(preceding_window), lit(0)) + 1)
        .cast("int")
        .alias("rank"),
        F.sum("count").over(group_window).alias("group_size"),
    )
    return lookup_join(df, ranks, [group_col, value_col])
