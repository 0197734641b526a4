"""Assign consecutive ids to new rows without a global window."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    get,
    isnull,
    monotonically_increasing_id,
    raise_error,
    shiftright,
    spark_partition_id,
    when,
)

from windsock.operators.frames import array_literal, kept

# `monotonically_increasing_id` puts the row number in these low bits and the partition id above.
_ROW_BITS = 33


class NumberedRows(NamedTuple):
    """Rows with ids assigned, the `highest` id now in use, and whether the DataFrame is empty."""

    rows: DataFrame
    highest: int
    is_empty: bool


@contextmanager
def numbered(rows: DataFrame, column: str, floor: int) -> Iterator[NumberedRows]:
    """Fill nulls in `column`, in row order, with consecutive ids above `floor` and any existing id.

    Rows are counted per partition and each partition is allocated its own id range, so a retried
    task cannot reuse another task's ids. A task fails if it finds more rows than were counted.
    """
    is_new = isnull(column)
    with kept(rows):
        by_partition = rows.groupBy(spark_partition_id()).agg(
            count_if(is_new), F.max(column)
        )
        stats = {
            partition_id: (count, max_id)
            for partition_id, count, max_id in by_partition.collect()
        }
        floor = max(
            [floor, *(max_id for _, max_id in stats.values() if max_id is not None)]
        )
        counts = (
            stats.get(partition_id, (0,))[0]
            for partition_id in range(max(stats, default=0) + 1)
        )
        offsets = list(accumulate(counts, initial=floor + 1))

        # The counter only advances on the rows for which it is evaluated.
        with_raw_ids = rows.withColumn(
            "draw", when(is_new, monotonically_increasing_id())
        )
        partition_id = shiftright("draw", _ROW_BITS).cast("int")
        offset_array = array_literal(offsets, "bigint")
        new_id = get(offset_array, partition_id) + col("draw") % 2**_ROW_BITS
        in_range_id = when(new_id < get(offset_array, partition_id + 1), new_id)
        row_id = coalesce(
            column, in_range_id, raise_error("Rows changed while they were numbered.")
        )
        yield NumberedRows(
            with_raw_ids.withColumn(column, row_id).drop("draw"),
            offsets[-1] - 1,
            not stats,
        )
