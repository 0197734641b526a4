"""Build size-balanced shards with longest-processing-time (LPT) scheduling.

Groups are assigned, largest first, to the least loaded shard. Equal-sized groups are
interchangeable, so the heap processes a histogram of sizes instead of individual groups. Sizes that
sum to n have at most sqrt(2n) distinct values, which are streamed through the heap. Each group's
shard is then looked up by its rank among groups of the same size.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from windsock.llm.frames import unique_column_name, text_digest, text_or_empty
from windsock.operators.joins import lookup_join
from windsock.sources.scratch import materialize

# Maximum rows per key to number in a single task. Hot keys above this are split into hash ranges.
_REPEATS_PER_TASK = 4096


def stored_size_bytes(text: Column | str = "text") -> Column:
    """Return a text's size in a shard: its UTF-8 byte length plus one separator byte."""
    return octet_length(text_or_empty(text)).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    shards: int,
    group: Column | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Add zero-based `shard` and `slot` (row index within the shard) columns.

    Rows with the same `group` share a shard. The default groups identical texts, and nulls form one
    group. `size` defaults to `stored_size_bytes`; nulls and values below 1 count as 1. The largest
    shard is at most 4/3 of the optimum. Tie-breaking between groups and slot order are hash-based,
    so the result does not depend on partitioning. Duplicate ids within a group get adjacent slots.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    group = (text_digest() if group is None else group).alias("group")
    size = greatest(
        (stored_size_bytes() if size is None else size).cast("long"), lit(1)
    )
    doc_stats = docs.groupBy(group, "doc_id").agg(
        F.sum(size).alias("size"), F.count("*").alias("n")
    )
    members = materialize(doc_stats, "members")
    assigned = materialize(
        lookup_join(members, _assign_groups_to_shards(members, shards), ["group"]),
        "placed",
    )

    key = unique_column_name(docs, "member")
    hot_col = unique_column_name(docs, "hot")
    is_hot = col("n") > _REPEATS_PER_TASK
    slots = _with_exclusive_prefix_sum(
        assigned, "shard", ["group", "doc_id"], col("n")
    ).select(struct("group", "doc_id"), is_hot, "shard", "before")
    keyed = docs.withColumn(key, struct(group, "doc_id")).drop("shard", "slot")
    joined = keyed.join(slots.toDF(key, hot_col, "shard", "slot"), key)
    if members.filter(is_hot).isEmpty():
        return _number_few(joined, key).drop(key, hot_col)
    regular_rows = joined.filter(~col(hot_col))
    hot_rows = joined.filter(hot_col)
    return (
        _number_few(regular_rows, key)
        .union(_add_row_numbers_distributed(hot_rows, key))
        .drop(key, hot_col)
    )


def _number_few(rows: DataFrame, key: str) -> DataFrame:
    """Assign consecutive slots to the rows of each `key`, starting at their shared `slot`."""
    offset = row_number().over(Window.partitionBy(key).orderBy(key)) - 1
    return rows.withColumn("slot", col("slot") + offset)


def _add_row_numbers_distributed(rows: DataFrame, key: str) -> DataFrame:
    """Assign slots like `_number_few`, across tasks. A materialised id distinguishes duplicates."""
    packed = rows.select(key, struct("*"), monotonically_increasing_id())
    with_ids = materialize(packed.toDF("member", "row", "number"), "repeats")
    ranked = _with_exclusive_prefix_sum(with_ids, "member", ["number"], lit(1))
    updated_row = col("row").withField("slot", col("row.slot") + col("before"))
    return ranked.select(updated_row.alias("row")).select("row.*")


def _assign_groups_to_shards(members: DataFrame, shards: int) -> DataFrame:
    groups = materialize(
        members.groupBy("group").agg(F.sum("size").alias("size")), "groups"
    )
    histogram = (
        groups.groupBy("size").count().repartition(1).sortWithinPartitions(desc("size"))
    )
    quotas = histogram.mapInArrow(
        partial(_compute_shard_quotas, shards),
        "size long, shards array<long>, ends array<long>",
    )
    ranked = _with_exclusive_prefix_sum(groups, "size", ["group"], lit(1))
    quota_index = F.size(F.filter("ends", lambda end: end <= col("before")))
    shard = get("shards", quota_index).cast("int")
    return ranked.join(quotas, "size").select("group", shard.alias("shard"))


def _compute_shard_quotas(
    shards: int, histogram: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield, per group size, the target shards and the exclusive end rank of each shard's quota."""
    heap = [(0, shard) for shard in range(shards)]
    for batch in histogram:
        quotas = [
            _allocate_to_least_loaded(heap, row["size"], row["count"])
            for row in batch.to_pylist()
        ]
        yield pa.record_batch(
            {
                "size": batch["size"],
                "shards": [list(quota) for quota in quotas],
                "ends": [list(accumulate(quota.values())) for quota in quotas],
            }
        )


def _allocate_to_least_loaded(
    heap: list[tuple[int, int]], size: int, count: int
) -> Counter:
    """Allocate `count` equal-sized groups to the least loaded shards and return per-shard counts.

    Shards within one group of the minimum load are filled round-robin until they reach the next
    shard's load. Whole rounds are allocated at once, so runtime does not grow with `count`.
    """
    allocations = Counter()
    while count:
        least_loaded = [heapq.heappop(heap)]
        while (
            heap
            and len(least_loaded) < count
            and heap[0][0] < least_loaded[0][0] + size
        ):
            least_loaded.append(heapq.heappop(heap))
        per_shard = count // len(least_loaded)
        if heap:
            per_shard = max(
                1, min(per_shard, (heap[0][0] - least_loaded[-1][0]) // size)
            )
        for load, shard in least_loaded:
            heapq.heappush(heap, (load + per_shard * size, shard))
            allocations[shard] += per_shard
        count -= per_shard * len(least_loaded)
    return allocations


def _with_exclusive_prefix_sum(
    rows: DataFrame, key: str, unique_cols: Sequence[str], weight: Column
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `weight` per key, in hash order of `unique_cols`.

    A key with n rows is split into about sqrt(n) hash ranges, so no window partition holds it all.
    """
    range_bits = rows.count().bit_length() // 2 + 1
    row_hash = xxhash64(*unique_cols)
    bucketed = rows.withColumns(
        {"range": shiftright(row_hash, 64 - range_bits), "weight": weight}
    )

    def exclusive_sum(window: Window) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("weight").over(running_window) - col("weight")

    range_offsets = (
        bucketed.groupBy(key, "range")
        .agg(F.sum("weight").alias("weight"))
        .select(
            key,
            "range",
            exclusive_sum(Window.partitionBy(key).orderBy("range")).alias("start"),
        )
    )
    local_offset = exclusive_sum(
        Window.partitionBy(key, "range").orderBy(row_hash, *unique_cols)
    )
    return bucketed.join(range_offsets, [key, "range"]).select(
        *rows.columns, (col("start") + local_offset).alias("before")
    )
