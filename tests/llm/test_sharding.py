"""Test shard assignment against a sequential, heap-based greedy scheduler."""

from __future__ import annotations

import heapq
import random
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql.functions import col, greatest, lit

from tests.llm.corpus import create_documents_df, edge_case_rows, without_broadcasts
from tests.support import collect_multiset, collect_tuples
from windsock.llm import sharding
from windsock.llm.sharding import assign_shards, stored_size_bytes


def reference_shard_loads(group_sizes, num_shards: int) -> list[int]:
    heap = [(0, shard) for shard in range(num_shards)]
    for size in sorted(group_sizes, reverse=True):
        heapq.heapreplace(heap, (heap[0][0] + size, heap[0][1]))
    return [load for load, _ in sorted(heap, key=lambda entry: entry[1])]


def assert_valid_shard_assignment(rows, num_shards: int) -> None:
    """Assert that loads match the reference, groups are co-located and slots are contiguous.

    `rows` contains (group, size, shard, slot) tuples.
    """
    group_sizes, loads = Counter(), [0] * num_shards
    for group, size, shard, _ in rows:
        group_sizes[group] += size
        loads[shard] += size
    assert loads == reference_shard_loads(group_sizes.values(), num_shards)
    assert len({(group, shard) for group, _, shard, _ in rows}) == len(group_sizes)
    for shard in range(num_shards):
        slots = sorted(slot for _, _, row_shard, slot in rows if row_shard == shard)
        assert slots == list(range(len(slots)))


@pytest.mark.parametrize("shards", [1, 7])
def test_shard_loads_match_greedy_reference(spark, shards):
    rng = random.Random(shards)
    texts = [
        f"{n:04}" + "x" * rng.choice([0, 0, 3, rng.randrange(200)]) for n in range(900)
    ]
    docs = create_documents_df(spark, texts + ["a third of all rows"] * 450)
    sharded_df = assign_shards(docs, shards)
    assert_valid_shard_assignment(
        collect_tuples(sharded_df, "text", stored_size_bytes(), "shard", "slot"), shards
    )
    with without_broadcasts(spark):
        assert collect_multiset(
            assign_shards(docs.repartition(5), shards)
        ) == collect_multiset(sharded_df)


def test_assigns_slots_to_edge_case_rows_and_groups_null_with_empty_text(spark):
    assignments = collect_tuples(
        assign_shards(create_documents_df(spark, edge_case_rows()), 20),
        "text",
        "shard",
        "slot",
    )
    assert len(assignments) == len(edge_case_rows())
    assert_valid_shard_assignment(
        [(t or "", len((t or "").encode()) + 1, *rest) for t, *rest in assignments], 20
    )


def test_hot_key_rows_bypass_window_numbering(spark):
    rows = [(None, None, None)] * 5000 + [
        (n // 2, f"text {n // 2}", "web") for n in range(10_000)
    ]
    docs = create_documents_df(spark, rows).withColumns(
        dict.fromkeys(["row", "hot", "a.b"], lit("mine"))
    )
    with mock.patch.object(
        sharding, "_number_few", wraps=sharding._number_few
    ) as window_spy:
        sharded_df = assign_shards(docs, 3)
    assert sharded_df.columns == [*docs.columns, "shard", "slot"]
    assert_valid_shard_assignment(
        collect_tuples(sharded_df, "text", stored_size_bytes(), "shard", "slot"), 3
    )
    assert window_spy.call_args.args[0].count() == 10_000


def test_supports_custom_group_and_size_columns(spark):
    rows = [
        (n, "x" * n, source)
        for n, source in enumerate(["a", None, "b", None, "c", "a"])
    ]
    sharded_df = assign_shards(
        create_documents_df(spark, rows), 2, col("source"), col("n_chars")
    )
    assert_valid_shard_assignment(
        collect_tuples(
            sharded_df, "source", greatest("n_chars", lit(1)), "shard", "slot"
        ),
        2,
    )


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(create_documents_df(spark, []), 0)
