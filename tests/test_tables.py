"""Tests for table storage: atomic loads, batch replays, concurrent writers, IDs and retention."""

from __future__ import annotations

from datetime import date
from functools import partial
from unittest import mock

import pytest

from tests.support import (
    collect_multiset,
    with_row_counter,
    create_df,
    stopping_before_commit_of,
    collect_tuples,
)
from windsock.operators.frames import run_concurrently
from windsock.operators.merge import upsert_accumulate
from windsock.operators.numbering import numbered
from windsock.schemas import TableSpec
from windsock.sources.files import Folder
from windsock.sources.inputs import stream_files
from windsock.sources.scratch import new_scratch_path
from windsock.sources.tables import AS_GIVEN, AppendTable, Batch, UpsertTable
from windsock.streaming.runner import StreamRun

INPUT_SCHEMA = {"name": "string", "day": "date", "amount": "bigint"}
SPEC = TableSpec(
    "things",
    {"id": "bigint", **INPUT_SCHEMA, "note": "string"},
    key=("name",),
    serial="id",
    partition_by="day",
    defaults={"note": "'none'"},
)
MONDAY = date(2026, 3, 9)
TUESDAY = date(2026, 3, 10)


@pytest.fixture
def log(spark, tmp_path):
    return AppendTable(spark, f"{tmp_path}/with space/things", SPEC)


@pytest.fixture
def totals(spark, tmp_path):
    return UpsertTable(spark, f"{tmp_path}/things", SPEC)


def add(table, rows, batch=None):
    updates_df = create_df(table.spark, INPUT_SCHEMA, rows)
    merge_fn = partial(
        upsert_accumulate, load=updates_df, key=SPEC.key, counters=["amount"]
    )
    table.update(merge_fn, table.partitions_of(updates_df), batch)


def test_new_table_is_empty_with_expected_schema(log):
    assert log.read().dtypes == list(SPEC.columns.items())
    assert log.read().isEmpty()


def test_ids_are_unique_and_follow_append_and_sort_order(spark, log):
    initial_rows = [(f"n{n}", MONDAY, n) for n in range(50, 0, -1)]
    log.append(create_df(spark, INPUT_SCHEMA, initial_rows), order=["amount"])
    log.append(create_df(spark, INPUT_SCHEMA, []))
    log.append(create_df(spark, INPUT_SCHEMA, [("last", MONDAY, 51)]))
    assert collect_tuples(log.read().orderBy("id"), "amount", "note") == [
        (n, "none") for n in range(1, 52)
    ]
    assert len(collect_multiset(log.read(), "id")) == 51


def test_append_table_read_prunes_partitions(spark, log):
    for amount, day in enumerate([MONDAY, TUESDAY, MONDAY, TUESDAY, MONDAY]):
        log.append(create_df(spark, INPUT_SCHEMA, [("x", day, amount)]))
    monday_df = log.read(["2026-03-09", "2026-01-01"], version=4)
    assert sorted(collect_tuples(monday_df, "amount")) == [(0,), (2,)]
    assert len(monday_df.inputFiles()) == 2
    assert log.read(version=2).count() == 2
    read_text_patch = mock.patch.object(
        Folder, "read_text", autospec=True, side_effect=Folder.read_text
    )
    with read_text_patch as mock_read_text:
        assert AppendTable(spark, log.path, SPEC).read(["2026-03-09"]).count() == 3
    assert mock_read_text.call_count == 1


def test_ids_are_consecutive_across_write_tasks(spark, log):
    df = create_df(
        spark, INPUT_SCHEMA, [(f"n{n}", MONDAY, n) for n in range(400)]
    ).repartition(20)
    for _ in range(2):
        log.append(df, order=AS_GIVEN)
    assert sorted(collect_tuples(log.read(), "id")) == [(n,) for n in range(1, 801)]


def test_ids_are_stable_after_cache_eviction(spark):
    df = spark.range(0, 90, 1, 7).selectExpr(
        "id AS n", "if(id % 3 = 0, id, NULL) AS id"
    )
    with numbered(df, "id", floor=5) as result:
        initial_rows = collect_multiset(result.rows)
        df.unpersist(blocking=True)
        assert collect_multiset(result.rows.select("*")) == initial_rows
    assert result.highest == 147 and sorted(id_ for _, id_ in initial_rows)[
        30:
    ] == list(range(88, 148))


def test_append_does_not_read_existing_data_files(spark, log, tmp_path):
    log.append(
        create_df(spark, {"id": "bigint", **INPUT_SCHEMA}, [(70, "x", MONDAY, 1)])
    )
    for path in tmp_path.rglob("*.parquet"):
        path.write_bytes(b"unreadable on purpose")
    log.append(create_df(spark, INPUT_SCHEMA, [("y", TUESDAY, 1)]))
    assert collect_tuples(log.read(["2026-03-10"]), "id") == [(71,)]


def test_insert_without_new_rows_creates_no_version(spark, log):
    for _ in range(2):
        log.insert_absent(create_df(spark, INPUT_SCHEMA, [("x", MONDAY, 1)]))
    assert log.state().version == 1


def test_ordered_update_is_evaluated_once_and_assigns_ids_in_order(spark, totals):
    add(totals, [(f"old{n}", MONDAY, 0) for n in range(20)])
    new_df = create_df(spark, INPUT_SCHEMA, [(f"new{n}", MONDAY, n) for n in (3, 1, 2)])
    merged_df, row_counter = with_row_counter(
        totals.read().unionByName(new_df, allowMissingColumns=True)
    )
    totals.update(lambda _: merged_df, order=["amount"])
    assert row_counter.value == 23
    assert collect_multiset(totals.read().filter("id > 20"), "id", "amount").keys() == {
        (21, 1),
        (22, 2),
        (23, 3),
    }


def test_compaction_preserves_rows_without_downstream_duplicates(spark, log, tmp_path):
    received = []

    def consume_stream():
        stream = stream_files(spark, log.path, {"id": "bigint"})
        run = StreamRun(f"{tmp_path}/follower")
        run.start(
            stream, lambda batch_df, _: received.extend(collect_tuples(batch_df))
        ).awaitTermination()

    def append_rows(amount):
        log.append(
            create_df(
                spark, INPUT_SCHEMA, [("x", MONDAY, amount), ("x", TUESDAY, amount)]
            )
        )

    def count_files(day):
        return len(log.read([day]).inputFiles())

    for _ in range(3):
        append_rows(1)
    consume_stream()
    expected = collect_multiset(log.read_with_version())
    with stopping_before_commit_of("things"):
        log.merge_files(["2026-03-09"], 2**20)
    assert (
        collect_multiset(log.read_with_version()) == expected
        and count_files("2026-03-09") == 3
    )
    for _ in range(2):
        log.merge_files(["2026-03-09"], 2**20)
    assert (
        collect_multiset(log.read_with_version()) == expected
        and log.state().version == 4
    )
    assert (
        count_files("2026-03-09"),
        count_files("2026-03-10"),
        log.changes_since(3).partitions,
    ) == (1, 3, [])
    assert len(log.superseded(keep_versions=1)) == 3

    append_rows(2)
    log.merge_files(["2026-03-09", "2026-03-10"], 2**20)
    consume_stream()
    assert (
        sorted(received)
        == sorted(collect_tuples(log.read(), "id"))
        == [(n,) for n in range(1, 9)]
    )
    assert (
        len(log.read().inputFiles()) == 2
        and collect_multiset(log.read_with_version(version=3)) == expected
    )


def test_compaction_preserves_concurrent_append(spark, log):
    df = create_df(spark, INPUT_SCHEMA, [("x", MONDAY, 1)])
    for _ in range(2):
        log.append(df)

    def append_and_get_file_sizes(state, partition):
        AppendTable(spark, log.path, SPEC).append(df)
        return AppendTable.file_sizes(log, state, partition)

    with mock.patch.object(log, "file_sizes", append_and_get_file_sizes):
        log.merge_files(["2026-03-09"], 2**20)
    assert (log.read().count(), len(log.read().inputFiles())) == (3, 2)


def test_batch_is_applied_once_per_writer(totals):
    for batch in (
        Batch("a", 0),
        Batch("a", 0),
        Batch("b", 0),
        Batch("a", 1),
        Batch("a", 0),
    ):
        add(totals, [("x", MONDAY, 1)], batch)
    assert collect_tuples(totals.read(), "amount") == [(3,)]


def test_uncommitted_append_is_invisible_to_readers(spark, log):
    log.append(create_df(spark, INPUT_SCHEMA, [("x", MONDAY, 1)]))
    with stopping_before_commit_of("things"):
        log.append(create_df(spark, INPUT_SCHEMA, [("y", MONDAY, 2)]), Batch("a", 0))
    assert log.read().count() == spark.read.parquet(log.path).count() == 1
    log.append(create_df(spark, INPUT_SCHEMA, [("y", MONDAY, 2)]), Batch("a", 0))
    assert log.read().count() == 2


def test_update_rewrites_only_affected_partitions_and_preserves_ids(totals):
    add(totals, [("x", MONDAY, 1), ("y", TUESDAY, 1)])
    snapshot_df = totals.read()
    add(totals, [("y", TUESDAY, 1), ("z", TUESDAY, 5)])
    assert sorted(
        collect_tuples(totals.read_with_version(), "name", "amount", "version")
    ) == [
        ("x", 1, 1),
        ("y", 2, 2),
        ("z", 5, 2),
    ]
    assert sorted(collect_tuples(snapshot_df, "name", "amount")) == [("x", 1), ("y", 1)]
    assert collect_multiset(snapshot_df, "id", "name") < collect_multiset(
        totals.read(), "id", "name"
    )
    assert totals.changes_since(1).partitions == ["2026-03-10"]


def test_update_cannot_overwrite_unread_partition(spark, totals):
    add(totals, [("x", MONDAY, 1)])
    with pytest.raises(ValueError, match="has not read"):
        totals.update(
            lambda _: create_df(spark, INPUT_SCHEMA, [("y", MONDAY, 1)]), ["2026-03-10"]
        )
    assert collect_tuples(totals.read(), "name") == [("x",)]


def test_concurrent_writers_cause_no_lost_updates_or_duplicates(spark, log, totals):
    def write(writer_id):
        add(UpsertTable(spark, totals.path, SPEC), [("shared", MONDAY, 1)])
        df = create_df(
            spark, INPUT_SCHEMA, [("shared", MONDAY, 0), (f"own{writer_id}", MONDAY, 0)]
        )
        AppendTable(spark, log.path, SPEC).insert_absent(df)

    run_concurrently(spark, *(partial(write, writer_id) for writer_id in range(4)))
    assert collect_tuples(totals.read(), "amount") == [(4,)]
    assert (
        log.read().count()
        == len(collect_multiset(log.read(), "id"))
        == len(collect_multiset(log.read(), "name"))
        == 5
    )


def test_superseded_excludes_files_used_by_retained_versions(totals):
    add(totals, [("x", MONDAY, 1), ("y", TUESDAY, 1)])
    add(totals, [("y", TUESDAY, 1)])
    add(totals, [("y", TUESDAY, 1)])
    v1_glob, v2_glob = (
        f"{totals.path}/version={n}/day=2026-03-10/*.parquet" for n in (1, 2)
    )
    assert totals.superseded(keep_versions=1) == [v1_glob, v2_glob]
    assert totals.superseded(keep_versions=2) == [v1_glob]
    assert totals.superseded(keep_versions=9) == []


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "x")
