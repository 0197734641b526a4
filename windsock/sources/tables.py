"""Versioned Parquet tables with atomic, idempotent writes.

Plain Parquet has no MERGE, and overwriting a directory in place loses data if the job fails midway.
Each commit is therefore a regular Spark write to a hidden directory, then a rename to `version=N`:

    flight_raw/version=7/event_date=2026-03-13/part-....parquet
    flight_raw/version=7/_state.json

The rename must be atomic, as it must for Structured Streaming's own checkpoints. Nothing is ever
overwritten or deleted; `Table.superseded` lists the files a retention job may remove.
"""

from __future__ import annotations

import json
import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import lru_cache
from itertools import accumulate, pairwise
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, isnull, lit, pmod

from windsock.operators.frames import kept, union_all
from windsock.operators.merge import find_new_rows
from windsock.operators.numbering import NumberedRows, numbered
from windsock.schemas import TableSpec, to_ddl
from windsock.sources.files import Folder

UNPARTITIONED = ""
# Columns to sort by before assigning serial IDs. AS_GIVEN writes the rows without a shuffle.
Order = Sequence[str] | None
AS_GIVEN = None
_MAX_COMMIT_ATTEMPTS = 10
_STATE_CACHE_SIZE = 64
_MERGED = "_merged"
# The rename marks a write as committed, so no _SUCCESS file is needed.
_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


class Batch(NamedTuple):
    """Idempotency key of writer ID and batch number. A table commits each batch at most once."""

    writer: str
    number: int


@dataclass(frozen=True)
class TableState:
    """Cumulative table metadata as of one version.

    `partition_versions` maps each partition to the last version that changed its rows, and
    `partition_loads` to all versions that hold its active files. `merge_runs` maps compaction
    versions to their output directories. `last_batches` holds each writer's last batch number.
    """

    version: int = 0
    identity: str = field(default_factory=lambda: uuid4().hex)
    highest_serial: int = 0
    partition_versions: dict[str, int] = field(default_factory=dict)
    partition_loads: dict[str, list[int]] = field(default_factory=dict)
    merge_runs: dict[str, str] = field(default_factory=dict)
    last_batches: dict[str, int] = field(default_factory=dict)

    def has(self, batch: Batch | None) -> bool:
        """Return whether `batch` has already been committed."""
        return (
            batch is not None
            and self.last_batches.get(batch.writer, -1) >= batch.number
        )


@dataclass(frozen=True)
class TableChanges:
    """The partitions that changed between two versions of a table."""

    source: Table
    since_version: int
    partitions: list[str]
    batch: Batch

    def before(self) -> DataFrame:
        """Read all rows of the changed partitions at the earlier version."""
        return self.source.read(self.partitions, self.since_version)

    def after(self) -> DataFrame:
        """Read all rows of the changed partitions at the later version."""
        return self.source.read(self.partitions, self.batch.number)


class Table(ABC):
    """Base class with shared read and commit logic. Partitions are identified by value."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self._folder = Folder(spark, path)
        self._newest_known = 0
        self._state_at = lru_cache(_STATE_CACHE_SIZE)(self._load_state)
        self.path = self._folder.path
        self.on_commit: Callable[[Table], None] | None = None

    def state(self, version: int | None = None) -> TableState:
        """Return the table state at `version`, defaulting to the latest."""
        if version is None:
            version = self._newest_known or max(self._versions(), default=0)
            while self._folder.exists(f"version={version + 1}"):
                version += 1
            self._newest_known = version
        return self._state_at(version)

    def read(
        self, partitions: Collection[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read a snapshot isolated from later commits, pruning partitions before file listing."""
        return self.read_with_version(partitions, version).selectExpr(
            *self.spec.columns
        )

    def read_with_version(
        self, partitions: Collection[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Like `read`, with a `version` column identifying the commit that wrote each row."""
        state = self.state(version)
        columns = {**self.spec.columns, "version": "int"}
        existing = state.partition_versions.keys()
        selected = sorted(
            existing if partitions is None else existing & set(partitions)
        )
        if not selected:
            nulls = ", ".join(
                f"cast(NULL AS {dtype}) AS {name}" for name, dtype in columns.items()
            )
            return self.spark.sql(f"SELECT {nulls} LIMIT 0")
        all_paths = [
            path for name in selected for path in self.folders(state, name).values()
        ]
        compacted_root = f"{self.path}/{_MERGED}/"
        reader = self.spark.read.schema(to_ddl(columns))
        scans = (
            reader.option("basePath", base).parquet(*paths).selectExpr(*columns)
            for base in (self.path, compacted_root)
            if (
                paths := [
                    path
                    for path in all_paths
                    if path.startswith(compacted_root) == (base == compacted_root)
                ]
            )
        )
        return union_all(scans).filter(f"version <= {state.version}")

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partition values in `rows`, one short string per calendar date."""
        values = rows.select(self.spec.partition_by).distinct()
        return [
            row[0]
            for row in values.selectExpr(f"string({self.spec.partition_by})").collect()
        ]

    def changes_since(self, version: int) -> TableChanges:
        """Return the partitions changed by commits after `version`."""
        state = self.state()
        changed = [
            name
            for name, last_version in state.partition_versions.items()
            if last_version > version
        ]
        return TableChanges(
            self, version, changed, Batch(state.identity, state.version)
        )

    def changes_for(self, *derived: Table) -> TableChanges:
        """Return the changes not yet applied to all `derived`, tracked by `TableChanges.batch`."""
        table_id = self.state().identity
        return self.changes_since(
            min(t.state().last_batches.get(table_id, 0) for t in derived)
        )

    def folders(self, state: TableState, partition: str) -> dict[int, str]:
        """Return an existing partition's data directories, keyed by the version that wrote each."""
        return {
            version: self._partition_folder(state, version, partition)
            for version in state.partition_loads[partition]
        }

    def file_sizes(self, state: TableState, partition: str) -> list[int]:
        """Return the size in bytes of each active data file in an existing partition."""
        paths = self.folders(state, partition).values()
        return [
            size
            for path in paths
            for size in Folder(self.spark, path).sizes(".parquet")
        ]

    def superseded(self, keep_versions: int = 24) -> list[str]:
        """Return glob patterns for data files unreferenced by the last `keep_versions` versions.

        Retain enough versions to cover running queries and any lagging derived tables or streams.
        """
        states = map(self.state, range(self.state().version - keep_versions + 2))
        return [
            f"{self._partition_folder(before, version, partition)}/*.parquet"
            for before, after in pairwise(states)
            for partition, versions in sorted(before.partition_loads.items())
            for version in sorted(
                set(versions).difference(after.partition_loads.get(partition, ()))
            )
        ]

    @abstractmethod
    def _loads_kept(self, state: TableState, partition: str) -> list[int]:
        """Return the versions whose files stay active after a new write to `partition`."""

    def _load_state(self, version: int) -> TableState:
        if version == 0:
            return TableState()
        return TableState(
            **json.loads(self._folder.read_text(f"version={version}/_state.json"))
        )

    def _partition_folder(self, state: TableState, version: int, partition: str) -> str:
        version_dir = f"{self.path}/" + state.merge_runs.get(
            str(version), f"version={version}"
        )
        return (
            f"{version_dir}/{self.spec.partition_by}={partition}"
            if partition
            else version_dir
        )

    def _versions(self) -> list[int]:
        names = (name for name in self._folder.names() if name.startswith("version="))
        return sorted(int(name.removeprefix("version=")) for name in names)

    def _partitions_in(self, subdir: str) -> list[str]:
        if not self.spec.partition_by:
            return [UNPARTITIONED]
        return [
            name.split("=")[1] for name in self._folder.names(subdir) if "=" in name
        ]

    def _commit(
        self,
        build_rows: Callable[[TableState], DataFrame],
        batch: Batch | None,
        order: Order,
        allowed_partitions: Collection[str] | None = None,
        computed: Mapping[str, Column] | None = None,
    ) -> None:
        """Build rows from the latest state and commit them, retrying on a write conflict."""

        def write(state: TableState, temp_dir: str) -> TableState | None:
            if state.has(batch):
                return None
            with self._prepared(
                build_rows(state), order, state.highest_serial, computed or {}
            ) as prepared:
                if prepared.is_empty and batch is None:
                    return None
                writer = prepared.rows.write.options(**_WRITE_OPTIONS)
                writer.parquet(
                    f"{self.path}/{temp_dir}", partitionBy=self.spec.partition_by
                )
            written = self._partitions_in(temp_dir)
            version = state.version + 1
            if allowed_partitions is not None and not set(written) <= set(
                allowed_partitions
            ):
                raise ValueError(
                    f"A load of {self.path} would replace partitions it has not read."
                )
            loads = {
                name: [*self._loads_kept(state, name), version] for name in written
            }
            return replace(
                state,
                highest_serial=prepared.highest,
                partition_versions=state.partition_versions
                | dict.fromkeys(written, version),
                partition_loads=state.partition_loads | loads,
                last_batches=state.last_batches | dict([batch] if batch else []),
            )

        self._advance(write)

    def _advance(self, change: Callable[[TableState, str], TableState | None]) -> None:
        """Commit the state returned by `change`, if any, and its temp directory as a new version."""
        for _ in range(_MAX_COMMIT_ATTEMPTS):
            state = self.state()
            temp_dir = f"_draft-{uuid4().hex}"
            if not (updated_state := change(state, temp_dir)):
                break
            next_state = replace(updated_state, version=state.version + 1)
            self._folder.create_text(
                f"{temp_dir}/_state.json", json.dumps(asdict(next_state))
            )
            if self._folder.rename_if_free(temp_dir, f"version={next_state.version}"):
                break
        else:
            raise RuntimeError(f"Other writers kept committing to {self.path} first.")
        if self.on_commit:
            self.on_commit(self)

    @contextmanager
    def _prepared(
        self,
        rows: DataFrame,
        order: Order,
        highest_serial: int,
        computed: Mapping[str, Column],
    ) -> Iterator[NumberedRows]:
        """Cluster rows for writing, fill in missing columns and assign serial IDs to new rows."""
        spec = self.spec
        with ExitStack() as stack:
            if order and spec.serial in rows.columns:
                # Sorting is only needed to assign IDs, so skip it for rows that already have one.
                rows, is_new = stack.enter_context(kept(rows)), isnull(spec.serial)
                new_rows = self._clustered(rows.filter(is_new), order)
                rows = new_rows.union(self._clustered(rows.filter(~is_new), ()))
            else:
                rows = self._clustered(rows, order)
            extra_columns = (
                [name for name in rows.columns if name not in spec.columns]
                if computed
                else []
            )
            prepared = NumberedRows(
                self._as_declared(rows, extra_columns), highest_serial, is_empty=False
            )
            if spec.serial:
                prepared = stack.enter_context(
                    numbered(prepared.rows, spec.serial, highest_serial)
                )
            if computed:
                prepared = prepared._replace(
                    rows=self._as_declared(prepared.rows.withColumns(dict(computed)))
                )
            yield prepared

    def _as_declared(
        self, rows: DataFrame, extra_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Cast to the table schema, using defaults for missing columns, and keep `extra_columns`."""
        spec, input_columns = self.spec, set(rows.columns)
        exprs = {
            n: n if n in input_columns else spec.defaults.get(n, "NULL")
            for n in spec.columns
        }
        return rows.selectExpr(
            *(
                f"cast({exprs[n]} AS {dtype}) AS {n}"
                for n, dtype in spec.columns.items()
            ),
            *(f"`{name.replace('`', '``')}`" for name in extra_columns),
        )

    def _clustered(self, rows: DataFrame, order: Order) -> DataFrame:
        """Sort or rebalance unless AS_GIVEN. Both split large partitions and combine small ones."""
        partition_columns = [self.spec.partition_by] if self.spec.partition_by else []
        if order:
            return rows.orderBy(*partition_columns, *order)
        return rows if order is AS_GIVEN else rows.hint("rebalance", *partition_columns)


class AppendTable(Table):
    """An append-only table whose directory can be read as a plain Parquet dataset.

    Serial IDs increase across commits and follow `order` within each commit and partition.
    """

    def append(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        order: Order = (),
        computed: Mapping[str, Column] | None = None,
    ) -> None:
        """Append `rows`, unless `batch` has already been committed.

        Assigning IDs materializes the rows. `computed` columns are added afterwards to save space.
        """
        self._commit(lambda _: rows, batch, order, computed=computed)

    def insert_absent(
        self,
        rows: DataFrame,
        key: Sequence[str] | None = None,
        order: Order = (),
        partitions: Collection[str] | None = None,
    ) -> None:
        """Insert rows whose key is not in the table yet. Safe with concurrent writers.

        If the key determines the partition, pass the `partitions` of `rows` to avoid a full scan.
        """

        def build_new_rows(state: TableState) -> DataFrame:
            return find_new_rows(
                self.read(partitions, state.version), rows, key or self.spec.key
            )

        self._commit(build_new_rows, None, order, partitions)

    def merge_files(self, partitions: Collection[str], target_bytes: int) -> None:
        """Compact any of `partitions` that have too many files into files of about `target_bytes`.

        Readers switch to the compacted files in one commit. The files go to a hidden directory, so
        streams reading the table directory never see them, and they do not count as a data change.
        Concurrent writes are safe.
        """
        snapshot = self.state()
        file_counts = {
            name: self._fewer_files(snapshot, name, target_bytes) for name in partitions
        }
        if not (
            file_counts := {name: count for name, count in file_counts.items() if count}
        ):
            return
        run_dir = f"{_MERGED}/run=r{uuid4().hex}"
        partition_column = self.spec.partition_by
        task_ranges = dict(
            zip(
                file_counts,
                zip(accumulate(file_counts.values(), initial=0), file_counts.values()),
            )
        )
        task_range = from_json(lit(json.dumps(task_ranges)), "map<string, array<int>>")
        task_range = task_range[col(partition_column).cast("string")]
        task_id = task_range[0] + pmod(F.hash(*self.spec.columns), task_range[1])
        rows = self.read_with_version(file_counts, snapshot.version)
        rows = rows.repartitionById(sum(file_counts.values()), task_id)
        rows.write.parquet(f"{self.path}/{run_dir}", partitionBy=partition_column)

        def apply_compaction(state: TableState, _: str) -> TableState:
            loads = dict(state.partition_loads)
            version = state.version + 1
            for name in file_counts:
                compacted_versions = snapshot.partition_loads[name]
                if loads[name][: len(compacted_versions)] == compacted_versions:
                    loads[name] = [version, *loads[name][len(compacted_versions) :]]
            runs = state.merge_runs | {str(version): run_dir}
            in_use = runs.keys() & {str(versions[0]) for versions in loads.values()}
            return replace(
                state, partition_loads=loads, merge_runs={v: runs[v] for v in in_use}
            )

        self._advance(apply_compaction)

    def folders(self, state: TableState, partition: str) -> dict[int, str]:
        return (
            super().folders(state, partition)
            if partition
            else {state.version: self.path}
        )

    def _loads_kept(self, state: TableState, partition: str) -> list[int]:
        # Unpartitioned tables read the whole directory, so they need no growing list of versions.
        return state.partition_loads.get(partition, []) if partition else []

    def _fewer_files(self, state: TableState, partition: str, target_bytes: int) -> int:
        """Return the target file count for a partition, or 0 to skip compacting it."""
        if (
            not partition
            or str(state.partition_loads[partition][-1]) in state.merge_runs
        ):
            return 0
        sizes = self.file_sizes(state, partition)
        target_count = math.ceil(sum(sizes) / target_bytes)
        return target_count if target_count < len(sizes) else 0


class UpsertTable(Table):
    """A copy-on-write table. Each update rewrites only the affected partitions."""

    def update(
        self,
        change: Callable[[DataFrame], DataFrame],
        partitions: Collection[str] | None = None,
        batch: Batch | None = None,
        order: Order = (),
    ) -> None:
        """Overwrite `partitions` (default: all) with the result of applying `change` to their rows.

        Date partitions for which `change` returns no rows are left unchanged.
        """
        self._commit(
            lambda state: change(self.read(partitions, state.version)),
            batch,
            order,
            partitions,
        )

    def drop(self, partitions: Collection[str]) -> None:
        """Drop partitions from the table. Their files become superseded."""

        def remove_partitions(state: TableState, _: str) -> TableState | None:
            remaining = state.partition_loads.keys() - set(partitions)
            updated_state = replace(
                state,
                partition_versions={
                    name: state.partition_versions[name] for name in remaining
                },
                partition_loads={
                    name: state.partition_loads[name] for name in remaining
                },
            )
            return updated_state if updated_state != state else None

        self._advance(remove_partitions)

    def _loads_kept(self, state: TableState, partition: str) -> list[int]:
        return []
