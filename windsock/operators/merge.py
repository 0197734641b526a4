"""Four strategies for merging an incoming batch into stored rows, as pure DataFrame functions.

In the upserts, stored columns missing from the batch, such as a surrogate id, keep their value and
are null on new rows. Rows are never deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when


def find_new_rows(stored: DataFrame, load: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of `load` whose key is not in `stored`, for an insert-if-absent."""
    return load.join(stored.select(*key), list(key), "left_anti")


def upsert_replace(
    stored: DataFrame,
    load: DataFrame,
    key: Sequence[str],
    insert_only: Sequence[str] = (),
) -> DataFrame:
    """Overwrite matched rows, except for their `insert_only` columns, and insert unmatched rows.

    `load` must have one row per key.
    """
    return _upsert(
        stored,
        load,
        key,
        lambda name: _old_col(name) if name in insert_only else _new_col(name),
    )


def upsert_accumulate(
    stored: DataFrame, load: DataFrame, key: Sequence[str], counters: Sequence[str]
) -> DataFrame:
    """Sum the `counters` of matched rows, overwrite their other columns, and insert unmatched rows.

    `load` must have one row per key.
    """
    return _upsert(
        stored,
        load,
        key,
        lambda name: (
            _old_col(name) + _new_col(name) if name in counters else _new_col(name)
        ),
    )


def upsert_partial(
    stored: DataFrame,
    events: DataFrame,
    key: str,
    update_cols: Sequence[str],
    sequence_col: str,
) -> DataFrame:
    """Upsert events so that a key's first event sets all columns and later ones only `update_cols`.

    Events with a null key are always inserted. Each row stores the `sequence_col` of its first and
    last event as `first_seen` and `last_seen`, so the result is independent of batch boundaries
    and batch order. A stored row without these values is treated as older than any event.
    """
    insert_only = [
        name for name in events.columns if name not in (key, sequence_col, *update_cols)
    ]
    events = events.withColumn("first_seen", col(sequence_col)).withColumnRenamed(
        sequence_col, "last_seen"
    )
    has_key = col(key).isNotNull()
    aggregated = (
        events.filter(has_key)
        .groupBy(key)
        .agg(
            F.min(struct("first_seen", *insert_only)).alias("first"),
            F.max(struct("last_seen", *update_cols)).alias("last"),
        )
        .select(key, "first.*", "last.*")
    )
    is_earlier = _new_col("first_seen") < _old_col("first_seen")
    is_later = _old_col("last_seen").isNull() | (
        _new_col("last_seen") > _old_col("last_seen")
    )

    def resolve_conflict(name: str) -> Column:
        should_update = is_later if name in (*update_cols, "last_seen") else is_earlier
        return when(should_update, _new_col(name)).otherwise(_old_col(name))

    # Null keys bypass the join to avoid skew: they would all be shuffled to one task.
    null_key_rows = stored.filter(~has_key).unionByName(
        events.filter(~has_key), allowMissingColumns=True
    )
    return _upsert(
        stored.filter(has_key), aggregated, [key], resolve_conflict
    ).unionByName(null_key_rows)


def _old_col(name: str) -> Column:
    return col(f"old.{name}")


def _new_col(name: str) -> Column:
    return col(f"new.{name}")


def _upsert(
    stored: DataFrame,
    load: DataFrame,
    key: Sequence[str],
    resolve_conflict: Callable[[str], Column],
) -> DataFrame:
    """Full outer join on `key`, applying `resolve_conflict` to incoming columns of matched rows."""
    value_cols = [name for name in load.columns if name not in key]
    stored_only_cols = [name for name in stored.columns if name not in load.columns]
    old = stored.select(*key, struct(*value_cols).alias("old"), *stored_only_cols)
    new = load.select(*key, struct(*value_cols).alias("new"))
    resolved = struct(*(resolve_conflict(name).alias(name) for name in value_cols))
    is_matched = col("old").isNotNull() & col("new").isNotNull()
    merged = when(is_matched, resolved).otherwise(coalesce("old", "new"))
    joined = old.join(new, list(key), "full")
    return joined.select(*key, *stored_only_cols, merged.alias("merged")).select(
        *key, *stored_only_cols, "merged.*"
    )
