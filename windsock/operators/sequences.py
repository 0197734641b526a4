"""Sessionization, gap detection and run-length encoding over each key's ordered events.

A window over a key's raw events would send a hot key to a single task. To avoid this skew, these
operators pre-aggregate short slices of each key in parallel, then run the per-key window over one
row per slice.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lag,
    last,
    lead,
    lit,
    percentile_approx,
    row_number,
    shiftright,
    struct,
    unix_micros,
    when,
)

from windsock.functions.times import floor_timestamp, to_micros, shift_timestamp
from windsock.sources.scratch import materialize


def sessionize_events(
    events: DataFrame,
    key: Sequence[str],
    time_col: str,
    value_col: str,
    max_gap: timedelta,
) -> DataFrame:
    """Group consecutive events at most `max_gap` apart into sessions.

    Returns `started_at`, `ended_at`, `events` and the `lowest` and `highest` value per session.
    Each slice spans `max_gap`, so all of its events belong to the same session.
    """
    slices = events.groupBy(
        *key, floor_timestamp(time_col, max_gap).alias("slice")
    ).agg(
        F.min(time_col).alias("started_at"),
        F.max(time_col).alias("ended_at"),
        F.count("*").alias("events"),
        F.min(value_col).alias("lowest"),
        F.max(value_col).alias("highest"),
    )
    key_window = Window.partitionBy(*key).orderBy("slice")
    continues_session = col("started_at") <= shift_timestamp(
        lag("ended_at").over(key_window), max_gap
    )
    return (
        slices.withColumn("opens", when(continues_session, 0).otherwise(1))
        .withColumn("episode", F.sum("opens").over(key_window))
        .groupBy(*key, "episode")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("events").alias("events"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
        )
        .drop("episode")
    )


def find_gaps(
    events: DataFrame, key: Sequence[str], time_col: str, slot_size: timedelta
) -> DataFrame:
    """Find ranges of empty time slots between two slots that contain events.

    Returns `gap_start`, the exclusive `gap_end` and the number of `missing_slots`.
    """
    non_empty_slots = events.select(
        *key, floor_timestamp(time_col, slot_size).alias("gap_end")
    ).distinct()
    previous_slot = lag("gap_end").over(Window.partitionBy(*key).orderBy("gap_end"))
    gap_micros = unix_micros("gap_end") - unix_micros("gap_start")
    return (
        non_empty_slots.select(
            *key,
            shift_timestamp(previous_slot, slot_size).alias("gap_start"),
            "gap_end",
        )
        .filter(gap_micros > 0)
        .withColumn("missing_slots", (gap_micros / to_micros(slot_size)).cast("long"))
    )


def estimate_slice_bits(events: DataFrame, position_col: str) -> int:
    """Estimate the `slice_bits` that split n events into about sqrt(n) slices of sqrt(n) events.

    Positions may have arbitrarily large gaps, so their density is measured between two percentiles.
    """
    count, bounds = events.agg(
        F.count("*"), percentile_approx(position_col, [0.1, 0.9], 100)
    ).first()
    return (
        ((bounds[1] - bounds[0]) // math.isqrt(count)).bit_length() if count > 3 else 0
    )


def find_value_runs(
    events: DataFrame, key: str, position_col: str, value_col: str, slice_bits: int
) -> DataFrame:
    """Find maximal runs of equal `value_col` per key, ordered by the unique integer `position_col`.

    Returns the first event of each run with `run_no` (1-based), `run_length` and `next_position`,
    where the next run starts. Comparisons are null-safe. A slice spans `2 ** slice_bits` positions.
    """
    run_starts = materialize(
        _find_run_starts_in_slices(events, key, position_col, value_col, slice_bits),
        "runs",
    )
    boundaries = _resolve_slice_boundaries(
        run_starts.filter("local_run = 0"), key, value_col
    )
    next_run_start = coalesce(
        _with_key_relative_index("local_next"), "start_after_slice"
    )
    run_end = coalesce(next_run_start["index"], col("key_length"))
    return (
        run_starts.join(boundaries, [key, "slice"])
        .filter("local_run > 0 OR opens_run")
        .select(
            *events.columns,
            expr("int(runs_before + int(opens_run) + local_run)").alias("run_no"),
            (run_end - col("events_before") - col("start.index")).alias("run_length"),
            next_run_start["position"].alias("next_position"),
        )
    )


def _find_run_starts_in_slices(
    events: DataFrame, key: str, position_col: str, value_col: str, slice_bits: int
) -> DataFrame:
    """Return the events that start a run within their slice, ignoring adjacent slices."""
    slice_window = Window.partitionBy(key, "slice").orderBy(position_col)
    unbounded_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    index = (row_number().over(slice_window) - 1).cast("long")
    flagged = events.withColumn(
        "slice", shiftright(position_col, slice_bits)
    ).withColumns(
        {
            "start": struct(index.alias("index"), col(position_col).alias("position")),
            "changed": ~col(value_col).eqNullSafe(lag(value_col).over(slice_window)),
            "slice_length": F.count("*").over(unbounded_window),
            "closing_value": last(value_col).over(unbounded_window),
        }
    )
    return flagged.filter("start.index = 0 OR changed").withColumns(
        {
            "local_run": row_number().over(slice_window) - 1,
            "local_next": lead("start").over(slice_window),
            "local_changes": F.count("*").over(unbounded_window) - 1,
        }
    )


def _resolve_slice_boundaries(slices: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compute run continuity and offsets across slices, given the first event of each slice."""
    key_window = Window.partitionBy(key).orderBy("slice")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = preceding_window.orderBy(desc("slice"))
    continues_run = col(value_col).eqNullSafe(lag("closing_value").over(key_window))
    slices = slices.withColumns(
        {
            "opens_run": (row_number().over(key_window) == 1) | ~continues_run,
            "events_before": coalesce(
                F.sum("slice_length").over(preceding_window), lit(0)
            ),
            "key_length": F.sum("slice_length").over(Window.partitionBy(key)),
        }
    )
    new_run_count = col("local_changes") + col("opens_run").cast("int")
    first_run_start = when(
        col("opens_run"), _with_key_relative_index("start")
    ).otherwise(_with_key_relative_index("local_next"))
    return slices.select(
        key,
        "slice",
        "opens_run",
        "events_before",
        "key_length",
        coalesce(F.sum(new_run_count).over(preceding_window), lit(0)).alias(
            "runs_before"
        ),
        last(first_run_start, ignorenulls=True)
        .over(following_window)
        .alias("start_after_slice"),
    )


def _with_key_relative_index(name: str) -> Column:
    run_start = col(name)
    return run_start.withField("index", run_start["index"] + col("events_before"))
