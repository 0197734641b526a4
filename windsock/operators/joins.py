"""Lookup and as-of joins that handle skewed keys.

Lookup and dimension tables grow with the feeds, so this library never broadcasts them without a
size check. Spark broadcasts a side below `spark.sql.autoBroadcastJoinThreshold` and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    last,
    lit,
    sequence,
    struct,
    unix_seconds,
    when,
    xxhash64,
)

from windsock.functions.times import HOUR, MINUTE, floor_timestamp, shift_timestamp
from windsock.operators.picks import get_last_per_key
from windsock.sources.scratch import materialize


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to an aggregate with one row per `key`, using null-safe key equality.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
    but an aggregate on the join keys would reuse its own shuffle. A struct join key avoids that.
    """
    key_struct = struct(*key).alias("lookup_key")
    lookup_df = lookup_df.select(
        key_struct, *(name for name in lookup_df.columns if name not in key)
    )
    return (
        df.select("*", key_struct).join(lookup_df, "lookup_key", how).drop("lookup_key")
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, max_keys: int = 1_000_000
) -> DataFrame:
    """Filter out rows whose `key` is not in `keys_df`, before a join that would drop them anyway.

    This only helps if it needs no shuffle, so the 8-byte hashes of up to `max_keys` keys are
    broadcast. With more keys, `df` is returned unfiltered.
    """
    hashes_df = keys_df.select(xxhash64(key).alias("key_hash"))
    if hashes_df.count() > max_keys:
        return df
    return df.join(broadcast(hashes_df), xxhash64(key) == col("key_hash"), "left_semi")


def as_of_join(
    df: DataFrame,
    events_df: DataFrame,
    key: str,
    row_time: str,
    event_time: str,
    tie_breaker: str,
    tolerance: timedelta,
    bucket_width: timedelta = 4 * HOUR,
) -> DataFrame:
    """Join each row to the latest event with the same key, at or up to `tolerance` before its time.

    The match is added as an `event` struct column, or null if there is none. Timestamp ties are
    resolved by the highest `tie_breaker`. To avoid a range join, events are reduced to possible
    matches and sorted together with the distinct row timestamps within short time buckets. Each
    row timestamp probes the few buckets that overlap its tolerance interval.
    """

    def to_bucket(timestamp: Column | str) -> Column:
        return floor(unix_seconds(timestamp) / bucket_width.total_seconds())

    payload_cols = [name for name in events_df.columns if name not in (key, event_time)]
    slotted_df = _with_slots(events_df, df, key, row_time, event_time)
    latest_events_df = get_last_per_key(
        slotted_df, [key, "slot"], [event_time, tie_breaker]
    ).select(
        key,
        col(event_time).alias(row_time),
        to_bucket(event_time).alias("bucket"),
        struct(event_time, *payload_cols).alias("event"),
        lit(False).alias("is_probe"),
    )
    buckets = sequence(
        to_bucket(shift_timestamp(row_time, -tolerance)), to_bucket(row_time)
    )
    row_times_df = df.select(key, row_time).dropna().distinct()
    probes_df = row_times_df.select(
        "*", explode(buckets).alias("bucket"), lit(True).alias("is_probe")
    )
    forward_fill_window = (
        Window.partitionBy(key, "bucket")
        .orderBy(row_time, "is_probe")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matches_df = (
        latest_events_df.unionByName(probes_df, allowMissingColumns=True)
        .withColumn("event", last("event", ignorenulls=True).over(forward_fill_window))
        .filter(
            col("is_probe")
            & (col("event")[event_time] >= shift_timestamp(row_time, -tolerance))
        )
        .groupBy(key, row_time)
        .agg(F.max("event").alias("event"))
    )
    return lookup_join(df, matches_df, [key, row_time])


def _with_slots(
    events_df: DataFrame, df: DataFrame, key: str, row_time: str, event_time: str
) -> DataFrame:
    """Add a `slot` grouping events with no row timestamp between them, so only the latest can match.

    Scheduled times fall on whole minutes, which leaves one event per key and minute. If a row
    timestamp falls mid-minute, each event timestamp in that key and minute gets its own slot. These
    minutes are materialised first so Spark has accurate size statistics when planning the join.
    """
    minute = floor_timestamp(row_time, MINUTE)
    unaligned_df = (
        df.filter(col(row_time) != minute)
        .select(key, minute.alias("minute"))
        .distinct()
    )
    split_minutes_df = materialize(unaligned_df, "split-minutes").withColumn(
        "is_split", lit(True)
    )
    slot = when(col("is_split"), col(event_time)).otherwise(
        shift_timestamp("minute", MINUTE)
    )
    return (
        events_df.withColumn(
            "minute",
            floor_timestamp(shift_timestamp(event_time, -timedelta.resolution), MINUTE),
        )
        .join(split_minutes_df, [key, "minute"], "left")
        .select(*events_df.columns, slot.alias("slot"))
    )
