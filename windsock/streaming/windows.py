"""Windowed weather aggregates, either updated indefinitely or finalized by a watermark."""

from __future__ import annotations

import time
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    desc,
    lag,
    least,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from windsock.feeds.messages import filter_accepted, decode_readings
from windsock.feeds.weather import store_windows
from windsock.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_timestamp,
    to_micros,
    shift_timestamp,
    utc_date,
)
from windsock.operators.frames import cached, run_concurrently, kept
from windsock.operators.summaries import (
    PARTIAL_COLUMNS,
    add_partials,
    partials,
    summarise,
    window_partials,
)
from windsock.schemas import READING_COLUMNS, WINDOW_COLUMNS, WINDOW_KEY, TableSpec
from windsock.sources.stores import Staging
from windsock.sources.tables import Batch
from windsock.sources.topics import Topic
from windsock.streaming.runner import StreamRun

WINDOW_PARTIALS = TableSpec(
    "weather_window_partials",
    {
        **{name: WINDOW_COLUMNS[name] for name in WINDOW_KEY},
        **PARTIAL_COLUMNS,
        "event_date": "date",
    },
    key=(*WINDOW_KEY, "weathercode"),
    partition_by="event_date",
)
OPEN_WINDOWS = TableSpec(
    "open_weather_windows",
    {
        **{name: WINDOW_COLUMNS[name] for name in WINDOW_KEY},
        **PARTIAL_COLUMNS,
        "newest": "timestamp",
        "end_day": "int",
    },
    key=(*WINDOW_KEY, "weathercode"),
    partition_by="end_day",
)
CLOSED_WINDOWS = TableSpec(
    "closed_weather_windows",
    {**WINDOW_COLUMNS, "reading_count": "bigint", "event_date": "date"},
    key=WINDOW_KEY,
    partition_by="event_date",
)
UNTIMELY_READINGS = TableSpec(
    "untimely_readings",
    {
        "msg_offset": "bigint",
        "sent_at": "timestamp",
        **READING_COLUMNS,
        "reason": "string",
    },
    key=("msg_offset",),
)
# Writer ID for appends to the closed windows table. Each append uses its watermark as the batch ID.
_CLOSED_THROUGH = "closed-through"
_WATERMARK_QUORUM = 3


def maintain_windows(
    topic: Topic,
    staging: Staging,
    run: StreamRun,
    window_duration: timedelta = HOUR,
    slide_duration: timedelta | None = None,
) -> StreamingQuery:
    """Incrementally update `weather_aggregates`, accepting arbitrarily late readings.

    Windows that never close would grow the state store without bound, so partial aggregates are
    stored in a date-partitioned table. Each batch reads and writes only the affected partitions.
    """
    partials_table = staging.upsert_table(WINDOW_PARTIALS)
    group_keys = (*WINDOW_KEY, "event_date")

    def process_batch(messages_df: DataFrame, batch: Batch) -> None:
        partials_df = window_partials(
            filter_accepted(decode_readings(messages_df)),
            window_duration,
            slide_duration,
        )
        with cached(
            partials_df.withColumn("event_date", utc_date("window_start"))
        ) as incoming_df:
            partials_table.update(
                lambda existing_df: add_partials(
                    existing_df.unionByName(incoming_df), *group_keys
                ),
                partials_table.partitions_of(incoming_df),
                batch,
            )
        changes = partials_table.changes_for(staging.weather_aggregates)
        aggregates_df = summarise(changes.after(), *WINDOW_KEY)
        store_windows(
            aggregates_df, staging.weather_aggregates, changes.partitions, changes.batch
        )

    return run.start(topic.stream(), process_batch)


def close_windows(
    topic: Topic,
    staging: Staging,
    run: StreamRun,
    window_duration: timedelta = HOUR,
    allowed_delay: timedelta = 2 * HOUR,
    clock_skew: timedelta = 5 * MINUTE,
) -> None:
    """Append each window to `CLOSED_WINDOWS` exactly once, when the watermark reaches its end.

    All available messages are merged into the partial aggregates in `OPEN_WINDOWS` before any
    window closes, so results do not depend on a backlog's batch boundaries or ordering. If
    `run.interval` is set, this cycle repeats.

    Rejected readings are written to `UNTIMELY_READINGS` with one of these reasons:

    - 'overdue': sent more than `allowed_delay` after the event time.
    - 'premature': the event time is more than `clock_skew` ahead of the producer's clock.
    - 'window_closed': sent on time, but reached the topic after the window was written.
    """
    open_table = staging.upsert_table(OPEN_WINDOWS)
    closed_table = staging.append_table(CLOSED_WINDOWS)
    untimely_table = staging.append_table(UNTIMELY_READINGS)
    group_keys = (*WINDOW_KEY, "end_day")

    def get_committed_watermark() -> int:
        return closed_table.state().last_batches.get(_CLOSED_THROUGH, -(2**63))

    def process_batch(messages_df: DataFrame, batch: Batch) -> None:
        event_time = col("event_timestamp")
        is_closed = _window_ends_by(get_committed_watermark())
        rejection_reason = (
            when(event_time < shift_timestamp("sent_at", -allowed_delay), "overdue")
            .when(event_time > shift_timestamp("sent_at", clock_skew), "premature")
            .when(is_closed, "window_closed")
        )
        readings_df = _with_window(
            filter_accepted(decode_readings(messages_df)).drop("payload"),
            window_duration,
        )
        with kept(readings_df.withColumn("reason", rejection_reason)) as classified_df:
            on_time_df = classified_df.filter("reason IS NULL")
            affected_partitions = open_table.partitions_of(on_time_df)
            incoming_df = partials(
                on_time_df, *group_keys, extra=[F.max(event_time).alias("newest")]
            )

            def merge_partials(existing_df: DataFrame) -> DataFrame:
                combined_df = existing_df.filter(~is_closed).unionByName(incoming_df)
                return add_partials(
                    combined_df, *group_keys, extra=[F.max("newest").alias("newest")]
                )

            run_concurrently(
                classified_df.sparkSession,
                lambda: open_table.update(merge_partials, affected_partitions, batch),
                lambda: untimely_table.append(
                    classified_df.filter("reason IS NOT NULL"), batch
                ),
            )

    while True:
        StreamRun(run.checkpoint).start(
            topic.stream(), process_batch
        ).awaitTermination()
        partials_df = open_table.read().filter(
            ~_window_ends_by(get_committed_watermark())
        )
        if (
            progress_micros := _compute_event_time_progress(
                partials_df, window_duration
            )
        ) is not None:
            watermark = (
                (progress_micros - to_micros(allowed_delay + clock_skew))
                // to_micros(window_duration)
                * to_micros(window_duration)
            )
            aggregates_df = summarise(
                partials_df.filter(_window_ends_by(watermark)), *WINDOW_KEY
            )
            closed_df = aggregates_df.withColumn("event_date", utc_date("window_start"))
            closed_table.append(closed_df, Batch(_CLOSED_THROUGH, watermark))
        partitions = open_table.state().partition_versions
        open_table.drop(
            [
                day
                for day in partitions
                if int(day) < get_committed_watermark() // to_micros(DAY)
            ]
        )
        if run.interval is None:
            return
        time.sleep(run.interval.total_seconds())


def _with_window(readings_df: DataFrame, window_duration: timedelta) -> DataFrame:
    start = floor_timestamp("event_timestamp", window_duration)
    end = shift_timestamp(start, window_duration)
    end_day = unix_date(utc_date(end))
    return readings_df.withColumns(
        {"window_start": start, "window_end": end, "end_day": end_day}
    )


def _window_ends_by(cutoff_micros: int) -> Column:
    return unix_micros("window_end") <= cutoff_micros


def _compute_event_time_progress(
    partials_df: DataFrame, window_duration: timedelta
) -> int | None:
    """Return the feed's event-time progress in epoch microseconds, or None if it is unknown.

    A city's progress is its latest event time in a window that starts within a day of the end of
    its previous window. The feed's progress is the latest time reached by a quorum of three cities
    (a majority in smaller feeds), so no single producer can skew it. The result is capped at the
    current time.
    """
    previous_end = lag("window_end").over(
        Window.partitionBy("city").orderBy("window_end")
    )
    is_within_max_gap = col("window_end") <= shift_timestamp(
        previous_end, DAY + window_duration
    )
    top_cities = (
        partials_df.groupBy("city", "window_end")
        .agg(least(F.max("newest"), current_timestamp()).alias("newest"))
        .withColumn("reached", when(is_within_max_gap, unix_micros("newest")))
        .groupBy("city")
        .agg(F.max("reached").alias("reached"))
        .orderBy(desc("reached"))
        .take(2 * _WATERMARK_QUORUM - 1)
    )
    return top_cities[len(top_cities) // 2].reached if top_cities else None
