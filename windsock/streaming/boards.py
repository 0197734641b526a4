"""Streaming jobs that update dashboard tables directly from the topics."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, when
from pyspark.sql.streaming import StreamingQuery

from windsock.feeds.flights import SourcePosition, upsert_flight_observations
from windsock.feeds.messages import filter_accepted, decode_readings, decode_sightings
from windsock.functions.flights import (
    ROUTE_COLUMNS,
    cancellation_rate,
    is_cancelled,
    summed_flight_counts,
)
from windsock.operators.frames import cached
from windsock.operators.merge import upsert_replace
from windsock.operators.picks import get_last_per_key
from windsock.schemas import FLIGHT_COLUMNS, FLIGHT_RAW, MEASURE_COLUMNS, TableSpec
from windsock.sources.stores import Staging
from windsock.sources.tables import Batch, TableChanges
from windsock.sources.topics import Topic
from windsock.streaming.runner import StreamRun

CURRENT_CONDITIONS = TableSpec(
    "current_conditions",
    {
        "city": "string",
        "msg_offset": "bigint",
        **MEASURE_COLUMNS,
        "event_timestamp": "timestamp",
        "messages_seen": "bigint",
    },
    key=("city",),
)
COUNTED_FLIGHTS = replace(FLIGHT_RAW, name="counted_flights")
ROUTE_CANCELLATIONS = TableSpec(
    "route_cancellations",
    {
        "origin_iata": "string",
        "destination_iata": "string",
        "total_flights": "bigint",
        "cancelled_flights": "bigint",
        "cancellation_rate_pct": "double",
    },
    key=tuple(ROUTE_COLUMNS),
)


def maintain_current_conditions(
    topic: Topic, staging: Staging, run: StreamRun
) -> StreamingQuery:
    """Upsert each city's latest reading by event time into `CURRENT_CONDITIONS`.

    Backfills never overwrite newer readings. The state store holds one row per city, so no
    watermark is needed.
    """
    table = staging.upsert_table(CURRENT_CONDITIONS)
    order = ["event_timestamp", "msg_offset"]
    readings = filter_accepted(decode_readings(topic.stream())).select(
        "city", *order, *MEASURE_COLUMNS
    )
    latest_readings = get_last_per_key(
        readings, ["city"], order, count("*").alias("messages_seen")
    )

    def process_batch(updates: DataFrame, batch: Batch) -> None:
        table.update(
            lambda existing: upsert_replace(existing, updates, table.spec.key),
            batch=batch,
        )

    return run.start_stateful(latest_readings, process_batch, "update")


def maintain_route_cancellations(
    topic: Topic, staging: Staging, run: StreamRun
) -> StreamingQuery:
    """Incrementally update `ROUTE_CANCELLATIONS`, counting each flight once by its latest status.

    Observations are upserted into a flight table owned by this job. For each changed date
    partition, the old counts are subtracted and the new counts added, so a cancellation that is
    later reversed is retracted.
    """
    flights_table = staging.upsert_table(COUNTED_FLIGHTS)
    routes_table = staging.upsert_table(ROUTE_CANCELLATIONS)

    def process_batch(messages: DataFrame, batch: Batch) -> None:
        valid = filter_accepted(decode_sightings(messages))
        with cached(valid.select("msg_offset", *FLIGHT_COLUMNS)) as observations:
            upsert_flight_observations(
                observations, flights_table, SourcePosition.by_offset(batch), batch
            )
        changes = flights_table.changes_for(routes_table)
        routes_table.update(
            lambda existing: _apply_route_count_changes(existing, changes),
            batch=changes.batch,
        )

    return run.start(topic.stream(), process_batch)


def _apply_route_count_changes(routes: DataFrame, changes: TableChanges) -> DataFrame:
    def to_count_deltas(flights: DataFrame, sign: int) -> DataFrame:
        return flights.select(
            *ROUTE_COLUMNS,
            lit(sign).alias("total_flights"),
            when(is_cancelled(), sign).otherwise(0).alias("cancelled_flights"),
        )

    return (
        routes.drop("cancellation_rate_pct")
        .unionByName(to_count_deltas(changes.before(), -1))
        .unionByName(to_count_deltas(changes.after(), 1))
        .groupBy(*ROUTE_COLUMNS)
        .agg(*summed_flight_counts())
        .filter("total_flights > 0")
        .select("*", cancellation_rate())
    )
