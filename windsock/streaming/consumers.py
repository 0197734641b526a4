"""Consumers that load the weather and flight topics into staging and quarantine bad messages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from windsock.feeds.flights import SourcePosition, upsert_flight_observations
from windsock.feeds.messages import (
    filter_accepted,
    decode_readings,
    decode_sightings,
    filter_rejected,
)
from windsock.feeds.weather import stage_readings
from windsock.operators.frames import cached, run_concurrently
from windsock.sources.tables import AppendTable, Batch, UpsertTable
from windsock.sources.topics import Topic
from windsock.streaming.runner import BatchHandler, StreamRun


def ingest_weather(
    topic: Topic, table: AppendTable, quarantine: AppendTable, run: StreamRun
) -> StreamingQuery:
    """Append every valid reading to `table`, including duplicates and late data."""

    def write_batch(readings: DataFrame, batch: Batch) -> None:
        stage_readings(readings, table, ["msg_offset"], batch)

    return _consume(topic, decode_readings, write_batch, quarantine, run)


def ingest_flights(
    topic: Topic, table: UpsertTable, quarantine: AppendTable, run: StreamRun
) -> StreamingQuery:
    """Upsert valid observations into `table`. The highest offset determines a flight's status."""

    def write_batch(observations: DataFrame, batch: Batch) -> None:
        upsert_flight_observations(
            observations, table, SourcePosition.by_offset(batch), batch
        )

    return _consume(topic, decode_sightings, write_batch, quarantine, run)


def _consume(
    topic: Topic,
    decode: Callable[[DataFrame], DataFrame],
    write_batch: BatchHandler,
    quarantine: AppendTable,
    run: StreamRun,
) -> StreamingQuery:
    def process_batch(messages: DataFrame, batch: Batch) -> None:
        rejected_payload = when(col("reason").isNotNull(), col("payload"))
        with cached(
            decode(messages).withColumn("payload", rejected_payload)
        ) as decoded:
            run_concurrently(
                decoded.sparkSession,
                lambda: write_batch(filter_accepted(decoded), batch),
                lambda: quarantine.append(filter_rejected(decoded), batch),
            )

    return run.start(topic.stream(), process_batch)
