"""Streaming jobs that publish landed API responses as messages and track API usage."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set
from pyspark.sql.streaming import StreamingQuery

from windsock.feeds import flights, weather
from windsock.feeds.responses import parse_boards, rejected_responses
from windsock.functions.times import utc_date
from windsock.operators.frames import cached, run_concurrently
from windsock.operators.merge import find_new_rows
from windsock.schemas import TableSpec
from windsock.sources.files import Folder
from windsock.sources.stores import Staging
from windsock.sources.tables import AppendTable, Batch
from windsock.sources.topics import Topic
from windsock.streaming.runner import BatchHandler, StreamRun

_SEEN_TABLE_PREFIX = "seen_by_"
SEEN_RESPONSES = TableSpec(
    "seen_responses",
    {"response_id": "bigint", "fetch_date": "date"},
    key=("response_id",),
    partition_by="fetch_date",
)


def publish_weather(
    responses: DataFrame,
    cities: DataFrame,
    topic: Topic,
    staging: Staging,
    run: StreamRun,
) -> StreamingQuery:
    """Publish live and backfilled readings for tracked cities to a single topic."""

    def publish(parsed: DataFrame, batch: Batch) -> None:
        topic.publish(weather.weather_outbox(weather.weather_entries(parsed)), batch)

    parse = partial(weather.tracked_weather_responses, cities=cities)
    sinks = [publish, make_quarantine_sink(staging, "weather")]
    return process_responses_once(
        responses, parse, sinks, get_seen_table(staging, "weather_producer"), run
    )


def publish_flights(
    responses: DataFrame,
    airports: DataFrame,
    routes: DataFrame,
    topic: Topic,
    staging: Staging,
    run: StreamRun,
) -> StreamingQuery:
    """Publish flights on tracked routes, and record API usage for all boards before filtering."""

    def publish(boards: DataFrame, batch: Batch) -> None:
        tracked_flights = flights.filter_tracked_routes(
            flights.explode_board_flights(boards), routes
        )
        topic.publish(flights.build_flight_outbox(tracked_flights), batch)

    parse = partial(flights.tracked_boards, airports=airports)
    sinks = [publish, make_usage_sink(staging), make_quarantine_sink(staging, "flight")]
    return process_responses_once(
        responses, parse, sinks, get_seen_table(staging, "flight_producer"), run
    )


def meter_usage(
    responses: DataFrame, staging: Staging, run: StreamRun
) -> StreamingQuery:
    """Update the daily API usage counters. Use only for flight boards that no other job meters."""

    def parse(raw_responses: DataFrame) -> DataFrame:
        return parse_boards(raw_responses).drop("flights", "body", "reason")

    sinks = [make_usage_sink(staging)]
    return process_responses_once(
        responses, parse, sinks, get_seen_table(staging, "metering"), run
    )


def process_responses_once(
    responses: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    sinks: Sequence[BatchHandler],
    seen_table: AppendTable,
    run: StreamRun,
) -> StreamingQuery:
    """Deduplicate responses across micro-batches and send each one to all `sinks` once.

    Duplicates can arrive arbitrarily late, so no watermark can bound the state. Processed IDs are
    therefore kept in `seen_table` instead of the state store. That table is written last, so a
    retried batch identifies the same responses as new.
    """

    def process_batch(raw_responses: DataFrame, batch: Batch) -> None:
        if seen_table.state().has(batch):
            return
        with cached(
            _drop_seen_responses(parse(raw_responses), raw_responses, seen_table)
        ) as new_responses:
            run_concurrently(
                new_responses.sparkSession,
                *(partial(sink, new_responses, batch) for sink in sinks),
            )
            seen_table.append(
                new_responses.withColumn("fetch_date", utc_date("fetched_at")), batch
            )

    return run.start(responses, process_batch)


def get_seen_table(staging: Staging, job_name: str) -> AppendTable:
    """Return the table of response IDs already processed by `job_name`."""
    return staging.append_table(SEEN_RESPONSES, _SEEN_TABLE_PREFIX + job_name)


def list_seen_tables(staging: Staging) -> list[AppendTable]:
    """Return all existing tables of processed response IDs (see `get_seen_table`)."""
    names = Folder(staging.spark, staging.root).names()
    return [
        staging.append_table(SEEN_RESPONSES, n)
        for n in names
        if n.startswith(_SEEN_TABLE_PREFIX)
    ]


def make_usage_sink(staging: Staging) -> BatchHandler:
    """Create a sink that updates the API usage counters from parsed flight boards."""
    return lambda boards, batch: flights.record_usage(
        boards, staging.api_usage_tracker, batch
    )


def make_quarantine_sink(staging: Staging, feed: str) -> BatchHandler:
    """Create a sink that quarantines rejected responses."""

    def quarantine(parsed: DataFrame, batch: Batch) -> None:
        staging.rejected_responses.append(rejected_responses(parsed, feed), batch)

    return quarantine


def _drop_seen_responses(
    parsed: DataFrame, raw_responses: DataFrame, seen_table: AppendTable
) -> DataFrame:
    """Drop processed responses, pruning `seen_table` to the batch's fetch dates and ID range."""
    if not seen_table.state().version:
        return parsed
    dates_expr = collect_set(utc_date("fetched_at").cast("string"))
    min_id, max_id, fetch_dates = raw_responses.agg(
        F.min("response_id"), F.max("response_id"), dates_expr
    ).first()
    seen_ids = seen_table.read(fetch_dates).filter(
        col("response_id").between(min_id, max_id)
    )
    return find_new_rows(seen_ids, parsed, seen_table.spec.key)
