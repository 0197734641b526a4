"""Extract flight observations and API usage from airport boards and load them into staging."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    expr,
    lit,
    posexplode,
    when,
)

from windsock.feeds.messages import FLIGHT_FIELDS, encode
from windsock.feeds.responses import FLIGHT_PATHS, parse_boards, join_tracked_locations
from windsock.functions.flights import (
    ROUTE_COLUMNS,
    dedup_key,
    event_date,
    has_non_empty_route,
)
from windsock.functions.times import parse_iso_timestamp, utc_date
from windsock.operators.merge import upsert_accumulate, upsert_partial
from windsock.schemas import FLIGHT_COLUMNS, RESPONSE_ENTRY_COLUMNS
from windsock.sources.tables import Batch, UpsertTable
from windsock.sources.topics import Outbox

# A later observation of an existing flight updates only these columns.
UPDATED_COLUMNS = ("status", "fetched_at")
USAGE_COUNTERS = ("request_count", "unit_count")


def tracked_boards(responses: DataFrame, airports: DataFrame) -> DataFrame:
    """Parse responses and mark boards from untracked airports as rejected."""
    airport_codes_df = airports.select(col("iata_code").alias("queried_airport"))
    return join_tracked_locations(
        parse_boards(responses), airport_codes_df, "queried_airport"
    )


def explode_board_flights(boards_df: DataFrame) -> DataFrame:
    """Explode accepted boards into one row per flight, with raw values for the message fields.

    `entry_index` is the flight's zero-based position on its board, with departures first.
    """
    flights_df = boards_df.filter("reason IS NULL").select(
        "response_id",
        "queried_airport",
        "fetched_at",
        posexplode("flights").alias("entry_index", "flight"),
    )
    field_exprs = (f"flight.{path} AS {name}" for name, path in FLIGHT_PATHS.items())
    return flights_df.selectExpr("*", *field_exprs).drop("flight")


def filter_tracked_routes(flights_df: DataFrame, routes_df: DataFrame) -> DataFrame:
    """Keep flights whose non-empty origin and destination match a directed route in `routes_df`."""
    return flights_df.filter(has_non_empty_route()).join(
        routes_df, ROUTE_COLUMNS, "left_semi"
    )


def with_origin_city(flights_df: DataFrame, airports: DataFrame) -> DataFrame:
    """Add the origin airport's `city` for weather lookups, or null if no city is mapped."""
    origins_df = airports.select(col("iata_code").alias("origin_iata"), "city")
    return flights_df.join(origins_df, "origin_iata", "left")


def build_flight_outbox(flights_df: DataFrame) -> Outbox:
    """Build messages keyed by the dedup key so that each flight's observations stay in order."""
    message_key = dedup_key(
        parse_iso_timestamp("coalesce(scheduled_departure, scheduled_arrival)")
    )
    return Outbox(
        flights_df,
        [*RESPONSE_ENTRY_COLUMNS],
        encode(flights_df, FLIGHT_FIELDS),
        message_key,
    )


def aggregate_api_usage(boards_df: DataFrame) -> DataFrame:
    """Aggregate request counts and billing units by provider, endpoint and UTC date.

    The provider bills every flight it returns, so untracked airports and routes count too.
    """
    return (
        boards_df.filter("units IS NOT NULL")
        .groupBy("provider", "endpoint", utc_date("fetched_at").alias("usage_date"))
        .agg(count("*").alias("request_count"), F.sum("units").alias("unit_count"))
    )


def record_usage(boards_df: DataFrame, table: UpsertTable, batch: Batch) -> None:
    """Add the boards' API usage to the stored counters exactly once per `batch`."""
    usage_df = aggregate_api_usage(boards_df).withColumn(
        "updated_at", current_timestamp()
    )
    table.update(
        lambda existing_df: upsert_accumulate(
            existing_df, usage_df, table.spec.key, USAGE_COUNTERS
        ),
        batch=batch,
    )


class SourcePosition(NamedTuple):
    """An observation's position (`place`) within its `source`. Not comparable across sources."""

    source: str
    place: Column

    @classmethod
    def by_offset(cls, batch: Batch) -> SourcePosition:
        """Order by message offset in the topic consumed by the writer of `batch`."""
        return cls(batch.writer, expr("struct(msg_offset AS position, 0 AS entry)"))

    @classmethod
    def by_response(cls) -> SourcePosition:
        """Order by response arrival, then by entry index within the response."""
        return cls(
            "responses", expr("struct(response_id AS position, entry_index AS entry)")
        )


def with_staging_keys(flights_df: DataFrame) -> DataFrame:
    """Add the dedup key and the `event_date` partition column."""
    return flights_df.withColumns(
        {"dedup_key": dedup_key(), "event_date": event_date()}
    )


def upsert_flight_observations(
    observations_df: DataFrame,
    table: UpsertTable,
    position: SourcePosition,
    batch: Batch | None = None,
) -> None:
    """Upsert valid observations into the current-state table. Cache the input; it is read twice.

    The dedup key determines a flight's event date, so only the affected partitions are read and
    written. Rows stored by another source are treated as older than these observations.
    """
    events_df = with_staging_keys(
        observations_df.select(*FLIGHT_COLUMNS, position.place.alias("arrival"))
    )
    is_same_source = col("seen_in") == position.source
    comparable_positions = {
        name: when(is_same_source, col(name)) for name in ("first_seen", "last_seen")
    }
    audit_columns = {
        "seen_in": lit(position.source),
        "inserted_at": expr("if(id IS NULL, current_timestamp(), inserted_at)"),
    }

    def merge(existing_df: DataFrame) -> DataFrame:
        target_df = existing_df.withColumns(comparable_positions)
        merged_df = upsert_partial(
            target_df, events_df, "dedup_key", UPDATED_COLUMNS, "arrival"
        )
        return merged_df.withColumns(audit_columns)

    table.update(merge, table.partitions_of(events_df), batch, order=["first_seen"])
