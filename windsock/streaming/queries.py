"""Run each streaming job once over a data directory and return its output as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windsock.feeds.messages import FLIGHT_FIELDS, WEATHER_FIELDS, decode_unvalidated
from windsock.functions.times import parse_iso_timestamp
from windsock.plans.staging import import_flights, import_usage
from windsock.schemas import (
    ALERT_COLUMNS,
    FLIGHT_COLUMNS,
    READING_COLUMNS,
    RESPONSE_ENTRY_COLUMNS,
    USAGE_COLUMNS,
    WINDOW_COLUMNS,
)
from windsock.sources.inputs import input_path, read_input, read_inputs, stream_input
from windsock.sources.stores import Staging, Workspace
from windsock.sources.topics import FolderTopic
from windsock.streaming import alerts, boards, consumers, producers, windows
from windsock.streaming.runner import StreamRun


def weather_producer_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the landed weather API responses and return the decoded topic messages."""
    workspace = Workspace(spark, "weather-producer")
    topic = FolderTopic(spark, f"{workspace.root}/topic")
    producers.publish_weather(
        stream_input(spark, data_dir, "weather_responses"),
        read_input(spark, data_dir, "tracked_cities"),
        topic,
        workspace.staging,
        StreamRun(workspace.checkpoint),
    ).awaitTermination()
    messages_df = decode_unvalidated(topic.table.read(), WEATHER_FIELDS)
    readings_df = messages_df.withColumn(
        "event_timestamp", parse_iso_timestamp("timestamp")
    )
    return readings_df.select(*RESPONSE_ENTRY_COLUMNS, *READING_COLUMNS)


def flight_producer_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the landed flight API responses and return the messages with raw string values."""
    workspace = Workspace(spark, "flight-producer")
    topic = FolderTopic(spark, f"{workspace.root}/topic")
    producers.publish_flights(
        stream_input(spark, data_dir, "flight_responses"),
        *read_inputs(spark, data_dir, "tracked_airports", "tracked_routes"),
        topic,
        workspace.staging,
        StreamRun(workspace.checkpoint),
    ).awaitTermination()
    messages_df = decode_unvalidated(topic.table.read(), FLIGHT_FIELDS).select(
        *RESPONSE_ENTRY_COLUMNS, *FLIGHT_COLUMNS
    )
    return messages_df.withColumn("fetched_at", parse_iso_timestamp("fetched_at"))


def api_usage_metering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the API usage counters, incremented for the landed flight responses."""
    workspace = Workspace(spark, "metering")
    usage_table = workspace.staging.api_usage_tracker
    import_usage(read_input(spark, data_dir, "api_usage_tracker"), usage_table)
    responses_df = stream_input(spark, data_dir, "flight_responses")
    producers.meter_usage(
        responses_df, workspace.staging, StreamRun(workspace.checkpoint)
    ).awaitTermination()
    return usage_table.read().select(*USAGE_COLUMNS)


def weather_consumer_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the weather topic into an empty staging table and return the readings."""
    workspace = Workspace(spark, "weather-consumer")
    consumers.ingest_weather(
        _open_topic(spark, data_dir, "weather"),
        workspace.staging.weather_raw,
        workspace.staging.rejected_messages("weather"),
        StreamRun(workspace.checkpoint),
    ).awaitTermination()
    return workspace.staging.weather_raw.read().select("msg_offset", *READING_COLUMNS)


def flight_consumer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the flight topic into a copy of the flight staging table and return the result."""
    workspace = Workspace(spark, "flight-consumer")
    import_flights(
        read_input(spark, data_dir, "flight_raw"), workspace.staging.flight_raw
    )
    consumers.ingest_flights(
        _open_topic(spark, data_dir, "flight"),
        workspace.staging.flight_raw,
        workspace.staging.rejected_messages("flight"),
        StreamRun(workspace.checkpoint),
    ).awaitTermination()
    return workspace.staging.flight_raw.read().select("dedup_key", *FLIGHT_COLUMNS)


def stream_weather_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly window aggregates of the weather topic, including all late readings."""
    workspace = Workspace(spark, "open-windows")
    topic = _open_topic(spark, data_dir, "weather")
    windows.maintain_windows(
        topic, workspace.staging, StreamRun(workspace.checkpoint)
    ).awaitTermination()
    return workspace.staging.weather_aggregates.read().select(*WINDOW_COLUMNS)


def stream_closed_weather_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed hourly windows, aggregated from on-time readings."""
    staging = _run_close_windows(spark, data_dir)
    return staging.append_table(windows.CLOSED_WINDOWS).read().drop("event_date")


def stream_untimely_weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings excluded from the closed windows, with their rejection reasons."""
    return (
        _run_close_windows(spark, data_dir)
        .append_table(windows.UNTIMELY_READINGS)
        .read()
    )


def stream_weather_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heat, frost and wind alerts triggered by the staged readings."""
    workspace = Workspace(spark, "alerts")
    alerts_table = workspace.staging.weather_alerts
    readings_df = stream_input(spark, data_dir, "weather_raw")
    alerts.append_alerts(
        readings_df, alerts_table, StreamRun(workspace.checkpoint)
    ).awaitTermination()
    return alerts_table.read().select(*ALERT_COLUMNS)


def stream_flights_under_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights whose origin city had an alert in the departure hour or the previous hour."""
    workspace = Workspace(spark, "flights-under-alert")
    alerts.flag_flights_under_alert(
        stream_input(spark, data_dir, "flight_raw"),
        stream_input(spark, data_dir, "weather_raw"),
        read_input(spark, data_dir, "tracked_airports"),
        workspace.staging,
        StreamRun(workspace.checkpoint),
    ).awaitTermination()
    flagged_df = workspace.staging.upsert_table(alerts.FLIGHTS_UNDER_ALERT).read()
    return flagged_df.select(
        "flight_id",
        "alert_type",
        "origin_iata",
        "city",
        "scheduled_departure",
        "alert_count",
        "first_alert_at",
    )


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each city from the weather topic."""
    workspace = Workspace(spark, "current-conditions")
    topic = _open_topic(spark, data_dir, "weather")
    run = StreamRun(workspace.checkpoint)
    boards.maintain_current_conditions(topic, workspace.staging, run).awaitTermination()
    return workspace.staging.upsert_table(boards.CURRENT_CONDITIONS).read()


def stream_route_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cancellation rate for each route from the flight topic."""
    workspace = Workspace(spark, "route-cancellations")
    topic = _open_topic(spark, data_dir, "flight")
    run = StreamRun(workspace.checkpoint)
    boards.maintain_route_cancellations(
        topic, workspace.staging, run
    ).awaitTermination()
    return workspace.staging.upsert_table(boards.ROUTE_CANCELLATIONS).read()


def _run_close_windows(spark: SparkSession, data_dir: str) -> Staging:
    workspace = Workspace(spark, "closed-windows")
    topic = _open_topic(spark, data_dir, "weather")
    windows.close_windows(topic, workspace.staging, StreamRun(workspace.checkpoint))
    return workspace.staging


def _open_topic(spark: SparkSession, data_dir: str, feed: str) -> FolderTopic:
    return FolderTopic(spark, input_path(data_dir, f"{feed}_messages"))
