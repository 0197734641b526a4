"""Queries that run each audit and health check on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, octet_length

from windsock.feeds.messages import FLIGHT_FIELDS, WEATHER_FIELDS
from windsock.feeds.responses import LOCATION_COLUMNS
from windsock.quality import health, keys, quarantine, star_schema
from windsock.sources.inputs import read_input, read_inputs
from windsock.sources.stores import Workspace


def weather_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine weather messages rejected by staging and return them with the reason."""
    table = Workspace(spark, "weather-quarantine").staging.rejected_messages("weather")
    messages = read_input(spark, data_dir, "weather_messages")
    quarantine.quarantine_messages(messages, WEATHER_FIELDS, table)
    payload_bytes = octet_length("payload").alias("payload_bytes")
    return table.read().select("msg_offset", "sent_at", "reason", payload_bytes)


def flight_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine flight messages rejected by staging and return them with the invalid field."""
    table = Workspace(spark, "flight-quarantine").staging.rejected_messages("flight")
    messages = read_input(spark, data_dir, "flight_messages")
    quarantine.quarantine_messages(messages, FLIGHT_FIELDS, table)
    return table.read().select("msg_offset", "reason", "field_name")


def response_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the responses from both feeds that cannot be published."""
    table = Workspace(spark, "response-quarantine").staging.rejected_responses
    quarantine.quarantine_responses(
        *read_inputs(spark, data_dir, "weather_responses", "tracked_cities"),
        *read_inputs(spark, data_dir, "flight_responses", "tracked_airports"),
        table,
    )
    return table.read().drop("provider", "endpoint", "body", "inserted_at")


def weather_strict_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every weather message against the strict schema, which has no nullable fields."""
    return quarantine.find_strict_violations(
        read_input(spark, data_dir, "weather_messages")
    )


def unique_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unique key values shared by multiple candidate rows."""
    inputs = read_inputs(
        spark, data_dir, "weather_raw", "flight_raw", "flight_messages"
    )
    return keys.find_key_conflicts(*inputs)


def flight_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dedup keys shared by different flight numbers."""
    return keys.find_flight_number_collisions(
        read_input(spark, data_dir, "flight_messages")
    )


def flight_split_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate flights caused by a missing departure time, which inflate route totals."""
    return keys.find_split_sightings(read_input(spark, data_dir, "flight_raw"))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether polling is healthy, failing or stale for each tracked city and airport."""

    def build_feed_report(
        feed: str, locations_table: str, location_col: str
    ) -> DataFrame:
        responses, locations = read_inputs(
            spark, data_dir, f"{feed}_responses", locations_table
        )
        report = health.compute_freshness(
            responses.withColumnRenamed(LOCATION_COLUMNS[feed], "place"),
            locations.withColumnRenamed(location_col, "place"),
        )
        return report.select(lit(feed).alias("feed"), "*")

    weather_report = build_feed_report("weather", "tracked_cities", "city")
    return weather_report.unionByName(
        build_feed_report("flight", "tracked_airports", "iata_code")
    )


def weather_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour ranges in which a city has no measurements."""
    return health.find_coverage_gaps(read_input(spark, data_dir, "weather_raw"))


def ingest_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lateness of staged readings by ingestion date."""
    return health.compute_lateness(read_input(spark, data_dir, "weather_raw"))


def live_archive_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bias between live and backfilled temperatures for each city."""
    return health.compute_live_archive_bias(read_input(spark, data_dir, "weather_raw"))
