"""Queries that run each load from a data directory into new tables and return the stored rows."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from windsock.feeds.messages import WEATHER_FIELDS, decode_unvalidated
from windsock.functions.times import HOUR
from windsock.operators.frames import run_concurrently
from windsock.plans import restatement, staging
from windsock.schemas import (
    CITY_COLUMNS,
    DAILY_MEASURE_COLUMNS,
    HOURLY_MEASURE_COLUMNS,
    MEASURE_COLUMNS,
    READING_COLUMNS,
    RESPONSE_ENTRY_COLUMNS,
    WINDOW_COLUMNS,
)
from windsock.sources.inputs import input_path, read_input, read_inputs, stream_input
from windsock.sources.scratch import new_scratch_path
from windsock.sources.stores import Warehouse, Workspace
from windsock.sources.tables import AppendTable
from windsock.sources.topics import FolderTopic

# Loads that run twice first read staging as of this timestamp, then read it in full.
FIRST_LOAD_AT = datetime(2026, 3, 7, 12, 30, tzinfo=timezone.utc)


def weather_backfill_load(
    spark: SparkSession, data_dir: str, days_back: int = 7
) -> DataFrame:
    """Batch-load the landed archive responses into staging and return the readings."""
    store = Workspace(spark, "backfill").staging
    responses, cities = read_inputs(
        spark, data_dir, "weather_responses", "tracked_cities"
    )
    staging.load_backfill(responses, cities, store, days_back)
    return store.weather_raw.read().select(*RESPONSE_ENTRY_COLUMNS, *READING_COLUMNS)


def weather_replay_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the staged readings, removing the duplicates created by replayed backfills."""
    table = Workspace(spark, "compaction").staging.upsert_table(
        staging.COMPACTED_READINGS
    )
    staging.compact_readings(read_input(spark, data_dir, "weather_raw"), table)
    return table.read().select("id", *READING_COLUMNS, "copies")


def weather_topic_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the staged readings and return each message with its decoded values."""
    topic = FolderTopic(spark, new_scratch_path(spark, "replay"))
    staging.replay_readings(read_input(spark, data_dir, "weather_raw"), topic)
    return decode_unvalidated(topic.table.read(), WEATHER_FIELDS).selectExpr(
        "reading_id AS id",
        "string(payload) AS message",
        "array_size(json_object_keys(string(payload))) AS key_count",
        "timestamp AS timestamp_text",
        *CITY_COLUMNS,
        *MEASURE_COLUMNS,
    )


def _load_twice(
    table: AppendTable,
    extract_members: Callable,
    staged: DataFrame,
    first_load_at: datetime,
) -> DataFrame:
    table.insert_absent(extract_members(staging.filter_as_of(staged, first_load_at)))
    load_number = when(col("version") <= table.state().version, 1).otherwise(2)
    table.insert_absent(extract_members(staged))
    return (
        table.read_with_version()
        .withColumn("added_in_load", load_number)
        .drop("version")
    )
