"""Batch jobs that import, backfill, compact and replay the staging tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from windsock.feeds import weather
from windsock.feeds.flights import with_staging_keys
from windsock.feeds.messages import filter_accepted, rejected_entries
from windsock.feeds.responses import rejected_responses
from windsock.operators.frames import run_concurrently, kept
from windsock.operators.merge import find_new_rows
from windsock.operators.picks import get_last_per_key
from windsock.schemas import RESPONSE_ENTRY_COLUMNS, WEATHER_RAW
from windsock.sources.stores import Staging
from windsock.sources.tables import AppendTable, Batch, UpsertTable
from windsock.sources.topics import Topic

BACKFILL_DAYS = 7
TARGET_FILE_BYTES = 128 * 2**20
COMPACTED_READINGS = replace(
    WEATHER_RAW,
    name="weather_compacted",
    columns={**WEATHER_RAW.columns, "copies": "bigint"},
    key=("city", "event_timestamp"),
    serial=None,
)


def filter_as_of(staged: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the staged rows inserted before `cutoff`."""
    return staged.filter(col("inserted_at") < cutoff)


def import_readings(readings: DataFrame, table: AppendTable) -> None:
    """Import externally staged readings, preserving their ids. Existing ids are skipped.

    Run this before starting the feeds, since they allocate ids above the highest stored id.
    """
    table.insert_absent(weather.with_event_date(readings))


def import_flights(flights: DataFrame, table: UpsertTable) -> None:
    """Import externally staged flights with their ids. Existing ids and dedup keys are skipped."""
    incoming = with_staging_keys(flights)

    def append_new_rows(stored: DataFrame) -> DataFrame:
        new_by_id = find_new_rows(stored, incoming, ["id"])
        has_key = col("dedup_key").isNotNull()
        # Null keys bypass the join to avoid skew: they would all be shuffled to one task.
        new_by_key = find_new_rows(stored, new_by_id.filter(has_key), table.spec.key)
        new_rows = new_by_key.unionByName(new_by_id.filter(~has_key))
        return stored.unionByName(new_rows, allowMissingColumns=True)

    table.update(append_new_rows)


def import_usage(usage: DataFrame, table: UpsertTable) -> None:
    """Import external usage counters. Days that already have a stored counter are skipped."""
    table.update(
        lambda stored: stored.unionByName(find_new_rows(stored, usage, table.spec.key))
    )


def load_backfill(
    responses: DataFrame,
    cities: DataFrame,
    staging: Staging,
    days_back: int = BACKFILL_DAYS,
) -> None:
    """Stage hourly history from archive responses, up to `days_back` days before each fetch.

    Each reading records its source response, so a rerun inserts only readings not yet staged.
    Only the date partitions covered by the backfill are read from staging.
    """
    archive_responses = responses.filter(col("endpoint") == "archive")
    with (
        kept(weather.tracked_weather_responses(archive_responses, cities)) as parsed,
        kept(weather.validate_entries(weather.weather_entries(parsed))) as validated,
    ):
        readings = weather.within_backfill_horizon(
            filter_accepted(validated), days_back
        )
        dated_readings = weather.with_event_date(readings)
        source_key = [*RESPONSE_ENTRY_COLUMNS]
        partitions = staging.weather_raw.partitions_of(dated_readings)
        run_concurrently(
            staging.spark,
            lambda: staging.weather_raw.insert_absent(
                dated_readings, source_key, source_key, partitions
            ),
            lambda: staging.rejected_responses.insert_absent(
                rejected_responses(parsed, "weather")
            ),
            lambda: staging.rejected_entries.insert_absent(
                rejected_entries(validated, "weather")
            ),
        )


def compact_readings(
    readings: DataFrame, table: UpsertTable, batch: Batch | None = None
) -> None:
    """Deduplicate by city and timestamp, storing the last row ingested and its number of `copies`.

    Every collector startup replays a week of readings, and the duplicates bias the averages. The
    date partitions in `readings` are overwritten in `table`, so pass complete dates.
    """
    copy_count = col("copies") if "copies" in readings.columns else lit(1)
    deduplicated = get_last_per_key(
        readings, table.spec.key, ["id"], F.sum(copy_count).alias("total")
    )
    compacted = weather.with_event_date(deduplicated).withColumn("copies", col("total"))
    table.update(lambda _: compacted, batch=batch)


def get_dates_past_backfill_horizon(table: AppendTable, run_date: date) -> list[str]:
    """Return the date partitions older than the backfill horizon, which rarely receive new rows."""
    horizon = (run_date - timedelta(days=BACKFILL_DAYS)).isoformat()
    # Years after 9999 are formatted with a leading plus sign, which sorts before the digits.
    return [day for day in table.state().partition_versions if "0" <= day < horizon]


def compact_small_files(
    table: AppendTable, run_date: date, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact small files in partitions older than the backfill horizon. Rows are unchanged."""
    table.merge_files(get_dates_past_backfill_horizon(table, run_date), target_bytes)


def replay_readings(readings: DataFrame, topic: Topic) -> None:
    """Republish staged readings losslessly, in ingestion order."""
    entries = readings.withColumnsRenamed(
        {"id": "reading_id", "event_timestamp": "timestamp"}
    )
    outbox = weather.weather_outbox(entries, order=["reading_id"])
    topic.publish(outbox._replace(size=readings.count()))
