"""Feed health checks for freshness, completeness, lateness and consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    unix_micros,
    when,
)

from windsock.feeds.responses import is_successful_response
from windsock.functions.means import exact_difference, exact_mean
from windsock.functions.times import DAY, HOUR, MINUTE, to_micros, utc_date, utc_hour
from windsock.operators.sequences import find_gaps
from windsock.schemas import MEASURE_COLUMNS
from windsock.sources.scratch import materialize

LATENESS_BUCKETS = {"under_1m": MINUTE, "under_1h": HOUR, "under_1d": DAY}


def compute_freshness(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each location's last successful poll time and the number of failures since.

    Both inputs need a `place` column. `seconds_behind` is relative to the feed's latest call.
    """
    calls = responses.select(
        "response_id", "place", "fetched_at", is_successful_response().alias("ok")
    )
    call_stats = (
        calls.distinct()
        .groupBy("place")
        .agg(
            count("*").alias("calls"),
            count_if(~col("ok")).alias("failed_calls"),
            F.max(when(col("ok"), col("fetched_at"))).alias("last_success_at"),
            F.max("fetched_at").alias("last_call_at"),
        )
    )
    call_stats = materialize(call_stats, "calls")
    consecutive_failures = (
        calls.filter("NOT ok")
        .join(call_stats, "place")
        .filter("last_success_at IS NULL OR fetched_at > last_success_at")
        .groupBy("place")
        .agg(count_distinct("response_id").alias("failures_since"))
    )
    latest_call_at = call_stats.agg(F.max("last_call_at")).scalar()
    return (
        locations.select("place")
        .join(call_stats.drop("last_call_at"), "place", "left")
        .join(consecutive_failures, "place", "left")
        .fillna(0, ["calls", "failed_calls", "failures_since"])
        .withColumn(
            "behind", unix_micros(latest_call_at) - unix_micros("last_success_at")
        )
        .selectExpr("* EXCEPT (behind)", "behind div 1000000 AS seconds_behind")
    )


def find_coverage_gaps(readings: DataFrame) -> DataFrame:
    """Find the hour ranges in which a city has no measurements, to identify what to backfill."""
    non_null_readings = readings.filter(coalesce(*MEASURE_COLUMNS).isNotNull())
    gaps = find_gaps(non_null_readings, ["city"], "event_timestamp", HOUR)
    return gaps.withColumnRenamed("missing_slots", "missing_hours")


def compute_lateness(readings: DataFrame) -> DataFrame:
    """Count readings and affected daily fact rows by ingestion date and lateness bucket."""
    lag_micros = unix_micros("inserted_at") - unix_micros("event_timestamp")
    bucket = when(lag_micros.isNull(), "unknown").when(lag_micros < 0, "future")
    for name, threshold in LATENESS_BUCKETS.items():
        bucket = bucket.when(lag_micros < to_micros(threshold), name)
    return readings.groupBy(
        utc_date("inserted_at").alias("inserted_date"),
        bucket.otherwise("older").alias("lateness"),
    ).agg(
        count("*").alias("readings"),
        count_distinct("city", utc_date("event_timestamp")).alias("city_days"),
        F.min("event_timestamp").alias("oldest_event"),
    )


def compute_live_archive_bias(readings: DataFrame) -> DataFrame:
    """Compute each city's bias between live and backfilled temperatures for the same hour.

    Reported averages combine both sources. A reading exactly on the hour is treated as backfilled.
    """
    hourly_differences = (
        readings.filter("temperature IS NOT NULL")
        .withColumn("hour", utc_hour("event_timestamp"))
        .groupBy("city", "hour")
        .agg(
            exact_mean("if(event_timestamp = hour, NULL, temperature)").alias("live"),
            exact_mean("if(event_timestamp = hour, temperature, NULL)").alias(
                "backfilled"
            ),
        )
        .select(
            "city", exact_difference(col("live"), col("backfilled")).alias("difference")
        )
    )
    city_stats = hourly_differences.groupBy("city").agg(
        count("difference").alias("compared_hours"),
        exact_mean("difference").alias("mean_difference"),
        exact_mean("abs(difference)").alias("mean_abs_difference"),
        F.max(F.abs("difference")).alias("max_abs_difference"),
    )
    return city_stats.filter("compared_hours > 0")
