"""Reports over the flight topic, which retains history that the current-state table overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    grouping,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from windsock.feeds.messages import decode_flight_observations
from windsock.functions.times import utc_date
from windsock.operators.sequences import estimate_slice_bits, find_value_runs


def status_history(messages: DataFrame) -> DataFrame:
    """Build each flight's status history by offset, one row per consecutive run of a status."""
    observations = decode_flight_observations(messages).select(
        "dedup_key", "msg_offset", "status", "fetched_at"
    )
    slice_bits = estimate_slice_bits(messages, "msg_offset")
    return find_value_runs(
        observations, "dedup_key", "msg_offset", "status", slice_bits
    ).selectExpr(
        "dedup_key",
        "run_no AS version_no",
        "status",
        "msg_offset AS first_offset",
        "fetched_at AS first_fetched_at",
        "run_length AS sightings",
        "next_position AS next_offset",
        "next_position IS NULL AS is_current",
    )


def estimate_distinct_flights(messages: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Count observations and estimate distinct flights by airport and day, by airport, and overall.

    Theta sketches retain the `2 ** sketch_bits` lowest hashes, so smaller groups are exact and
    larger ones are within about 1% at the default. Duplicates and row order do not affect the
    estimates.
    """
    daily_sketches = (
        decode_flight_observations(messages)
        .groupBy("queried_airport", utc_date("fetched_at").alias("fetch_date"))
        .agg(
            count("*").alias("seen"),
            theta_sketch_agg("dedup_key", sketch_bits).alias("keys"),
        )
    )
    grain = (
        when(grouping("queried_airport") == 1, "all")
        .when(grouping("fetch_date") == 1, "airport")
        .otherwise("airport_day")
    )
    totals = daily_sketches.rollup("queried_airport", "fetch_date").agg(
        grain.alias("grain"),
        F.sum("seen").alias("sightings"),
        theta_sketch_estimate(theta_union_agg("keys", sketch_bits)).alias(
            "distinct_flights"
        ),
    )
    return totals.select(
        "grain", "queried_airport", "fetch_date", "sightings", "distinct_flights"
    )
