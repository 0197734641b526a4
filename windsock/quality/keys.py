"""Audits of the keys that identify cities, flights and fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    concat_ws,
    count,
    lit,
    min_by,
    sort_array,
    struct,
)

from windsock.feeds.messages import decode_flight_observations
from windsock.functions.flights import (
    ROUTE_COLUMNS,
    dedup_key,
    event_date,
    has_non_null_route,
    dedup_key_parts,
)
from windsock.operators.constraints import find_duplicate_keys
from windsock.operators.frames import union_all
from windsock.operators.joins import lookup_join


def find_key_conflicts(
    readings: DataFrame, flights: DataFrame, messages: DataFrame
) -> DataFrame:
    """Find unique key values shared by multiple candidate rows, which a load must resolve.

    Conflicts arise when a city has multiple coordinates, a flight is observed more than once, or
    two fact rows differ only by a null versus an empty airline.
    """
    city_locations = readings.select("city", "latitude", "longitude").distinct()
    flight_keys = flights.select(dedup_key()).union(
        decode_flight_observations(messages).select("dedup_key")
    )
    day = event_date().cast("string").alias("day")
    fact_keys = (
        flights.filter(has_non_null_route())
        .select(*ROUTE_COLUMNS, day, "airline")
        .distinct()
    )
    keys_by_table = {
        "dim_city": city_locations.select("city"),
        "flight_raw": flight_keys,
        "fact_flight_daily": fact_keys.fillna({"airline": ""}).select(
            concat_ws("|", "*")
        ),
    }
    labelled_keys = (
        keys.toDF("key_text").withColumn("target_table", lit(table_name))
        for table_name, keys in keys_by_table.items()
    )
    conflicts = find_duplicate_keys(
        union_all(labelled_keys), ["target_table", "key_text"]
    )
    return conflicts.withColumnRenamed("rows", "candidate_rows")


def find_flight_number_collisions(messages: DataFrame) -> DataFrame:
    """Find dedup keys shared by different flight numbers, and the number the upsert retains."""
    by_number = (
        decode_flight_observations(messages)
        .groupBy("dedup_key", "flight_number")
        .agg(count("*").alias("seen"), F.min("msg_offset").alias("first_offset"))
    )
    by_key = by_number.groupBy("dedup_key").agg(
        F.sum("seen").alias("sightings"),
        count("flight_number").alias("number_count"),
        array_join(sort_array(collect_list("flight_number")), ",").alias(
            "flight_numbers"
        ),
        min_by("flight_number", "first_offset").alias("kept_number"),
    )
    return by_key.filter("number_count > 1")


def find_split_sightings(flights: DataFrame) -> DataFrame:
    """Find flights stored under two dedup keys because an arrival board had no departure time.

    Each arrival-only row is joined to the rows with the same arrival time, airline and route that
    have a departure time. Those are first aggregated to one row per join key to avoid fan-out.
    """
    join_keys = ["scheduled_arrival", "airline", *ROUTE_COLUMNS]
    arrivals = flights.filter("scheduled_arrival IS NOT NULL").select(
        "id", "status", "scheduled_departure", "scheduled_arrival", *dedup_key_parts()
    )
    with_departure = (
        arrivals.filter("scheduled_departure IS NOT NULL")
        .groupBy(*join_keys)
        .agg(
            F.min(struct("id", "status")).alias("partner"),
            count("*").alias("partner_count"),
        )
    )
    matched = lookup_join(
        arrivals.filter("scheduled_departure IS NULL"),
        with_departure,
        join_keys,
        "inner",
    )
    return matched.selectExpr(
        "id AS arrival_only_id",
        "partner.id AS partner_id",
        "partner_count",
        "status IS DISTINCT FROM partner.status AS status_differs",
    )
