"""Reports over staged flights. Counts include duplicate rows for the same flight."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count_distinct,
    desc,
    explode,
    expr,
    grouping,
    unix_date,
    when,
)

from windsock.functions.flights import (
    ROUTE_COLUMNS,
    cancellation_rate,
    event_date,
    flight_counts,
    has_non_empty_route,
    has_non_null_route,
    is_cancelled,
    schedule_time,
    summed_flight_counts,
)
from windsock.functions.means import percentage
from windsock.functions.times import HOUR, MINUTE, floor_timestamp, shift_timestamp
from windsock.operators.graph import find_shortest_paths
from windsock.operators.picks import get_last_per_key
from windsock.schemas import FLIGHT_COLUMNS
from windsock.sources.scratch import materialize


def latest_status(flights: DataFrame) -> DataFrame:
    """Return the most recently fetched row per flight number, route and scheduled time."""
    output_columns = [name for name in FLIGHT_COLUMNS if name != "queried_airport"]
    keys = ["flight_number", *ROUTE_COLUMNS, "scheduled_time"]
    projected = flights.select(
        "id", *output_columns, schedule_time().alias("scheduled_time")
    )
    latest = get_last_per_key(projected, keys, ["fetched_at", "id"])
    return latest.orderBy(*map(asc_nulls_last, keys)).select(*output_columns)


def route_summary(flights: DataFrame) -> DataFrame:
    """Compute the flight count, cancellation count and cancellation rate per directed route."""
    counts = flights.groupBy(*ROUTE_COLUMNS).agg(*flight_counts())
    return counts.select("*", cancellation_rate()).orderBy(
        *map(asc_nulls_last, ROUTE_COLUMNS)
    )


def upcoming_departures_and_arrivals(
    flights: DataFrame, look_ahead: timedelta = 12 * HOUR, with_cancelled: bool = False
) -> DataFrame:
    """Return flights due within `look_ahead` of their fetch minute, with inclusive bounds."""
    filtered = flights if with_cancelled else flights.filter(~is_cancelled())
    with_window = filtered.select(
        "id",
        "flight_number",
        "airline",
        *ROUTE_COLUMNS,
        "status",
        schedule_time().alias("scheduled_time"),
        floor_timestamp("fetched_at", MINUTE).alias("window_start"),
    )
    return with_window.filter(
        col("scheduled_time").between(
            col("window_start"), shift_timestamp("window_start", look_ahead)
        )
    )


def airline_reliability(flights: DataFrame) -> DataFrame:
    """Roll up cancellation rates and active days by airline and route, by airline, and overall."""
    keys = ["airline", *ROUTE_COLUMNS]
    grain = (
        when(grouping("airline") == 1, "all")
        .when(grouping("origin_iata") == 1, "airline")
        .otherwise("route")
    )
    totals = (
        _count_daily_route_flights(flights.fillna({"airline": ""}), "airline")
        .groupingSets([keys, ["airline"], []], *keys)
        .agg(
            grain.alias("grain"),
            *summed_flight_counts(),
            count_distinct("full_date").alias("active_days"),
        )
    )
    return totals.select(
        "grain",
        *keys,
        "total_flights",
        "cancelled_flights",
        cancellation_rate(),
        "active_days",
    )


def cancellation_trend(flights: DataFrame) -> DataFrame:
    """Compute daily counts and the trailing 7-calendar-day cancellation rate per route."""
    window_7d = (
        Window.partitionBy(*ROUTE_COLUMNS)
        .orderBy(unix_date("full_date"))
        .rangeBetween(-6, 0)
    )
    return (
        _count_daily_route_flights(flights)
        .withColumn("total_7d", F.sum("total_flights").over(window_7d))
        .withColumn("cancelled_7d", F.sum("cancelled_flights").over(window_7d))
        .withColumn("rate_7d_pct", percentage("cancelled_7d", "total_7d"))
    )


def airport_traffic(flights: DataFrame) -> DataFrame:
    """Count outbound flights, inbound flights and destinations served per airport and event date."""
    unpivoted = _count_daily_route_flights(flights).selectExpr(
        "stack(2, true, origin_iata, false, destination_iata) AS (outbound, iata_code)",
        "full_date",
        "total_flights - cancelled_flights AS scheduled",
        "cancelled_flights AS cancelled",
    )
    return unpivoted.groupBy("iata_code", "full_date").agg(
        expr("sum(if(outbound, scheduled, 0)) AS outbound_scheduled"),
        expr("sum(if(outbound, cancelled, 0)) AS outbound_cancelled"),
        expr("sum(if(outbound, 0, scheduled)) AS inbound_scheduled"),
        expr("sum(if(outbound, 0, cancelled)) AS inbound_cancelled"),
        expr("count_if(outbound AND scheduled > 0) AS destinations"),
    )


def legs_from_hub(flights: DataFrame) -> DataFrame:
    """Find the minimum number of legs from the busiest origin to each airport; null if unreachable.

    Paths exclude routes on which every flight is cancelled.
    """
    counts = (
        flights.filter(has_non_empty_route())
        .groupBy(*ROUTE_COLUMNS)
        .agg(*flight_counts())
    )
    routes = materialize(counts, "routes")
    departures = routes.groupBy("origin_iata").agg(
        F.sum("total_flights").alias("flights")
    )
    busiest_origin = departures.orderBy(desc("flights"), "origin_iata").limit(1)
    active_routes = routes.filter("cancelled_flights < total_flights")
    shortest_paths = find_shortest_paths(
        active_routes.selectExpr("origin_iata AS source", "destination_iata AS target"),
        busiest_origin.selectExpr("origin_iata AS node"),
    )
    hub = shortest_paths.filter("hops = 0").select("node").scalar()
    airports = routes.select(explode(array(*ROUTE_COLUMNS)).alias("node")).distinct()
    return airports.join(shortest_paths, "node", "left").select(
        col("node").alias("iata_code"),
        hub.alias("hub_iata"),
        col("hops").alias("legs"),
        col("previous").alias("previous_iata"),
    )


def _count_daily_route_flights(flights: DataFrame, *keys: str) -> DataFrame:
    with_route = flights.filter(has_non_null_route())
    return with_route.groupBy(
        *keys, *ROUTE_COLUMNS, event_date().alias("full_date")
    ).agg(*flight_counts())
