"""Reports that combine weather, flight and API usage data."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from windsock.feeds.flights import with_origin_city
from windsock.functions.flights import (
    cancellation_rate,
    event_date,
    flight_counts,
    has_non_null_route,
    is_cancelled,
    summed_flight_counts,
)
from windsock.functions.means import exact_mean
from windsock.functions.times import HOUR, is_weekend, utc_date, utc_hour
from windsock.operators.joins import as_of_join, lookup_join, prefilter_by_keys
from windsock.operators.summaries import hourly_weather


def daily_overview(
    readings: DataFrame, flights: DataFrame, usage: DataFrame
) -> DataFrame:
    """Join daily weather, flight and API usage metrics, keeping dates present in any input."""
    daily_weather = readings.groupBy(
        utc_date("event_timestamp").alias("full_date")
    ).agg(
        count("*").alias("readings"),
        count_distinct("city").alias("cities"),
        exact_mean("temperature").alias("avg_temperature"),
        F.max("windspeed").alias("max_windspeed"),
    )
    daily_flights = flights.groupBy(event_date().alias("full_date")).agg(
        count_if(has_non_null_route() & ~is_cancelled()).alias("scheduled_flights"),
        count_if(has_non_null_route() & is_cancelled()).alias("cancelled_flights"),
    )
    daily_usage = usage.groupBy(col("usage_date").alias("full_date")).agg(
        F.sum("request_count").alias("api_requests"),
        F.sum("unit_count").alias("api_units"),
    )
    joined = daily_weather.join(daily_flights, "full_date", "full").join(
        daily_usage, "full_date", "full"
    )
    count_columns = [
        "readings",
        "cities",
        *daily_flights.columns[1:],
        *daily_usage.columns[1:],
    ]
    return joined.fillna(0, count_columns).select(
        "full_date", is_weekend("full_date").alias("is_weekend"), *joined.columns[1:]
    )


def with_departure_weather(
    flights: DataFrame,
    airports: DataFrame,
    readings: DataFrame,
    max_age: timedelta = 3 * HOUR,
) -> DataFrame:
    """Join each flight to the latest reading at its origin as of its scheduled departure.

    Adds `city`, `observed_at`, `temperature`, `windspeed` and `weathercode`. The last four are null
    if the city has no reading within `max_age`. Flights without a departure time are dropped.
    """
    measures = ["temperature", "windspeed", "weathercode"]
    departures = with_origin_city(
        flights.filter("scheduled_departure IS NOT NULL"), airports
    )
    projected_readings = readings.select("city", "event_timestamp", "id", *measures)
    airport_readings = prefilter_by_keys(projected_readings, airports, "city")
    joined = as_of_join(
        departures,
        airport_readings,
        "city",
        "scheduled_departure",
        "event_timestamp",
        "id",
        max_age,
    )
    return joined.selectExpr(
        *departures.columns,
        "event.event_timestamp AS observed_at",
        *(f"event.{name}" for name in measures),
    )


def cancellations_by_weather(
    flights: DataFrame,
    airports: DataFrame,
    readings: DataFrame,
    wind_threshold: float = 60.0,
) -> DataFrame:
    """Compute cancellation rates by the weather at the origin during the departure hour.

    Groups by the most frequent weather code and whether max wind speed reached `wind_threshold`.
    """
    departures = (
        flights.filter("scheduled_departure IS NOT NULL")
        .groupBy("origin_iata", utc_hour("scheduled_departure").alias("hour"))
        .agg(*flight_counts())
    )
    conditions = hourly_weather(prefilter_by_keys(readings, airports, "city")).select(
        "city",
        "hour",
        "dominant_weathercode",
        (col("max_windspeed") >= wind_threshold).alias("high_wind"),
    )
    return (
        lookup_join(
            with_origin_city(departures, airports), conditions, ["city", "hour"]
        )
        .groupBy("dominant_weathercode", "high_wind")
        .agg(*summed_flight_counts())
        .select("*", cancellation_rate())
    )
