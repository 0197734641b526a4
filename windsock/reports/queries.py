"""Entry points that run each report on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windsock.reports import flights, operations, sightings, usage, weather
from windsock.sources.inputs import read_input, read_inputs


def hourly_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize weather per city and hour for trend charts."""
    return weather.hourly_summary(read_input(spark, data_dir, "weather_raw"))


def daily_climate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the temperature range and weather averages per city and day."""
    return weather.daily_summary(read_input(spark, data_dir, "weather_raw"))


def latest_weather_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading per city for a current-conditions card."""
    return weather.latest_by_city(read_input(spark, data_dir, "weather_raw"))


def city_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cities by all-time mean temperature and wind speed."""
    return weather.city_benchmarks(read_input(spark, data_dir, "weather_raw"))


def city_daily_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by daily mean temperature and include the day-over-day change."""
    return weather.daily_ranking(read_input(spark, data_dir, "weather_raw"))


def approx_city_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate temperature and wind speed percentiles per city to help set alert thresholds."""
    return weather.city_percentiles(read_input(spark, data_dir, "weather_raw"))


def weather_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize heat, frost and high-wind alerts into one row per episode."""
    return weather.alert_episodes(read_input(spark, data_dir, "weather_raw"))


def latest_flight_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently fetched status of each flight for the status board."""
    return flights.latest_status(read_input(spark, data_dir, "flight_raw"))


def flight_route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cancellation rate per directed route for a reliability chart."""
    return flights.route_summary(read_input(spark, data_dir, "flight_raw"))


def upcoming_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-cancelled flights scheduled within 12 hours after their fetch time."""
    return flights.upcoming_departures_and_arrivals(
        read_input(spark, data_dir, "flight_raw")
    )


def airline_reliability_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cancellation rates by airline and route, with airline subtotals and a grand total."""
    return flights.airline_reliability(read_input(spark, data_dir, "flight_raw"))


def route_cancellation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 7-day cancellation rate per route."""
    return flights.cancellation_trend(read_input(spark, data_dir, "flight_raw"))


def airport_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily outbound and inbound flights and cancellations per airport."""
    return flights.airport_traffic(read_input(spark, data_dir, "flight_raw"))


def route_legs_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum number of legs from the busiest hub to each airport; null if unreachable."""
    return flights.legs_from_hub(read_input(spark, data_dir, "flight_raw"))


def flight_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each flight's status history from the flight topic."""
    return sightings.status_history(read_input(spark, data_dir, "flight_messages"))


def approx_distinct_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct flights observed, to measure polling redundancy."""
    return sightings.estimate_distinct_flights(
        read_input(spark, data_dir, "flight_messages")
    )


def api_usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily API request and unit counts, newest first, for a feed-health card."""
    return usage.usage_summary(read_input(spark, data_dir, "api_usage_tracker"))


def api_quota_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare month-to-date API usage with the quota, to warn before requests are rejected."""
    return usage.quota_burn(
        *read_inputs(spark, data_dir, "api_usage_tracker", "flight_responses")
    )


def flight_board_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the billed units dropped by the endpoint and route filters per airport and day."""
    return usage.board_yield(
        *read_inputs(spark, data_dir, "flight_responses", "tracked_routes")
    )


def untracked_route_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank untracked routes to help decide which are worth tracking."""
    responses, routes = read_inputs(
        spark, data_dir, "flight_responses", "tracked_routes"
    )
    return usage.untracked_routes(responses, routes)


def daily_operations_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join weather, flight and API usage metrics by date."""
    inputs = read_inputs(
        spark, data_dir, "weather_raw", "flight_raw", "api_usage_tracker"
    )
    return operations.daily_overview(*inputs)


def departure_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each departure to the latest reading at its origin within the preceding three hours."""
    inputs = read_inputs(
        spark, data_dir, "flight_raw", "tracked_airports", "weather_raw"
    )
    return operations.with_departure_weather(*inputs).selectExpr(
        "id AS flight_id",
        "origin_iata",
        "scheduled_departure",
        "status",
        "city",
        "observed_at",
        "temperature",
        "windspeed",
        "weathercode",
    )


def cancellations_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cancellation rates by weather conditions at the origin."""
    inputs = read_inputs(
        spark, data_dir, "flight_raw", "tracked_airports", "weather_raw"
    )
    return operations.cancellations_by_weather(*inputs)
