"""The seven dashboard views, defined in Spark SQL because a catalog can only persist SQL views.

`{staging}` is a placeholder for the namespace. Each view returns the same result as its counterpart
in `windsock.reports`. Filtering the daily view on `day` prunes the scan to that date's partition.
"""

from __future__ import annotations

from windsock.functions.flights import CANCELLED_STATUS
from windsock.functions.means import exact_mean_sql, percentage_sql

_HOUR = "timestamp_seconds(floor(unix_seconds(event_timestamp) / 3600) * 3600)"
_SCHEDULE_TIME = "coalesce(scheduled_departure, scheduled_arrival)"
_CANCELLED = f"count_if(status = '{CANCELLED_STATUS}')"

VIEWS = {
    "v_hourly_weather_summary": f"""
        SELECT city, {_HOUR} AS hour,
               {exact_mean_sql("temperature")} AS avg_temperature,
               {exact_mean_sql("windspeed")} AS avg_windspeed,
               max(windspeed) AS max_windspeed,
               mode(weathercode, true) AS dominant_weathercode,
               count(*) AS reading_count
        FROM {{staging}}.weather_raw
        GROUP BY ALL
        ORDER BY city, hour
    """,
    "v_daily_climate_summary": f"""
        SELECT city, event_date AS day,
               round(min(temperature), 2) AS min_temperature,
               round(max(temperature), 2) AS max_temperature,
               {exact_mean_sql("temperature")} AS avg_temperature,
               {exact_mean_sql("windspeed")} AS avg_windspeed
        FROM {{staging}}.weather_raw
        GROUP BY ALL
        ORDER BY city, day
    """,
    "v_latest_weather_by_city": """
        SELECT city, newest.temperature, newest.windspeed, newest.winddirection,
               newest.weathercode, newest.event_timestamp
        FROM (
            SELECT city, max(
                struct(event_timestamp, id, temperature, windspeed, winddirection, weathercode)
            ) AS newest
            FROM {staging}.weather_raw
            GROUP BY ALL
        )
        ORDER BY city
    """,
    "v_city_benchmarks": f"""
        SELECT city,
               {exact_mean_sql("temperature")} AS overall_avg_temperature,
               {exact_mean_sql("windspeed")} AS overall_avg_windspeed,
               count(*) AS total_readings
        FROM {{staging}}.weather_raw
        GROUP BY ALL
        ORDER BY overall_avg_temperature DESC NULLS FIRST, city
    """,
    "v_latest_flight_status": f"""
        SELECT flight_number, airline, origin_iata, destination_iata,
               scheduled_departure, scheduled_arrival, status, fetched_at
        FROM (
            SELECT *, row_number() OVER (
                PARTITION BY flight_number, origin_iata, destination_iata, {_SCHEDULE_TIME}
                ORDER BY fetched_at DESC, id DESC
            ) AS recency
            FROM {{staging}}.flight_raw
        )
        WHERE recency = 1
        ORDER BY flight_number NULLS LAST, origin_iata NULLS LAST, destination_iata NULLS LAST,
                 {_SCHEDULE_TIME} NULLS LAST
    """,
    "v_flight_route_summary": f"""
        SELECT origin_iata, destination_iata,
               count(*) AS total_flights,
               {_CANCELLED} AS cancelled_flights,
               {percentage_sql(_CANCELLED, "count(*)")} AS cancellation_rate_pct
        FROM {{staging}}.flight_raw
        GROUP BY ALL
        ORDER BY origin_iata NULLS LAST, destination_iata NULLS LAST
    """,
    "v_api_usage_summary": """
        SELECT * EXCEPT (id, updated_at)
        FROM {staging}.api_usage_tracker
        ORDER BY usage_date DESC, provider, endpoint
    """,
}
