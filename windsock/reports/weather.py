"""Reports over staged weather readings. Duplicates are counted, and days and hours are in UTC."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    date_diff,
    desc_nulls_first,
    lag,
    percentile_approx,
    when,
)

from windsock.functions.means import exact_difference, exact_mean
from windsock.functions.times import MINUTE
from windsock.operators.alerts import DEFAULT_RULES, AlertRule, generate_alerts
from windsock.operators.picks import get_last_per_key
from windsock.operators.ranking import rank_descending
from windsock.operators.sequences import sessionize_events
from windsock.operators.summaries import daily_weather, hourly_weather
from windsock.schemas import MEASURE_COLUMNS


def hourly_summary(readings: DataFrame) -> DataFrame:
    """Compute hourly means, max wind speed, most frequent weather code and reading count per city."""
    return hourly_weather(readings).orderBy("city", "hour")


def daily_summary(readings: DataFrame) -> DataFrame:
    """Compute daily min, max and mean temperature and mean wind speed per city."""
    return daily_weather(readings).orderBy("city", "day")


def latest_by_city(readings: DataFrame) -> DataFrame:
    """Return the latest reading per city, keeping nulls and breaking ties by latest arrival."""
    output_columns = ["city", *MEASURE_COLUMNS, "event_timestamp"]
    latest = get_last_per_key(
        readings.select("id", *output_columns), ["city"], ["event_timestamp", "id"]
    )
    return latest.select(*output_columns).orderBy("city")


def city_benchmarks(readings: DataFrame) -> DataFrame:
    """Compute all-time means per city, ordered by descending temperature with nulls first."""
    city_stats = readings.groupBy("city").agg(
        exact_mean("temperature").alias("overall_avg_temperature"),
        exact_mean("windspeed").alias("overall_avg_windspeed"),
        count("*").alias("total_readings"),
    )
    return city_stats.orderBy(desc_nulls_first("overall_avg_temperature"), "city")


def daily_ranking(readings: DataFrame) -> DataFrame:
    """Rank cities by daily mean temperature and include the day-over-day change."""
    with_temperature = readings.filter(col("temperature").isNotNull())
    daily_means = daily_weather(with_temperature).select(
        "city", "day", "avg_temperature"
    )
    city_window = Window.partitionBy("city").orderBy("day")
    is_consecutive_day = date_diff("day", lag("day").over(city_window)) == 1
    change = exact_difference(
        col("avg_temperature"), lag("avg_temperature").over(city_window)
    )
    return rank_descending(daily_means, "day", "avg_temperature").select(
        *daily_means.columns,
        col("rank").alias("warmth_rank"),
        col("group_size").alias("cities_ranked"),
        when(is_consecutive_day, change).alias("change_from_previous"),
    )


def city_percentiles(readings: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate temperature and wind percentiles per city using mergeable, bounded-size sketches.

    Each estimate is a value observed in that city, with relative rank error at most `rank_error`.
    """
    accuracy = round(1 / rank_error)
    percentiles = readings.groupBy("city").agg(
        count("temperature").alias("temperature_count"),
        count("windspeed").alias("windspeed_count"),
        percentile_approx("temperature", [0.05, 0.5, 0.95], accuracy).alias(
            "temperatures"
        ),
        percentile_approx("windspeed", 0.95, accuracy).alias("windspeed_p95"),
    )
    return percentiles.selectExpr(
        "city",
        "temperature_count",
        "windspeed_count",
        "temperatures[0] AS temperature_p05",
        "temperatures[1] AS temperature_p50",
        "temperatures[2] AS temperature_p95",
        "windspeed_p95",
    )


def alert_episodes(
    readings: DataFrame,
    rules: Sequence[AlertRule] = DEFAULT_RULES,
    max_gap: timedelta = 90 * MINUTE,
) -> DataFrame:
    """Sessionize alerts into episodes by city and type, so each weather event is reported once."""
    keys = ["city", "alert_type", "comparison"]
    alerts = generate_alerts(readings, rules)
    return sessionize_events(
        alerts, keys, "event_timestamp", "triggered_value", max_gap
    ).selectExpr(
        "city",
        "alert_type",
        "started_at",
        "ended_at",
        "events AS alert_count",
        "if(comparison = 'at most', lowest, highest) AS peak_value",
    )
