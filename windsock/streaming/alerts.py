"""Streaming jobs that generate weather alerts and flag the affected departures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.streaming import StreamingQuery

from windsock.feeds.flights import with_origin_city
from windsock.feeds.weather import with_event_date
from windsock.functions.times import HOUR, shift_timestamp, utc_date, utc_hour
from windsock.operators.alerts import DEFAULT_RULES, AlertRule, generate_alerts
from windsock.operators.frames import cached, run_concurrently
from windsock.operators.joins import lookup_join
from windsock.operators.merge import find_new_rows
from windsock.schemas import ALERT_COLUMNS, TableSpec
from windsock.sources.stores import Staging
from windsock.sources.tables import AppendTable, Batch
from windsock.streaming.runner import StreamRun

_DEPARTURE_COLUMNS = {
    "flight_id": "bigint",
    "origin_iata": "string",
    "city": "string",
    "scheduled_departure": "timestamp",
}
_ALERT_TOTAL_COLUMNS = {
    "alert_type": "string",
    "alert_count": "bigint",
    "first_alert_at": "timestamp",
}
_HOUR_KEY = ("city", "departure_hour", "event_date")

WATCHED_DEPARTURES = TableSpec(
    "watched_departures",
    {**_DEPARTURE_COLUMNS, "departure_hour": "timestamp", "event_date": "date"},
    key=("flight_id",),
    partition_by="event_date",
)
ALERTED_HOURS = TableSpec(
    "alerted_hours",
    {
        "city": "string",
        "departure_hour": "timestamp",
        **_ALERT_TOTAL_COLUMNS,
        "event_date": "date",
    },
    partition_by="event_date",
)
FLIGHTS_UNDER_ALERT = TableSpec(
    "flights_under_alert",
    {**_DEPARTURE_COLUMNS, **_ALERT_TOTAL_COLUMNS, "event_date": "date"},
    key=("flight_id", "alert_type"),
    partition_by="event_date",
)


def append_alerts(
    readings: DataFrame,
    table: AppendTable,
    run: StreamRun,
    rules: Sequence[AlertRule] = DEFAULT_RULES,
) -> StreamingQuery:
    """Append one alert per rule a staged reading triggers, including duplicate or late readings."""
    alerts = generate_alerts(
        readings.withColumnRenamed("id", "reading_id"), rules
    ).select(*ALERT_COLUMNS)
    return run.start(with_event_date(alerts), table.append)


def flag_flights_under_alert(
    flights: DataFrame,
    readings: DataFrame,
    airports: DataFrame,
    staging: Staging,
    run: StreamRun,
    rules: Sequence[AlertRule] = DEFAULT_RULES,
) -> StreamingQuery:
    """Incrementally update `FLIGHTS_UNDER_ALERT` from the flight and reading streams.

    An alert affects departures from its city in the same clock hour and the next. Either side may
    arrive first and lateness is unbounded, so a stream-stream join would need unbounded state.
    Instead, both sides are stored by departure date, with alerts aggregated to hourly counts, and
    each micro-batch recomputes the join for the affected dates only. Duplicate flights are
    expected, since staging re-emits them whenever it rewrites their date partition.
    """
    departures_table = staging.append_table(WATCHED_DEPARTURES)
    alerts_table = staging.append_table(ALERTED_HOURS)
    flagged_table = staging.upsert_table(FLIGHTS_UNDER_ALERT)
    events = _get_departures(flights, airports).unionByName(
        _get_alerted_hours(readings, rules), allowMissingColumns=True
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            dates = flagged_table.partitions_of(batch_df)
            departures = batch_df.filter("alert_type IS NULL").distinct()
            new_departures = find_new_rows(
                departures_table.read(dates), departures, departures_table.spec.key
            )
            run_concurrently(
                batch_df.sparkSession,
                lambda: departures_table.append(new_departures, batch),
                lambda: alerts_table.append(
                    _aggregate_alerts(batch_df.filter("alert_type IS NOT NULL")), batch
                ),
            )
        alerts = _aggregate_alerts(alerts_table.read(dates))
        affected_flights = lookup_join(
            departures_table.read(dates), alerts, _HOUR_KEY, "inner"
        )
        flagged_table.update(lambda _: affected_flights, dates, batch)

    return run.start(
        events.withColumn("event_date", utc_date("departure_hour")), process_batch
    )


def _get_departures(flights: DataFrame, airports: DataFrame) -> DataFrame:
    flights_with_city = with_origin_city(
        flights.withColumnRenamed("id", "flight_id"), airports
    )
    return flights_with_city.dropna(subset=["city", "scheduled_departure"]).select(
        *_DEPARTURE_COLUMNS, utc_hour("scheduled_departure").alias("departure_hour")
    )


def _get_alerted_hours(readings: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    hour = utc_hour("event_timestamp")
    return generate_alerts(readings, rules).select(
        "city",
        explode(array(hour, shift_timestamp(hour, HOUR))).alias("departure_hour"),
        "alert_type",
        lit(1).alias("alert_count"),
        col("event_timestamp").alias("first_alert_at"),
    )


def _aggregate_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy(*_HOUR_KEY, "alert_type").agg(
        F.sum("alert_count").alias("alert_count"),
        F.min("first_alert_at").alias("first_alert_at"),
    )
