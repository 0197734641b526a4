"""Run a job from the command line or a scheduler: `python -m windsock JOB --help`.

Each function decorated with `@job` is a subcommand whose keyword-only parameters become options.
"""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from windsock.feeds.weather import store_windows
from windsock.functions.times import HOUR
from windsock.models import cancellation_risk
from windsock.models import queries as model_queries
from windsock.operators.alerts import DEFAULT_RULES, AlertRule
from windsock.operators.summaries import windowed_weather
from windsock.plans import database_sync, end_to_end, publish, restatement
from windsock.plans import queries as load_queries
from windsock.plans import staging as staging_jobs
from windsock.plans import warehouse as warehouse_jobs
from windsock.quality import queries as quality_queries
from windsock.quality.star_schema import check_integrity
from windsock.reports import queries as report_queries
from windsock.reports.operations import with_departure_weather
from windsock.schemas import INPUT_SCHEMAS
from windsock.session import create_session
from windsock.sources.inputs import read_files, read_input, stream_files
from windsock.sources.jdbc import Database
from windsock.sources.stores import Staging, Warehouse
from windsock.sources.tables import AppendTable
from windsock.sources.topics import open_topic
from windsock.streaming import alerts, boards, consumers, producers, windows
from windsock.streaming import queries as stream_queries
from windsock.streaming.runner import StreamRun

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        stream_queries,
        load_queries,
        report_queries,
        quality_queries,
        model_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
JOBS: dict[str, Callable[..., None]] = {}


def seconds(text: str) -> timedelta:
    """Parse a duration in seconds."""
    return timedelta(seconds=float(text))


def instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def json_file(path: str) -> object:
    """Read and parse a local JSON file."""
    return json.loads(Path(path).read_text(encoding="utf-8"))


def rules_file(path: str) -> list[AlertRule]:
    """Load alert rules from a local JSON file containing an array of objects."""
    return [AlertRule(**rule) for rule in json_file(path)]


_OPTIONS = {
    "responses": (str, "Parquet file or folder of landed API responses"),
    "cities": (str, "Parquet list of tracked cities and their coordinates"),
    "airports": (str, "Parquet list of tracked airports and their cities"),
    "routes": (str, "Parquet list of tracked routes"),
    "topic": (str, "kafka://HOST:PORT/NAME, or a folder that stands in for a topic"),
    "staging": (str, "root folder of the staging tables"),
    "warehouse": (str, "root folder of the star schema"),
    "checkpoint": (str, "shared folder in which this job alone keeps its progress"),
    "every": (
        seconds,
        "keep running, with a batch this often (seconds); else stop when caught up",
    ),
    "length": (seconds, "window length in seconds"),
    "slide": (seconds, "seconds between the starts of overlapping windows"),
    "allowed_delay": (seconds, "seconds by which a reading may be late"),
    "days_back": (int, "days of history to keep before each fetch"),
    "run_date": (
        date.fromisoformat,
        "ISO date of the run; dates over a week older are settled",
    ),
    "target_bytes": (int, "size in bytes that merged files should come near"),
    "rules": (rules_file, "JSON list of alert_type, measure, comparison and threshold"),
    "model": (str, "folder of the stored model"),
    "until": (instant, "ISO date or time before which flights are learnt from"),
    "since": (instant, "ISO date or time from which flights are scored"),
    "url": (str, "JDBC URL of the database"),
    "table": (str, "name of the database table"),
    "properties": (
        json_file,
        "JSON file of connection properties, such as user and password",
    ),
    "keep_versions": (int, "number of recent versions that must stay readable"),
    "name": (str, "name of the query; the README lists them"),
    "data": (str, "folder that holds each input as NAME.parquet"),
    "output": (
        str,
        "new folder for the result as Parquet; else the first rows are printed",
    ),
}
_OPENERS = {"topic": open_topic, "staging": Staging, "warehouse": Warehouse}


def job(function: Callable[..., None]) -> Callable[..., None]:
    """Register `function` as a CLI subcommand."""
    JOBS[function.__name__.replace("_", "-")] = function
    return function


@job
def publish_weather(
    spark, *, responses, cities, topic, staging, checkpoint, every=None
):
    """Parse raw weather responses and publish the readings to the weather topic."""
    producers.publish_weather(
        stream_files(spark, responses, INPUT_SCHEMAS["weather_responses"]),
        read_files(spark, cities, INPUT_SCHEMAS["tracked_cities"]),
        topic,
        staging,
        StreamRun(checkpoint, every),
    ).awaitTermination()


@job
def publish_flights(
    spark, *, responses, airports, routes, topic, staging, checkpoint, every=None
):
    """Record API usage for raw flight responses and publish the flights to the flight topic."""
    producers.publish_flights(
        stream_files(spark, responses, INPUT_SCHEMAS["flight_responses"]),
        read_files(spark, airports, INPUT_SCHEMAS["tracked_airports"]),
        read_files(spark, routes, INPUT_SCHEMAS["tracked_routes"]),
        topic,
        staging,
        StreamRun(checkpoint, every),
    ).awaitTermination()


@job
def meter_usage(spark, *, responses, staging, checkpoint, every=None):
    """Count API requests and billing units for flight responses not metered by another job."""
    responses_df = stream_files(spark, responses, INPUT_SCHEMAS["flight_responses"])
    producers.meter_usage(
        responses_df, staging, StreamRun(checkpoint, every)
    ).awaitTermination()


@job
def ingest_weather(spark, *, topic, staging, checkpoint, every=None):
    """Append readings from the weather topic to staging."""
    quarantine = staging.rejected_messages("weather")
    run = StreamRun(checkpoint, every)
    consumers.ingest_weather(
        topic, staging.weather_raw, quarantine, run
    ).awaitTermination()


@job
def ingest_flights(spark, *, topic, staging, checkpoint, every=None):
    """Upsert observations from the flight topic into staging."""
    quarantine = staging.rejected_messages("flight")
    run = StreamRun(checkpoint, every)
    consumers.ingest_flights(
        topic, staging.flight_raw, quarantine, run
    ).awaitTermination()


@job
def refresh_weather(spark, *, staging, warehouse):
    """Run the hourly weather load."""
    warehouse_jobs.refresh_weather(staging.weather_raw, warehouse)


@job
def refresh_flights(spark, *, staging, warehouse):
    """Run the hourly flight load."""
    warehouse_jobs.refresh_flights(staging.flight_raw, warehouse)


@job
def run_weather_feed(spark, *, responses, cities, staging, warehouse, checkpoint):
    """Run the weather pipeline end to end, from new responses to the warehouse."""
    responses_df = stream_files(spark, responses, INPUT_SCHEMAS["weather_responses"])
    cities_df = read_files(spark, cities, INPUT_SCHEMAS["tracked_cities"])
    end_to_end.run_weather_feed(responses_df, cities_df, staging, warehouse, checkpoint)


@job
def run_flight_feed(
    spark, *, responses, airports, routes, staging, warehouse, checkpoint
):
    """Run the flight pipeline end to end, from new responses to the warehouse."""
    end_to_end.run_flight_feed(
        stream_files(spark, responses, INPUT_SCHEMAS["flight_responses"]),
        read_files(spark, airports, INPUT_SCHEMAS["tracked_airports"]),
        read_files(spark, routes, INPUT_SCHEMAS["tracked_routes"]),
        staging,
        warehouse,
        checkpoint,
    )


@job
def restate_weather(spark, *, topic, staging, warehouse, checkpoint, output=None):
    """Ingest and load pending readings, and report the hours that changed."""
    write_report = partial(_emit, output=output)
    restatement.restate_weather(topic, staging, warehouse, checkpoint, write_report)


@job
def restate_flights(spark, *, topic, staging, warehouse, checkpoint, output=None):
    """Ingest and load pending flight observations, and report the fact rows that changed."""
    write_report = partial(_emit, output=output)
    restatement.restate_flights(topic, staging, warehouse, checkpoint, write_report)


@job
def backfill(spark, *, responses, cities, staging, days_back=7):
    """Backfill staging with historical readings from raw archive responses."""
    responses_df = read_files(spark, responses, INPUT_SCHEMAS["weather_responses"])
    cities_df = read_files(spark, cities, INPUT_SCHEMAS["tracked_cities"])
    staging_jobs.load_backfill(responses_df, cities_df, staging, days_back)


@job
def import_staging(spark, *, data, staging):
    """Import exported readings, flights and usage counters. Run before the feeds first start."""
    staging_jobs.import_readings(
        read_input(spark, data, "weather_raw"), staging.weather_raw
    )
    staging_jobs.import_flights(
        read_input(spark, data, "flight_raw"), staging.flight_raw
    )
    usage_df = read_input(spark, data, "api_usage_tracker")
    staging_jobs.import_usage(usage_df, staging.api_usage_tracker)


@job
def compact_weather(spark, *, staging):
    """Refresh the deduplicated readings table."""
    compacted_table = staging.upsert_table(staging_jobs.COMPACTED_READINGS)
    changes = staging.weather_raw.changes_for(compacted_table)
    staging_jobs.compact_readings(changes.after(), compacted_table, changes.batch)


@job
def merge_small_files(
    spark, *, staging, run_date, target_bytes=staging_jobs.TARGET_FILE_BYTES
):
    """Compact small files in all append-only date partitions older than the backfill window."""
    for table in (
        staging.weather_raw,
        staging.weather_alerts,
        *_get_stream_log_tables(staging),
    ):
        staging_jobs.compact_small_files(table, run_date, target_bytes)


@job
def replay_weather(spark, *, staging, topic):
    """Republish the staged readings to a topic."""
    staging_jobs.replay_readings(staging.weather_raw.read(), topic)


@job
def fill_windows(spark, *, staging, length=HOUR, slide=None):
    """Backfill the window aggregates from staged readings."""
    aggregates_df = windowed_weather(staging.weather_raw.read(), length, slide)
    store_windows(aggregates_df, staging.weather_aggregates)


@job
def maintain_windows(
    spark, *, topic, staging, checkpoint, length=HOUR, slide=None, every=None
):
    """Incrementally update the window aggregates from the weather topic."""
    run = StreamRun(checkpoint, every)
    windows.maintain_windows(topic, staging, run, length, slide).awaitTermination()


@job
def close_windows(
    spark,
    *,
    topic,
    staging,
    checkpoint,
    length=HOUR,
    allowed_delay=2 * HOUR,
    every=None,
):
    """Append each weather window once it closes, and store late readings separately."""
    windows.close_windows(
        topic, staging, StreamRun(checkpoint, every), length, allowed_delay
    )


@job
def raise_alerts(spark, *, staging, checkpoint, rules=DEFAULT_RULES, every=None):
    """Append an alert for each staged reading that triggers an alert rule."""
    readings_df = stream_files(
        spark, staging.weather_raw.path, INPUT_SCHEMAS["weather_raw"]
    )
    run = StreamRun(checkpoint, every)
    alerts.append_alerts(
        readings_df, staging.weather_alerts, run, rules
    ).awaitTermination()


@job
def flag_flights(
    spark, *, airports, staging, checkpoint, rules=DEFAULT_RULES, every=None
):
    """Maintain the table of departures affected by a weather alert."""
    alerts.flag_flights_under_alert(
        stream_files(spark, staging.flight_raw.path, INPUT_SCHEMAS["flight_raw"]),
        stream_files(spark, staging.weather_raw.path, INPUT_SCHEMAS["weather_raw"]),
        read_files(spark, airports, INPUT_SCHEMAS["tracked_airports"]),
        staging,
        StreamRun(checkpoint, every),
        rules,
    ).awaitTermination()


@job
def current_conditions(spark, *, topic, staging, checkpoint, every=None):
    """Maintain the latest reading per city from the weather topic."""
    run = StreamRun(checkpoint, every)
    boards.maintain_current_conditions(topic, staging, run).awaitTermination()


@job
def route_cancellations(spark, *, topic, staging, checkpoint, every=None):
    """Maintain the cancellation rate per route from the flight topic."""
    run = StreamRun(checkpoint, every)
    boards.maintain_route_cancellations(topic, staging, run).awaitTermination()


@job
def train_risk_model(spark, *, airports, staging, until, model):
    """Train and save the cancellation risk model using departures scheduled before `--until`."""
    training_df = staging.flight_raw.read().filter(col("scheduled_departure") < until)
    cancellation_risk.train(_with_weather(training_df, airports, staging), model)


@job
def score_flights(spark, *, airports, staging, since, model, output=None):
    """Score departures scheduled at or after `--since` with a saved risk model."""
    scoring_df = staging.flight_raw.read().filter(col("scheduled_departure") >= since)
    _emit(
        cancellation_risk.score(_with_weather(scoring_df, airports, staging), model),
        output,
    )


@job
def publish_catalog(spark, *, staging, warehouse):
    """Register the latest table versions and the views in the session catalog."""
    publish.publish(staging, warehouse)


@job
def export_flights(spark, *, staging, url, table="flight_raw", properties=None):
    """Sync the staged flights to a database table over JDBC."""
    publish.export_flights(
        staging.flight_raw.read(), Database(spark, url, properties or {}), table
    )


@job
def sync_database(spark, *, staging, warehouse, url, properties=None):
    """Sync the star schema, readings and usage counters to a database over JDBC."""
    database_sync.sync(staging, warehouse, Database(spark, url, properties or {}))


@job
def audit(spark, *, staging, warehouse):
    """Validate stored keys and totals after a refresh, and fail on any violation."""
    checks_df = check_integrity(staging, warehouse)
    if failed_checks := checks_df.filter("violations > 0").collect():
        raise SystemExit(
            "\n".join(
                "{}: {} has {} violations".format(*check) for check in failed_checks
            )
        )


@job
def list_superseded(spark, *, staging, warehouse, keep_versions=24):
    """Print glob patterns for superseded data files that a retention job may delete."""
    derived_specs = (
        staging_jobs.COMPACTED_READINGS,
        windows.WINDOW_PARTIALS,
        windows.OPEN_WINDOWS,
        alerts.FLIGHTS_UNDER_ALERT,
        boards.CURRENT_CONDITIONS,
        boards.COUNTED_FLIGHTS,
        boards.ROUTE_CANCELLATIONS,
    )
    published_tables = (*staging.published_tables(), *warehouse.published_tables())
    for table in (
        *published_tables,
        *map(staging.upsert_table, derived_specs),
        *_get_stream_log_tables(staging),
    ):
        for pattern in table.superseded(keep_versions):
            print(pattern)


@job
def query(spark, *, name, data, output=None):
    """Run a named query against a data directory."""
    if name not in QUERIES:
        raise SystemExit(
            f"Unknown query {name!r}. Choose from: {', '.join(sorted(QUERIES))}"
        )
    _emit(QUERIES[name](spark, data), output)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    options = vars(_build_parser().parse_args(argv))
    name = options.pop("job")
    spark = SparkSession.getActiveSession() or create_session(f"windsock {name}")
    for option in options.keys() & _OPENERS.keys():
        options[option] = _OPENERS[option](spark, options[option])
    JOBS[name](spark, **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "windsock", description="Weather and flight feeds on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, function in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in inspect.signature(function).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                converter, help_text = _OPTIONS[parameter.name]
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    type=converter,
                    required=parameter.default is parameter.empty,
                    default=parameter.default,
                    help=help_text,
                )
    return parser


def _get_stream_log_tables(staging: Staging) -> list[AppendTable]:
    """Return the unpublished, date-partitioned append-only tables written by streaming jobs."""
    specs = (windows.CLOSED_WINDOWS, alerts.WATCHED_DEPARTURES, alerts.ALERTED_HOURS)
    return [*map(staging.append_table, specs), *producers.list_seen_tables(staging)]


def _with_weather(flights_df: DataFrame, airports: str, staging: Staging) -> DataFrame:
    airports_df = read_files(staging.spark, airports, INPUT_SCHEMAS["tracked_airports"])
    projected_df = flights_df.select(*INPUT_SCHEMAS["flight_raw"])
    return with_departure_weather(projected_df, airports_df, staging.weather_raw.read())


def _emit(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)
