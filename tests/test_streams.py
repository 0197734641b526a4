"""Test that streaming output is independent of batch boundaries, input order and restarts."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest

from tests.awkward import generate_edge_case_inputs
from tests.support import (
    assert_matches_sql,
    utc_timestamp,
    collect_multiset,
    flight_payload,
    write_input_file,
    make_message,
    stopping_before_commit_of,
    collect_tuples,
    weather_payload,
)
from windsock.feeds.messages import (
    FLIGHT_FIELDS,
    WEATHER_FIELDS,
    decode_unvalidated,
)
from windsock.functions.times import HOUR, parse_iso_timestamp
from windsock.plans import queries as loads
from windsock.plans.staging import import_flights, import_usage
from windsock.quality import queries as audits
from windsock.sources.inputs import input_path, read_input, read_inputs, stream_input
from windsock.sources.topics import FolderTopic
from windsock.streaming import alerts, boards, consumers, producers, queries, windows
from windsock.streaming.runner import StreamRun


class IncrementalInputs:
    """Test harness that writes selected inputs to a data directory in shuffled batches."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.dir = f"{base_dir}/data"
        self.run = StreamRun(f"{base_dir}/checkpoint")
        self.rows = generate_edge_case_inputs()
        for name in (
            "tracked_cities",
            "tracked_airports",
            "tracked_routes",
            "api_usage_tracker",
        ):
            self.land_whole(name)

    def land_whole(self, name):
        write_input_file(self.dir, name, self.rows[name])

    def read(self, name):
        return read_input(self.spark, self.dir, name)

    def stream(self, name):
        return stream_input(self.spark, self.dir, name)

    def topic(self, name):
        return FolderTopic(self.spark, input_path(self.dir, name))

    def drive(self, job, input_names, stop_at):
        """Run `job` after each of two input batches, interrupting and restarting the second run."""

        def run_to_completion():
            if streaming_query := job():
                streaming_query.awaitTermination()

        for batch_index in range(2):
            for name in input_names:
                shuffled = random.Random(0).sample(
                    self.rows[name], len(self.rows[name])
                )
                write_input_file(self.dir, name, shuffled[batch_index::2])
            if batch_index:
                with stopping_before_commit_of(stop_at):
                    run_to_completion()
            run_to_completion()

    def check(self, result_df, query):
        assert_matches_sql(result_df, query, self.dir)


@pytest.fixture
def feed(spark, tmp_path):
    return IncrementalInputs(spark, tmp_path)


def test_weather_producer(spark, feed, staging, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    cities_df = feed.read("tracked_cities")

    def start_job():
        responses_df = feed.stream("weather_responses")
        return producers.publish_weather(
            responses_df, cities_df, topic, staging, feed.run
        )

    feed.drive(start_job, ["weather_responses"], stop_at="seen_by_weather_producer")
    published_df = decode_unvalidated(topic.table.read(), WEATHER_FIELDS)
    parsed_df = published_df.withColumn(
        "event_timestamp", parse_iso_timestamp("timestamp")
    )
    feed.check(parsed_df, queries.weather_producer_feed)
    assert len(collect_multiset(topic.read(), "msg_offset")) == published_df.count()


def test_flight_producer(spark, feed, staging, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    lookup_dfs = read_inputs(spark, feed.dir, "tracked_airports", "tracked_routes")
    import_usage(feed.read("api_usage_tracker"), staging.api_usage_tracker)

    def start_job():
        responses_df = feed.stream("flight_responses")
        return producers.publish_flights(
            responses_df, *lookup_dfs, topic, staging, feed.run
        )

    feed.drive(start_job, ["flight_responses"], stop_at="topic")
    published_df = decode_unvalidated(topic.table.read(), FLIGHT_FIELDS)
    parsed_df = published_df.withColumn("fetched_at", parse_iso_timestamp("fetched_at"))
    feed.check(parsed_df, queries.flight_producer_feed)
    feed.check(staging.api_usage_tracker.read(), queries.api_usage_metering)


def test_metering_updates_only_affected_days(feed, staging):
    table = staging.api_usage_tracker
    import_usage(feed.read("api_usage_tracker"), table)

    def start_job():
        return producers.meter_usage(feed.stream("flight_responses"), staging, feed.run)

    feed.drive(start_job, ["flight_responses"], stop_at="seen_by_metering")
    feed.check(table.read(), queries.api_usage_metering)
    updated_at_by_id = dict(collect_tuples(table.read(), "id", "updated_at"))
    assert updated_at_by_id.pop(2) == utc_timestamp("01-01 12:00")
    assert all(
        updated_at not in (None, utc_timestamp("03-01 12:00"))
        for updated_at in updated_at_by_id.values()
    )
    assert {5, 9} < updated_at_by_id.keys() and len(
        updated_at_by_id
    ) + 1 == table.read().count()


@pytest.mark.parametrize("stop_at", ["flight_raw", "rejected_flight_messages"])
def test_flight_consumer(feed, staging, stop_at):
    table = staging.flight_raw
    quarantine = staging.rejected_messages("flight")
    feed.land_whole("flight_raw")
    import_flights(feed.read("flight_raw"), table)

    def start_job():
        return consumers.ingest_flights(
            feed.topic("flight_messages"), table, quarantine, feed.run
        )

    feed.drive(start_job, ["flight_messages"], stop_at)
    feed.check(table.read(), queries.flight_consumer_upsert)
    feed.check(quarantine.read(), audits.flight_message_quarantine)
    inserted_at_by_id = dict(collect_tuples(table.read(), "id", "inserted_at"))
    assert len(inserted_at_by_id) == table.read().count()
    assert all(
        inserted_at_by_id.pop(row["id"]) == row["inserted_at"]
        for row in feed.rows["flight_raw"]
    )
    assert inserted_at_by_id and None not in inserted_at_by_id.values()


def test_backlog_is_processed_in_multiple_micro_batches(spark, feed, staging):
    write_input_file(feed.dir, "flight_raw", [])
    for file_index in range(3):
        path = write_input_file(
            feed.dir, "flight_messages", feed.rows["flight_messages"][file_index::3]
        )
    topic = FolderTopic(spark, path, bytes_per_batch=1)
    quarantine = staging.rejected_messages("x")
    consumers.ingest_flights(
        topic, staging.flight_raw, quarantine, feed.run
    ).awaitTermination()
    assert staging.flight_raw.state().version == 3
    feed.check(staging.flight_raw.read(), queries.flight_consumer_upsert)
    assert spark.conf.get("spark.sql.inMemoryColumnarStorage.compressed") == "true"


def test_new_topic_upserts_flights_despite_lower_offsets(spark, staging, tmp_path):
    quarantine = staging.rejected_messages("flight")
    for name, offset, status in (("old", 900, "Expected"), ("new", 1, "Canceled")):
        messages = [
            make_message(offset, flight_payload(flight_number=name, status=status))
        ]
        topic = FolderTopic(
            spark, write_input_file(tmp_path / name, "flight_messages", messages)
        )
        run = StreamRun(f"{tmp_path}/{name}/checkpoint")
        consumers.ingest_flights(
            topic, staging.flight_raw, quarantine, run
        ).awaitTermination()
    assert collect_tuples(staging.flight_raw.read(), "flight_number", "status") == [
        ("old", "Canceled")
    ]


def test_route_cancellations(feed, staging):
    def start_job():
        return boards.maintain_route_cancellations(
            feed.topic("flight_messages"), staging, feed.run
        )

    feed.drive(start_job, ["flight_messages"], stop_at="route_cancellations")
    table = staging.upsert_table(boards.ROUTE_CANCELLATIONS)
    feed.check(table.read(), queries.stream_route_cancellations)


def test_alerts(feed, staging):
    def start_job():
        return alerts.append_alerts(
            feed.stream("weather_raw"), staging.weather_alerts, feed.run
        )

    feed.drive(start_job, ["weather_raw"], stop_at="weather_alerts")
    feed.check(staging.weather_alerts.read(), queries.stream_weather_alerts)
    assert staging.weather_alerts.read().filter("inserted_at IS NULL").isEmpty()


def test_flights_under_alert(feed, staging):
    def start_job():
        input_streams = feed.stream("flight_raw"), feed.stream("weather_raw")
        airports_df = feed.read("tracked_airports")
        return alerts.flag_flights_under_alert(
            *input_streams, airports_df, staging, feed.run
        )

    feed.drive(start_job, ["flight_raw", "weather_raw"], stop_at="flights_under_alert")
    table = staging.upsert_table(alerts.FLIGHTS_UNDER_ALERT)
    feed.check(table.read(), queries.stream_flights_under_alert)
    rows_before_replay = collect_multiset(table.read())
    feed.land_whole("flight_raw")
    start_job().awaitTermination()
    assert collect_multiset(table.read()) == rows_before_replay


def test_windowing_aggregates_or_rejects_every_reading(spark, feed, staging):
    offsets = iter(range(100))

    def publish(*readings):
        messages = [
            make_message(
                next(offsets),
                weather_payload(
                    timestamp=f"2026-03-08 {event_time}", temperature=temperature
                ),
                f"03-08 {publish_time}",
            )
            for event_time, publish_time, temperature in readings
        ]
        write_input_file(feed.dir, "weather_messages", messages)

    def run_job():
        topic = feed.topic("weather_messages")
        windows.close_windows(topic, staging, feed.run, allowed_delay=HOUR)

    publish(("01:10", "01:10", 1.0), ("00:10", "01:11", 9.0), ("20:00", "01:12", 9.0))
    run_job()
    publish(("01:50", "02:50", 1.01), ("04:05", "04:05", 5.0))
    with stopping_before_commit_of("untimely_readings"):
        run_job()
    run_job()
    publish(("01:55", "01:55", 9.0), ("02:59", "02:59", 9.0), ("03:00", "03:00", 3.0))
    publish(("05:10", "05:10", 6.0))
    run_job()

    closed_windows_df = staging.append_table(windows.CLOSED_WINDOWS).read()
    assert sorted(
        collect_tuples(
            closed_windows_df, "window_start", "avg_temperature", "reading_count"
        )
    ) == [
        (utc_timestamp("03-08 01:00"), 1.01, 2),
        (utc_timestamp("03-08 03:00"), 3.0, 1),
    ]
    rejected_df = staging.append_table(windows.UNTIMELY_READINGS).read()
    assert sorted(collect_tuples(rejected_df, "event_timestamp", "reason")) == [
        (utc_timestamp("03-08 00:10"), "overdue"),
        (utc_timestamp("03-08 01:55"), "window_closed"),
        (utc_timestamp("03-08 02:59"), "window_closed"),
        (utc_timestamp("03-08 20:00"), "premature"),
    ]
    publish(("05:11", "05:11", 6.0))
    run_job()
    open_windows_df = staging.upsert_table(windows.OPEN_WINDOWS).read()
    assert sorted(collect_tuples(open_windows_df, "window_start")) == [
        (utc_timestamp("03-08 04:00"),),
        (utc_timestamp("03-08 05:00"),),
    ]


def make_on_time_message(offset: int, city: str, event_time: str) -> dict:
    return make_message(
        offset, weather_payload(city=city, timestamp=f"2026-{event_time}"), event_time
    )


@pytest.mark.parametrize("bytes_per_batch", [1, None])
def test_backlog_batching_does_not_close_windows_early(
    spark, feed, staging, bytes_per_batch
):
    for offset, event_time in enumerate(
        ["03-08 09:00", "03-08 05:00", "03-07 20:00", "03-08 01:00"]
    ):
        path = write_input_file(
            feed.dir,
            "weather_messages",
            [make_on_time_message(offset, "Aru", event_time)],
        )
    windows.close_windows(FolderTopic(spark, path, bytes_per_batch), staging, feed.run)
    closed_windows = sorted(
        collect_tuples(
            staging.append_table(windows.CLOSED_WINDOWS).read(), "window_start"
        )
    )
    assert closed_windows == [
        (utc_timestamp("03-07 20:00"),),
        (utc_timestamp("03-08 01:00"),),
        (utc_timestamp("03-08 05:00"),),
    ]
    assert staging.append_table(windows.UNTIMELY_READINGS).read().isEmpty()
    assert (
        len(staging.upsert_table(windows.OPEN_WINDOWS).state().partition_versions) == 1
    )


@pytest.mark.parametrize(
    "ahead",
    [[("Aru", "09-01 10:00")], [("Bel", f"09-01 {hour}:00") for hour in range(10, 20)]],
)
def test_large_producer_clock_skew_does_not_close_windows(feed, staging, ahead):
    first_batch = [("Aru", "03-08 10:00"), ("Aru", "03-08 11:00"), *ahead]
    for batch in (first_batch, [("Aru", "03-08 10:30")]):
        write_input_file(
            feed.dir,
            "weather_messages",
            [
                make_on_time_message(offset, *reading)
                for offset, reading in enumerate(batch)
            ],
        )
        windows.close_windows(feed.topic("weather_messages"), staging, feed.run)
    for spec in (windows.CLOSED_WINDOWS, windows.UNTIMELY_READINGS):
        assert staging.append_table(spec).read().isEmpty()


def test_stream_with_trigger_interval_stays_active(feed, staging):
    table = staging.weather_raw
    quarantine = staging.rejected_messages("weather")
    write_input_file(feed.dir, "weather_messages", [])
    run = StreamRun(feed.run.checkpoint, timedelta(milliseconds=200))
    streaming_query = consumers.ingest_weather(
        feed.topic("weather_messages"), table, quarantine, run
    )
    try:
        streaming_query.processAllAvailable()
        write_input_file(
            feed.dir, "weather_messages", [make_message(1, weather_payload())]
        )
        streaming_query.processAllAvailable()
        assert streaming_query.isActive and collect_tuples(
            table.read(), "msg_offset"
        ) == [(1,)]
    finally:
        streaming_query.stop()
