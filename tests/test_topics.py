"""Tests for lossless replay through file-backed topics and conversion to and from Kafka records."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    input_file_name,
    length,
    spark_partition_id,
)

from tests.awkward import generate_edge_case_inputs
from tests.support import (
    utc_timestamp,
    collect_multiset,
    collect_dicts,
    create_df,
    collect_tuples,
)
from windsock.plans.queries import weather_topic_replay
from windsock.plans.staging import replay_readings
from windsock.reports.weather import latest_by_city
from windsock.schemas import CITY_COLUMNS, MEASURE_COLUMNS, READING_COLUMNS
from windsock.sources import tables, topics
from windsock.sources.inputs import read_input
from windsock.streaming.consumers import ingest_weather
from windsock.streaming.runner import StreamRun


def test_replay_and_ingest_round_trip_is_lossless(spark, staging, tmp_path):
    readings_df = create_df(
        spark, "weather_raw", generate_edge_case_inputs()["weather_raw"]
    )
    topic = topics.FolderTopic(spark, f"{tmp_path}/topic")
    replay_readings(readings_df, topic)
    quarantine = staging.rejected_messages("weather")
    run = StreamRun(f"{tmp_path}/checkpoint")
    ingest_weather(topic, staging.weather_raw, quarantine, run).awaitTermination()
    assert collect_multiset(
        staging.weather_raw.read(), *READING_COLUMNS
    ) == collect_multiset(readings_df, *READING_COLUMNS)
    assert collect_tuples(latest_by_city(staging.weather_raw.read())) == collect_tuples(
        latest_by_city(readings_df)
    )


def test_replayed_messages_have_all_eight_keys(spark, sample_dir):
    staged_by_id = {
        row["id"]: row
        for row in collect_dicts(read_input(spark, sample_dir, "weather_raw"))
    }
    for row in collect_dicts(weather_topic_replay(spark, sample_dir)):
        source_row = staged_by_id.pop(row["id"])
        values = {name: source_row[name] for name in (*CITY_COLUMNS, *MEASURE_COLUMNS)}
        iso_timestamp = source_row["event_timestamp"].isoformat(timespec="microseconds")
        assert json.loads(row.pop("message")) == {**values, "timestamp": iso_timestamp}
        assert row == {
            "id": source_row["id"],
            "key_count": 8,
            "timestamp_text": iso_timestamp,
            **values,
        }
    assert not staged_by_id


def generate_readings(spark, count):
    template_df = create_df(
        spark, "weather_raw", generate_edge_case_inputs()["weather_raw"][:1]
    ).drop("id")
    return spark.range(count, 0, -1).crossJoin(broadcast(template_df))


@pytest.mark.parametrize("count", [1000, 3000])
def test_replay_task_size_stays_bounded_as_input_grows(spark, tmp_path, count):
    topic = topics.FolderTopic(spark, f"{tmp_path}/topic")
    spark.conf.set("spark.windsock.topics.messagesPerTask", "100")
    try:
        replay_readings(generate_readings(spark, count), topic)
    finally:
        spark.conf.unset("spark.windsock.topics.messagesPerTask")
    assert max(collect_multiset(topic.read(), input_file_name()).values()) < 200
    published = sorted(collect_tuples(topic.table.read(), "msg_offset", "reading_id"))
    assert published == [(n, n) for n in range(1, count + 1)]


def test_payloads_are_not_cached_during_offset_assignment(spark, tmp_path, monkeypatch):
    cached_payload_bytes = []
    original_numbered = tables.numbered

    def spy_numbered(df, column, floor):
        cached_payload_bytes.append(df.agg(F.sum(length("payload"))).first()[0])
        return original_numbered(df, column, floor)

    monkeypatch.setattr(tables, "numbered", spy_numbered)
    topic = topics.FolderTopic(spark, f"{tmp_path}/topic")
    replay_readings(generate_readings(spark, 10), topic)
    assert cached_payload_bytes == [None]
    assert topic.read().filter("payload IS NOT NULL").count() == 10


def test_kafka_offsets_stay_unique_and_ordered_within_a_partition(spark):
    schema = {
        "partition": "int",
        "offset": "bigint",
        "timestamp": "timestamp",
        "value": "binary",
    }
    positions = [
        (partition, offset) for offset in (0, 1, 2**40) for partition in (0, 1, 999)
    ]
    rows = [
        (*position, utc_timestamp("03-08 10:00"), repr(position).encode())
        for position in positions
    ]
    messages_df = topics.from_kafka_records(create_df(spark, schema, rows)).orderBy(
        "msg_offset"
    )
    assert collect_tuples(messages_df, "payload") == [row[3:] for row in rows]
    assert len(collect_multiset(messages_df, "msg_offset")) == len(rows)


def test_each_kafka_key_is_sent_in_order_by_one_task(spark):
    df = spark.range(300, 0, -1).selectExpr(
        "id", "nullif(string(id % 3), '0') AS flight"
    )
    outbox = topics.Outbox(df, ["id"], col("id"), col("flight"))
    records = collect_tuples(
        topics.to_kafka_records(outbox), "key", "value", spark_partition_id()
    )
    assert Counter(key for key, _, _ in records) == {"1": 100, "2": 100, None: 100}
    for message_key in "12":
        values, partition_ids = zip(
            *(record[1:] for record in records if record[0] == message_key)
        )
        assert list(values) == sorted(values) and len(set(partition_ids)) == 1


def test_open_topic_supports_kafka_urls_and_directory_paths(spark, tmp_path):
    kafka_topic = topics.open_topic(
        spark, "kafka://one:9092,two:9092/readings?maxOffsetsPerTrigger=5"
    )
    assert kafka_topic.read_options == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "readings",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "5",
    }
    assert isinstance(topics.open_topic(spark, str(tmp_path)), topics.FolderTopic)
