"""Message topics backed by Kafka or a directory.

Both backends expose `msg_offset`, `sent_at` and `payload` columns. Message order is preserved per
key.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple, Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when, xxhash64

from windsock.schemas import MESSAGE_COLUMNS, RESPONSE_ENTRY_COLUMNS, TableSpec
from windsock.sources.inputs import read_files, stream_files
from windsock.sources.tables import AS_GIVEN, AppendTable, Batch

# File-backed topics also record message lineage: the source response and entry, or the staged row.
FOLDER_TOPIC = TableSpec(
    "topic",
    {**MESSAGE_COLUMNS, **RESPONSE_ENTRY_COLUMNS, "reading_id": "bigint"},
    key=("msg_offset",),
    serial="msg_offset",
    defaults={"sent_at": "current_timestamp()"},
)
MAX_KAFKA_PARTITIONS = 2**16
MESSAGES_PER_TASK_CONF = "spark.windsock.topics.messagesPerTask"
_DEFAULT_MESSAGES_PER_TASK = 500_000


class Outbox(NamedTuple):
    """Rows to publish in `order`, with the expressions for each message's payload and key.

    The payload is computed last, so sorting and offset assignment run on narrow rows, not JSON.
    Producers whose output is not bounded by a batch size should set `size` to the row count.
    """

    rows: DataFrame
    order: Sequence[str]
    payload: Column
    key: Column | None = None
    size: int = 0


class Topic(Protocol):
    """Topic interface for producers and consumers."""

    def read(self) -> DataFrame:
        """Read all messages published so far."""

    def stream(self) -> DataFrame:
        """Stream messages, starting from the earliest offset."""

    def publish(self, outbox: Outbox, batch: Batch | None = None) -> None:
        """Publish the messages in `outbox`."""


class FolderTopic:
    """A topic backed by Parquet files. Publishing is idempotent per batch."""

    def __init__(
        self, spark: SparkSession, path: str, bytes_per_batch: int | None = None
    ):
        self.spark = spark
        self.path = path
        self.bytes_per_batch = bytes_per_batch
        self.table = AppendTable(spark, path, FOLDER_TOPIC)

    def read(self) -> DataFrame:
        return read_files(self.spark, self.path, MESSAGE_COLUMNS)

    def stream(self) -> DataFrame:
        return stream_files(
            self.spark, self.path, MESSAGE_COLUMNS, self.bytes_per_batch
        )

    def publish(self, outbox: Outbox, batch: Batch | None = None) -> None:
        self.table.append(
            self._sorted(outbox), batch, AS_GIVEN, {"payload": outbox.payload}
        )

    def _sorted(self, outbox: Outbox) -> DataFrame:
        """Sort the outbox, range-partitioning large ones since `orderBy` caps the task count."""
        messages_per_task = int(
            self.spark.conf.get(MESSAGES_PER_TASK_CONF, str(_DEFAULT_MESSAGES_PER_TASK))
        )
        if outbox.size <= messages_per_task:
            return outbox.rows.orderBy(*outbox.order)
        num_partitions = max(
            math.ceil(outbox.size / messages_per_task),
            self.spark.sparkContext.defaultParallelism,
        )
        partitioned = outbox.rows.repartitionByRange(num_partitions, *outbox.order)
        return partitioned.sortWithinPartitions(*outbox.order)


class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    Delivery is at-least-once: an interrupted batch is resent in full.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        common_options = {"kafka.bootstrap.servers": servers, **(options or {})}
        self.read_options = {
            "subscribe": name,
            "startingOffsets": "earliest",
            **common_options,
        }
        self.write_options = {"topic": name, **common_options}

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.load(format="kafka", **self.read_options)
        )

    def stream(self) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.load(format="kafka", **self.read_options)
        )

    def publish(self, outbox: Outbox, batch: Batch | None = None) -> None:
        to_kafka_records(outbox).write.save(format="kafka", **self.write_options)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records to messages with a unique `msg_offset` that increases per Kafka partition."""
    return records.select(
        (col("offset") * MAX_KAFKA_PARTITIONS + col("partition")).alias("msg_offset"),
        col("timestamp").alias("sent_at"),
        col("value").alias("payload"),
    )


def to_kafka_records(outbox: Outbox) -> DataFrame:
    """Build Kafka records, partitioned and sorted for per-key order. Null keys spread evenly."""
    key = lit(None).cast("string") if outbox.key is None else outbox.key
    partition_hash = when(col("key").isNull(), xxhash64(*outbox.order)).otherwise(
        xxhash64("key")
    )
    partitioned = outbox.rows.withColumn("key", key).repartition(partition_hash)
    return partitioned.sortWithinPartitions(*outbox.order).select(
        "key", outbox.payload.alias("value")
    )


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Open `kafka://host:port/name?option=value`, treating any other address as a directory."""
    url = urlsplit(address)
    if url.scheme == "kafka":
        return KafkaTopic(
            spark, url.netloc, url.path.lstrip("/"), dict(parse_qsl(url.query))
        )
    return FolderTopic(spark, address)
