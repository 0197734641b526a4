"""Start streaming queries that write micro-batches to tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from windsock.functions.times import format_interval
from windsock.operators.frames import cached
from windsock.sources.tables import Batch

BatchHandler = Callable[[DataFrame, Batch], None]

# Applied to the streaming query's cloned session. Cached data lasts for only one micro-batch, so
# compression is not worth the overhead.
_BATCH_SETTINGS = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger interval for a streaming query.

    Without an `interval`, the query processes all available data and stops (`availableNow`), which
    suits a scheduled job.
    """

    checkpoint: str
    interval: timedelta | None = None

    def start(
        self, stream_df: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that calls `handler` for each micro-batch.

        On restart, Spark replays the last batch with the same rows and batch ID. Tables that
        already committed that `Batch` skip it, and the rest apply it. The writer ID is the query
        ID, which is stored in the checkpoint, so a new checkpoint is never mistaken for a replay.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            for key, value in _BATCH_SETTINGS.items():
                batch_df.sparkSession.conf.set(key, value)
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(batch_df, Batch(query_id or self.checkpoint, batch_id))

        writer = stream_df.writeStream.foreachBatch(process_batch).outputMode(
            output_mode
        )
        if self.interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=format_interval(self.interval))
        return writer.start(checkpointLocation=self.checkpoint)

    def start_stateful(
        self, stream_df: DataFrame, handler: BatchHandler, output_mode: str
    ) -> StreamingQuery:
        """Like `start`, but materialize each micro-batch first for stateful aggregations.

        The state store advances only if a batch is fully computed, even when the tables skip it.
        """

        def materialize_and_process(batch_df: DataFrame, batch: Batch) -> None:
            with cached(batch_df):
                handler(batch_df, batch)

        return self.start(stream_df, materialize_and_process, output_mode)
