"""Helpers for starting and awaiting streaming queries."""

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from axlewatch.paths import is_local_path
from axlewatch.runtime import default_settings, is_local_mode
from axlewatch.sources.tables import SourceBatchId
from axlewatch.sources.topics import LATEST, Topic

POSITION_METRIC = "position"

STATE_DEFAULTS = {
    # State grows with fleet size, so use RocksDB to keep it off the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge sessions before the shuffle, or all readings of a high-volume vehicle go to one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# On a local file system, the default checkpoint manager spawns several processes per file rename.
_LOCAL_CHECKPOINT_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    )
}

_POLL_SECONDS = 0.2
_HEARTBEAT_SECONDS = 60


@dataclass(frozen=True)
class Consumer:
    """One streaming query's subscription to a topic.

    `every` is the trigger interval, such as "10 seconds". If unset, the query processes all
    available messages and stops (`availableNow`). On restart, it resumes from its checkpoint.
    """

    topic: Topic
    checkpoint: str
    starting: str = LATEST
    every: str | None = None

    def messages(self) -> DataFrame:
        """Return the message stream, reporting each batch's max broker time for lag monitoring."""
        max_broker_micros = unix_micros(F.max("broker_time")).alias("micros")
        return self.topic.stream(self.starting, self.checkpoint).observe(
            POSITION_METRIC, max_broker_micros
        )

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        return start_query(self.topic.spark, writer, self.checkpoint, self.every)


def start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query. The first run fixes the shuffle partition count for its state."""
    defaults = dict(STATE_DEFAULTS)
    if is_local_mode(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    if is_local_path(spark, checkpoint):
        defaults.update(_LOCAL_CHECKPOINT_DEFAULTS)
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with default_settings(spark, defaults):
        return writer.trigger(**trigger).start(checkpointLocation=checkpoint)


def foreach_batch_writer(
    df: DataFrame, handler: Callable[[DataFrame, SourceBatchId], None]
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch to `handler` with an ID stable across replays.

    Batch numbers restart with a new checkpoint, so the ID includes the query ID to prevent new
    batches from being mistaken for replays.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, SourceBatchId(query_id, batch_id))

    return df.writeStream.foreachBatch(process_batch)


def await_all(
    *queries: StreamingQuery, heartbeat: Callable[[], None] | None = None
) -> None:
    """Wait for all queries to terminate. On the first failure, stop the others and re-raise.

    `heartbeat` is called every minute while waiting, and once more when all queries have succeeded.
    """
    try:
        active_queries, last_heartbeat = queries, time.monotonic()
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
            if heartbeat and (
                not active_queries
                or time.monotonic() - last_heartbeat > _HEARTBEAT_SECONDS
            ):
                heartbeat()
                last_heartbeat = time.monotonic()
    finally:
        for query in queries:
            if query.isActive:
                query.stop()


def await_idle(query: StreamingQuery) -> None:
    """Wait until a running query has processed all input that arrived before this call."""
    # The first call may return on a trigger that polled the source before the last input arrived.
    query.processAllAvailable()
    query.processAllAvailable()
