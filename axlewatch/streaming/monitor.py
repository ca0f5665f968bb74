"""Record streaming query progress and measure consumer lag."""

import time
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import LongType, MapType

from axlewatch.functions.clock import HOUR, MICROS_PER_SECOND
from axlewatch.operators.relational import make_struct
from axlewatch.runtime import dataframe_from_rows, materialize
from axlewatch.schemas import record
from axlewatch.sources.tables import FileTable
from axlewatch.sources.topics import TopicPosition, get_consumed_offsets
from axlewatch.streaming.control import POSITION_METRIC

PROGRESS = record(
    stream="string",
    query_id="string",
    batch_id="long",
    started_at="timestamp",
    seconds="double",
    messages="long",
    dropped_as_late="long",
    position_micros="long",
    offsets=MapType(LongType(), LongType()),
)

Queries = Mapping[str, StreamingQuery]

_POLL_SECONDS = 0.2


class ProgressLog(FileTable):
    """A table with one row per micro-batch. Unlike Spark's progress history, it survives restarts.

    When batches are recorded together, only the last stores the consumed `offsets` per partition.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, PROGRESS)
        self._heard: deque[StreamingQueryProgress] = deque()
        self._last_recorded: dict[str, int] = {}
        self._messages_read = Counter()

    @contextmanager
    def following(self, queries: Queries) -> Iterator[None]:
        """Record every batch in this context via a listener, as Spark retains only the last 100."""
        listener = _Listener(self._heard)
        self.spark.streams.addListener(listener)
        try:
            self.record(queries)
            yield
            self.record(queries)
        finally:
            self.spark.streams.removeListener(listener)

    def record(self, queries: Queries) -> None:
        """Append the batches that the given queries have completed since the last call."""
        recent_batches = [
            batch for query in queries.values() for batch in query.recentProgress
        ]
        recent_batches += [self._heard.popleft() for _ in range(len(self._heard))]
        for stream, query in queries.items():
            query_id = str(query.id)
            new_batches = {
                batch.batchId: batch
                for batch in recent_batches
                if str(batch.id) == query_id
                and "addBatch" in batch.durationMs
                and batch.batchId > self._last_recorded.get(query_id, -1)
            }
            if new_batches:
                rows = [
                    _entry(stream, new_batches[batch_id])
                    for batch_id in sorted(new_batches)
                ]
                rows[-1]["offsets"] = get_consumed_offsets(
                    self.spark, new_batches.values()
                )
                self.append(dataframe_from_rows(self.spark, PROGRESS, rows).coalesce(1))
                self._last_recorded[query_id] = max(new_batches)
                self._messages_read[query_id] += sum(row["messages"] for row in rows)

    def await_caught_up(
        self, queries: Queries, target_count: int, patience: float = HOUR
    ) -> None:
        """Record progress until each monitored query has read `target_count` messages.

        Raise if a query fails or stops early, or if no messages are read for `patience` seconds.
        """
        previous_counts, deadline = None, 0.0
        while True:
            stopped = [query for query in queries.values() if not query.isActive]
            self.record(queries)
            counts = [self._messages_read[str(query.id)] for query in queries.values()]
            if min(counts) >= target_count:
                return
            if stopped:
                raise stopped[0].exception() or RuntimeError(
                    "a query stopped before it caught up"
                )
            if counts != previous_counts:
                previous_counts = counts
                deadline = time.monotonic() + patience
            elif time.monotonic() > deadline:
                raise TimeoutError(
                    f"the queries stand still at {counts} of {target_count} messages"
                )
            time.sleep(_POLL_SECONDS)

    def batches(self) -> DataFrame:
        """Return the recorded batches, deduplicated by query ID and batch ID."""
        return (
            self.read_or_empty()
            .drop("offsets")
            .dropDuplicates(["query_id", "batch_id"])
        )


class _Listener(StreamingQueryListener):
    def __init__(self, progress_queue: deque):
        self._heard = progress_queue

    def onQueryProgress(self, event) -> None:
        self._heard.append(event.progress)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


def _entry(stream: str, progress: StreamingQueryProgress) -> dict:
    position = progress.observedMetrics.get(POSITION_METRIC)
    return {
        "stream": stream,
        "query_id": str(progress.id),
        "batch_id": progress.batchId,
        "started_at": datetime.fromisoformat(progress.timestamp),
        "seconds": progress.batchDuration / 1000,
        "messages": progress.numInputRows,
        "dropped_as_late": sum(
            op.numRowsDroppedByWatermark for op in progress.stateOperators
        ),
        "position_micros": position and position.micros,
    }


def consumer_lag(messages: DataFrame, log: ProgressLog) -> DataFrame:
    """Return each logged stream's consumed message count, throughput and backlog in `messages`.

    The backlog consists of messages past the consumed offset of their partition. `seconds_behind`
    is the maximum lag across partitions, from the last consumed arrival time to the latest one.

    `dropped_as_late` is Spark's count of rows dropped by the watermark. It is measured after
    partial aggregation, so late readings with the same vehicle, window and batch count once.
    """
    stream_stats = materialize(
        log.batches()
        .groupBy("stream")
        .agg(
            count("*").alias("batches"),
            F.sum("messages").alias("messages_read"),
            try_divide(F.sum("messages"), F.sum("seconds")).alias(
                "messages_per_second"
            ),
            F.sum("dropped_as_late").alias("dropped_as_late"),
            timestamp_micros(F.max("position_micros")).alias("read_up_to"),
        )
    )
    latest_timestamps = stream_stats.select(
        "stream", unix_micros("read_up_to")
    ).collect()
    positions = {
        stream: TopicPosition({}, micros) for stream, micros in latest_timestamps
    }
    if not positions:
        raise LookupError(f"no progress has been recorded in {log.path}")
    offsets = log.read().select("stream", explode("offsets"))
    for stream, partition, offset in (
        offsets.groupBy("stream", "key").max("value").collect()
    ):
        positions[stream].offsets[partition] = offset

    arrival = unix_micros("broker_time")
    is_unread = col("waits")
    flags = [
        make_struct(stream=stream, waits=pos.lies_ahead())
        for stream, pos in positions.items()
    ]
    last_read = coalesce(F.max(when(~is_unread, arrival)), F.min(arrival))
    lag = (
        messages.select("partition_no", "broker_time", inline(array(*flags)))
        .groupBy("stream", "partition_no")
        .agg(
            count_if(is_unread).alias("waiting"),
            (F.max(arrival) - last_read).alias("micros"),
        )
        .groupBy("stream")
        .agg(
            F.sum("waiting").alias("messages_behind"),
            (F.max("micros") / MICROS_PER_SECOND).alias("seconds_behind"),
        )
    )
    return stream_stats.join(lag, "stream", "left").fillna(
        0, ["messages_behind", "seconds_behind"]
    )
