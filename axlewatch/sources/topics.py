"""Kafka and file-based message topics that share the same four-column schema."""

import json
from collections.abc import Iterable, Mapping
from typing import NamedTuple, Protocol, Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    lit,
    monotonically_increasing_id,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import LongType, MapType

from axlewatch.paths import path_exists
from axlewatch.runtime import default_settings, dataframe_from_rows
from axlewatch.schemas import MESSAGE, record
from axlewatch.sources.tables import FileTable

EARLIEST = "earliest"
LATEST = "latest"

_FILES_METRIC = "files"
# Each row group is read by a single task, so large row groups would limit decoding parallelism.
_SMALL_ROW_GROUPS = {"parquet.block.size": str(1 << 20)}
_TOPIC_POSITION = record(offsets=MapType(LongType(), LongType()), after_micros="long")


class TopicPosition(NamedTuple):
    """A consumer position: the last offset read per partition and the latest broker timestamp."""

    offsets: dict[int, int]
    after_micros: int | None

    @classmethod
    def after(cls, messages: DataFrame) -> Self:
        max_broker_micros = unix_micros(F.max("broker_time"))
        partition_ends = (
            messages.groupBy("partition_no")
            .agg(F.max("msg_offset"), max_broker_micros)
            .collect()
        )
        return cls(
            dict(row[:2] for row in partition_ends),
            max((row[2] for row in partition_ends), default=None),
        )

    def lies_ahead(self) -> Column:
        """Return a predicate for unread messages, with a higher offset or a later broker time."""
        consumed_predicates = [
            f"partition_no = {partition}L AND msg_offset <= {offset}L"
            for partition, offset in self.offsets.items()
        ]
        is_newer = col("broker_time") > timestamp_micros(
            lit(self.after_micros).cast("long")
        )
        return ~expr(" OR ".join(consumed_predicates) or "false") | is_newer


def get_consumed_offsets(
    spark: SparkSession, progress_updates: Iterable[StreamingQueryProgress]
) -> dict[int, int]:
    """Return the last offset consumed per partition, based on micro-batch progress updates."""
    offsets, files = {}, []
    for progress in sorted(progress_updates, key=lambda progress: progress.batchId):
        if _FILES_METRIC in progress.observedMetrics:
            files += map(unquote, progress.observedMetrics[_FILES_METRIC].paths)
        elif progress.numInputRows:
            # Kafka reports each partition's exclusive end offset, keyed by topic name.
            (end_offsets,) = json.loads(progress.json)["sources"][0][
                "endOffset"
            ].values()
            offsets = {
                int(partition): end - 1 for partition, end in end_offsets.items()
            }
    return (
        TopicPosition.after(spark.read.schema(MESSAGE).parquet(*files)).offsets
        if files
        else offsets
    )


class Topic(Protocol):
    spark: SparkSession

    def read(self) -> DataFrame:
        """Read all retained messages, starting from the earliest offsets."""

    def stream(self, starting_offsets: str, checkpoint: str) -> DataFrame:
        """Stream messages from `starting_offsets`. On restart, the checkpoint takes precedence."""

    def publish(self, payloads: DataFrame) -> None:
        """Send each row's `payload` as a message without a key."""


class KafkaTopic:
    """A Kafka topic. `options` go to Spark's Kafka connector, which must be on the classpath."""

    connector = "kafka"

    def __init__(
        self,
        spark: SparkSession,
        brokers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self._options = {"kafka.bootstrap.servers": brokers, **(options or {})}

    def read(self) -> DataFrame:
        return self._subscribe(self.spark.read, EARLIEST)

    def stream(self, starting_offsets: str, checkpoint: str) -> DataFrame:
        return self._subscribe(self.spark.readStream, starting_offsets)

    def publish(self, payloads: DataFrame) -> None:
        values = payloads.select(col("payload").alias("value"))
        writer = values.write.format(self.connector).options(
            **self._options, topic=self.name
        )
        writer.save(mode="append")

    def _subscribe(self, reader, starting_offsets: str) -> DataFrame:
        # Split offsets into evenly sized ranges so a skewed partition is read by multiple tasks.
        reader = reader.option(
            "minPartitions", self.spark.sparkContext.defaultParallelism
        )
        options = {
            **self._options,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
        }
        records = reader.format(self.connector).options(**options).load()
        partition = col("partition").cast("long")
        return records.select(partition, "offset", "timestamp", "value").toDF(
            *MESSAGE.names
        )


class FileTopic:
    """A topic backed by Parquet files, for replaying messages or running without a broker."""

    def __init__(self, spark: SparkSession, path: str, partitions: int = 8):
        self.spark = spark
        self.partitions = partitions
        self._log = FileTable(spark, path, MESSAGE, options=_SMALL_ROW_GROUPS)

    def read(self) -> DataFrame:
        return self._log.read()

    def stream(self, starting_offsets: str, checkpoint: str) -> DataFrame:
        if starting_offsets not in (EARLIEST, LATEST):
            raise ValueError(
                f"a stream starts at {EARLIEST!r} or {LATEST!r}, not at {starting_offsets!r}"
            )
        start_position = self._start(starting_offsets, checkpoint)
        messages = self._log.read_stream()
        file_path = col("_metadata.file_path")
        if start_position:
            messages = messages.where(start_position.lies_ahead())
        else:
            # No rows are filtered out, so only the first row of each file needs to report its path.
            file_path = when(col("_metadata.row_index") == 0, file_path)
        messages_with_path = messages.withColumn("path", file_path)
        return messages_with_path.observe(
            _FILES_METRIC, collect_set("path").alias("paths")
        ).drop("path")

    def publish(self, payloads: DataFrame) -> None:
        """Publish payloads. Offsets increase with gaps so tasks can assign them independently."""
        max_offset = self._log.read_or_empty().agg(F.max("msg_offset")).first()[0]
        base_offset = 0 if max_offset is None else max_offset + 1
        self.append(
            payloads.withColumn("serial", monotonically_increasing_id()).selectExpr(
                f"serial % {self.partitions} AS partition_no",
                f"serial div {self.partitions} + {base_offset}L AS msg_offset",
                "current_timestamp() AS broker_time",
                "payload",
            )
        )

    def append(self, messages: DataFrame) -> None:
        """Append messages that already have a partition, offset and broker timestamp."""
        # Unlike the default INT96, TIMESTAMP_MICROS has statistics that let streams skip a backlog.
        timestamp_conf = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
        with default_settings(self.spark, timestamp_conf):
            self._log.append(messages)

    def _start(self, starting_offsets: str, checkpoint: str) -> TopicPosition | None:
        """Load or save the topic's end position as of the query's first run.

        Return None if the query does not skip the backlog.
        """
        table = FileTable(self.spark, f"{checkpoint}/start_position", _TOPIC_POSITION)
        saved_position = table.read().first() if table.exists() else None
        if saved_position:
            return TopicPosition(
                saved_position.offsets or {}, saved_position.after_micros
            )
        if starting_offsets == EARLIEST or path_exists(
            self.spark, f"{checkpoint}/offsets"
        ):
            return None
        end_position = TopicPosition.after(self.read())
        table.append(
            dataframe_from_rows(self.spark, _TOPIC_POSITION, [end_position._asdict()])
        )
        return end_position
