"""Streaming queries that clean sensor messages or use them to update tables incrementally."""

from collections.abc import Iterator
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when
from pyspark.sql.streaming import StreamingQuery

from axlewatch.functions.measures import coordinates
from axlewatch.operators.codec import decode, decode_measures, filter_valid_event_time
from axlewatch.operators.validation import validate_messages
from axlewatch.schemas import MEASURES, MESSAGE, MESSAGE_KEY, READING, fields_of, record
from axlewatch.sources.keyed import KeyedTable
from axlewatch.sources.tables import SourceBatchId, FileTable
from axlewatch.sources.warehouse import DailyTotalsTable
from axlewatch.streaming.control import Consumer, foreach_batch_writer

QUARANTINED_MESSAGE = record(**fields_of(MESSAGE), reason="string")
TRACED_READING = record(**fields_of(MESSAGE, *MESSAGE_KEY), **fields_of(READING))
TIMESTAMPED_READING = record(
    vehicle_id="string", event_time="timestamp", **fields_of(READING, *MEASURES)
)
VEHICLE_STATE = record(
    **fields_of(TIMESTAMPED_READING), lat="double", lon="double", readings="long"
)


class ValidationSinks(NamedTuple):
    """Output tables for valid readings and for invalid messages with their raw payloads."""

    accepted: FileTable
    quarantine: FileTable

    @classmethod
    def in_folder(cls, spark: SparkSession, path: str) -> Self:
        accepted = FileTable(spark, f"{path}/accepted", TRACED_READING)
        return cls(
            accepted, FileTable(spark, f"{path}/quarantine", QUARANTINED_MESSAGE)
        )


def _filter_valid_vehicle_and_time(readings: DataFrame) -> DataFrame:
    return filter_valid_event_time(readings.where(col("vehicle_id").isNotNull()))


def log_readings(consumer: Consumer, output: FileTable) -> StreamingQuery:
    """Append each decoded message with its partition and offset (`TRACED_READING`)."""
    return consumer.start(output.stream_writer(decode(consumer.messages(), READING)))


def quarantine_messages(consumer: Consumer, output: ValidationSinks) -> StreamingQuery:
    """Route each message to either the accepted or the quarantine sink, decoding it only once."""

    def route_batch(batch_df: DataFrame, batch_id: SourceBatchId) -> None:
        is_valid = col("reason").isNull()
        validated_df = batch_df.withColumn(
            "payload", when(~is_valid, col("payload"))
        ).persist()
        try:
            output.accepted.write_batch(validated_df.where(is_valid), batch_id)
            output.quarantine.write_batch(validated_df.where(~is_valid), batch_id)
        finally:
            validated_df.unpersist()

    return consumer.start(
        foreach_batch_writer(validate_messages(consumer.messages()), route_batch)
    )


def drop_redeliveries(
    consumer: Consumer, output: FileTable, memory: str | None = None
) -> StreamingQuery:
    """Deduplicate readings (`TIMESTAMPED_READING`), appending only the first occurrence of each.

    Duplicates can arrive at any time, so the state is unbounded by default. If producers stop
    retrying after a known duration, pass it as `memory`, such as "7 days", to bound the state.
    The watermark uses broker time, so clock skew in a vehicle cannot make its readings late.
    """
    # State keys are compared as bytes; adding zero normalizes -0.0 to 0.0.
    normalized_readings = _filter_valid_vehicle_and_time(
        decode_measures(consumer.messages())
    ).select(
        "vehicle_id",
        "event_time",
        *[(col(name) + 0).alias(name) for name in MEASURES],
        "broker_time",
    )
    readings = _deduplicate_within_arrow_batches(normalized_readings)
    if memory:
        watermarked_readings = readings.withWatermark("broker_time", memory)
        deduplicated_readings = watermarked_readings.dropDuplicatesWithinWatermark(
            TIMESTAMPED_READING.names
        )
    else:
        deduplicated_readings = readings.drop("broker_time").dropDuplicates()
    return consumer.start(output.stream_writer(deduplicated_readings))


def _deduplicate_within_arrow_batches(readings: DataFrame) -> DataFrame:
    """Deduplicate readings within each Arrow batch, keeping the earliest broker time.

    Spark's streaming deduplication has no map-side step before its shuffle, so a producer stuck
    in a retry loop would otherwise send all its duplicates to one task.
    """
    keys = TIMESTAMPED_READING.names
    columns = readings.columns

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(keys, use_threads=False)
            deduplicated = grouped.aggregate([("broker_time", "min")])
            yield from deduplicated.rename_columns(columns).to_batches()

    return readings.mapInArrow(deduplicate_batches, readings.schema)


def update_daily_table(consumer: Consumer, daily: DailyTotalsTable) -> StreamingQuery:
    """Merge each micro-batch into the daily totals.

    The table holds the only state, so no readings are dropped as late.
    """
    return consumer.start(
        foreach_batch_writer(decode_measures(consumer.messages()), daily.add_readings)
    )


def vehicle_state_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, VEHICLE_STATE, ["vehicle_id"])


def update_vehicle_states(consumer: Consumer, states: KeyedTable) -> StreamingQuery:
    """Upsert each vehicle's latest reading by event time, breaking ties by the later message."""
    reading = struct("event_time", *MESSAGE_KEY, *MEASURES, *coordinates())
    latest_readings = (
        _filter_valid_vehicle_and_time(decode(consumer.messages(), READING))
        .groupBy("vehicle_id")
        .agg(F.max(reading).alias("newest"), count("*").alias("readings"))
        .select("vehicle_id", "newest.*", "readings")
        .select(VEHICLE_STATE.names)
    )
    writer = foreach_batch_writer(latest_readings, states.upsert)
    return consumer.start(writer.outputMode("update"))
