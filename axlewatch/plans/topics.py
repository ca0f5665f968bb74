"""Batch queries that read from and publish to the topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, map_keys, sort_array
from pyspark.sql.types import StructType

from axlewatch.functions.clock import event_time, parse_local_date
from axlewatch.functions.measures import coordinates, location_size
from axlewatch.operators import topics
from axlewatch.operators.codec import decode, encode
from axlewatch.plans.workspace import Workspace
from axlewatch.schemas import MEASURES, MESSAGE_KEY, READING, SHIPMENT
from axlewatch.sources.topics import FileTopic


def topic_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the message count, vehicle reference check and first message per sensor partition.

    A smoke test for producers. It inspects raw bytes, so it works even when no message can be
    decoded.
    """
    return topics.audit_partitions(Workspace(spark, data_dir).sensor_topic.read())


def topic_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each retained sensor message into a typed reading with event time, date and location.

    `event_time` is in UTC and `reading_date` is the producer's local date, so the dates can differ.
    Malformed messages keep their partition and offset, with nulls in all other columns.
    """
    return decode(Workspace(spark, data_dir).sensor_topic.read(), READING).select(
        *MESSAGE_KEY,
        "vehicle_id",
        event_time().alias("event_time"),
        parse_local_date().alias("reading_date"),
        *MEASURES,
        *coordinates(),
        array_join(sort_array(map_keys("location")), ",").alias("location_keys"),
    )


def topic_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reading volume and ingestion lag at the broker per partition and minute.

    Lag is arrival time minus event time, in microseconds. `over_10s` counts readings whose lag
    exceeds the live job's watermark delay.
    """
    return topics.ingest_lag(Workspace(spark, data_dir).sensor_topic.read())


def vehicle_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify vehicles whose clocks run ahead of the broker's or whose readings arrive too late.

    Returns one row per vehicle that has a timestamped message. Lag is arrival time minus event
    time, in microseconds.
    """
    return topics.clock_offsets(Workspace(spark, data_dir).sensor_topic.read())


def watermark_delay_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings that each candidate watermark delay would drop from their windows.

    A longer delay drops less data but increases alert latency. Each row counts the timestamped
    messages that would be dropped from neither, one or both of their windows.
    """
    return topics.watermark_losses(Workspace(spark, data_dir).sensor_topic.read())


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the lake to a new sensor topic and return the messages as decoded by a consumer.

    Messages contain all six fields, including nulls, with the timestamp normalized to UTC. This
    allows the live job to reprocess historical data.
    """
    workspace = Workspace(spark, data_dir)
    return _publish_and_read_back(workspace, workspace.lake.read(), READING).select(
        "payload", "vehicle_id", "time_text", *MEASURES, *coordinates(), location_size()
    )


def publish_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the shipment events to a new topic and return the messages as decoded by a consumer.

    Messages contain all nine fields, including nulls. Only the timestamp changes: it is normalized
    to UTC, or set to null if it cannot be parsed.
    """
    workspace = Workspace(spark, data_dir)
    return _publish_and_read_back(workspace, workspace.shipments.read(), SHIPMENT)


def _publish_and_read_back(
    workspace: Workspace, df: DataFrame, schema: StructType
) -> DataFrame:
    topic = FileTopic(workspace.spark, workspace.path("topic"))
    topic.publish(encode(df, schema))
    return (
        decode(topic.read(), schema)
        .select(col("payload").cast("string"), *schema.names)
        .withColumnRenamed("timestamp", "time_text")
    )
