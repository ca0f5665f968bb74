"""Replays of the captured sensor topic through the live job and its recovery paths."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    timestamp_micros,
)

from axlewatch.functions.measures import coordinates, location_size
from axlewatch.jobs.lake import apply_retention
from axlewatch.jobs.warehouse import load_daily_table, repair_windows
from axlewatch.operators.codec import decode_measures, filter_valid_event_time
from axlewatch.operators.daily import DAY_KEY
from axlewatch.plans.workspace import Workspace, utc
from axlewatch.runtime import materialize
from axlewatch.schemas import DAILY, MEASURES
from axlewatch.sources.documents import JsonDocumentStore
from axlewatch.sources.lake import RawLake
from axlewatch.sources.topics import EARLIEST, FileTopic, Topic
from axlewatch.streaming import ingest, monitor
from axlewatch.streaming.control import Consumer, await_all
from axlewatch.streaming.live import (
    LiveJob,
    archive_readings,
    score_windows,
    start_live_job,
)
from axlewatch.streaming.replay import FailOnceDocumentStore, split_by_arrival_time

# Default arrival times at which replays stop and resume. The exact values are arbitrary.
MIDNIGHT = utc("2025-03-01 00:00")
QUARTER_HOURS = (utc("2025-02-28 23:45"), MIDNIGHT, utc("2025-03-01 00:15"))
# Readings dated before this are expired by default.
RETENTION_CUTOFF = date(2025, 2, 15)


def stream_anomaly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live job over the topic's backlog and return the scored windows that it stored.

    The archive and scoring queries run concurrently. Returns one row per vehicle and finalized
    window, with its three means and rule score. The latest windows remain open for future readings.
    """
    workspace = Workspace(spark, data_dir)
    _drain_live_job(workspace, workspace.sensor_topic)
    return _scratch_document_store(workspace).read().drop("readings")


def stream_lake_archive(
    spark: SparkSession, data_dir: str, stop: datetime = MIDNIGHT
) -> DataFrame:
    """Archive the topic across a restart and return the lake, with one row per message.

    The lake is the source of truth for rebuilds, so it retains late, redelivered and malformed
    messages, and preserves the producer's raw timestamp strings (`time_text`).
    """
    workspace = Workspace(spark, data_dir)
    lake = _scratch_lake(workspace)
    workspace.replay_sensors(lambda consumer: archive_readings(consumer, lake), [stop])
    raw_timestamp = col("timestamp").alias("time_text")
    return lake.read().select(
        "vehicle_id", raw_timestamp, *MEASURES, *coordinates(), location_size()
    )


def lake_retention(
    spark: SparkSession,
    data_dir: str,
    stop: datetime = MIDNIGHT,
    kept_from: date = RETENTION_CUTOFF,
) -> DataFrame:
    """Apply retention to a lake used as a streaming sink and return the daily table.

    The lake is seeded with the imported history, and retention runs while the stream is stopped.
    The daily table still covers all readings ever archived; `lake_readings` counts those retained.
    """
    workspace = Workspace(spark, data_dir)
    lake = workspace.imported_lake()
    daily_table = workspace.new_table("daily", DAILY)
    topic = FileTopic(spark, workspace.path("topic"))

    def archive_messages(messages: DataFrame) -> None:
        topic.append(messages)
        await_all(
            archive_readings(
                Consumer(topic, workspace.path("checkpoint"), EARLIEST), lake
            )
        )

    before_stop, after_stop = split_by_arrival_time(
        workspace.sensor_topic.read(), [stop]
    )
    archive_messages(before_stop)
    apply_retention(lake, daily_table, kept_from)
    archive_messages(after_stop)
    lake_summary = lake.sum_up()
    load_daily_table(lake, daily_table, lake_summary)

    join_key = struct(*DAY_KEY).alias("day")
    retained_counts = lake_summary.totals.select(
        join_key, col("readings_count").alias("lake_readings")
    )
    daily_with_counts = (
        daily_table.read().select("*", join_key).join(retained_counts, "day", "left")
    )
    return daily_with_counts.drop("day").fillna({"lake_readings": 0})


def stream_restart_late_data(
    spark: SparkSession, data_dir: str, stops: Sequence[datetime] = QUARTER_HOURS
) -> DataFrame:
    """Score windows across restarts, restoring open windows and dropping late data for closed ones.

    Returns one row per vehicle and finalized window. `readings` counts on-time readings; a reading
    can be too late for the earlier of its windows and still be included in the later one.
    """
    workspace = Workspace(spark, data_dir)
    document_store = _scratch_document_store(workspace)
    workspace.replay_sensors(
        lambda consumer: score_windows(consumer, document_store), stops
    )
    return document_store.read()


def stream_sink_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash the scoring stream after a write, restart it, and count each vehicle's documents.

    Checks that the sink is idempotent: if the replayed batch were stored twice, a vehicle would
    have more `documents` than windows.
    """
    workspace = Workspace(spark, data_dir)
    failing_sink = FailOnceDocumentStore(_scratch_document_store(workspace))
    consumer = Consumer(workspace.sensor_topic, workspace.path("checkpoint"), EARLIEST)
    failing_sink.run(lambda: score_windows(consumer, failing_sink))
    return (
        failing_sink.store.read()
        .groupBy("vehicle_id")
        .agg(
            count("*").alias("documents"),
            count_if(col("anomaly_score") == 1).alias("alerts"),
            F.min("window_start").alias("first_window"),
            F.max("window_start").alias("last_window"),
        )
    )


def stream_start_at_latest(
    spark: SparkSession,
    data_dir: str,
    first_start: datetime = QUARTER_HOURS[0],
    stop: datetime = MIDNIGHT,
) -> DataFrame:
    """Report what a job consumes when it starts at the latest offsets and later restarts.

    The job subscribes at `first_start`, skipping the backlog. It is down from `stop` until all
    messages have arrived, then catches up from its checkpoint. Each row gives a partition's
    consumed message count, offset range and distinct vehicle count.
    """
    workspace = Workspace(spark, data_dir)
    topic = FileTopic(spark, workspace.path("topic"))
    consumed_table = workspace.new_table("consumed", ingest.TRACED_READING)
    for messages in split_by_arrival_time(
        workspace.sensor_topic.read(), [first_start, stop]
    ):
        topic.append(messages)
        await_all(
            ingest.log_readings(
                Consumer(topic, workspace.path("checkpoint")), consumed_table
            )
        )
    return (
        consumed_table.read()
        .groupBy("partition_no")
        .agg(
            count("*").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            count_distinct("vehicle_id").alias("vehicles"),
        )
    )


def late_window_repair(
    spark: SparkSession, data_dir: str, stop: datetime = MIDNIGHT
) -> DataFrame:
    """Score the topic across a restart, then repair and return the windows that dropped late data.

    Each row compares the streaming count and alert flag (`live_`) with those from the complete data
    (`full_`), showing which alerts were missed or falsely raised because of late data.
    """
    workspace = Workspace(spark, data_dir)
    document_store = _scratch_document_store(workspace)
    workspace.replay_sensors(
        lambda consumer: score_windows(consumer, document_store), [stop]
    )
    return repair_windows(
        filter_valid_event_time(decode_measures(workspace.sensor_topic.read())),
        document_store,
    ).select(
        "vehicle_id",
        "window_start",
        "live_readings",
        col("readings").alias("full_readings"),
        col("live_score").eqNullSafe(1).alias("live_alert"),
        (col("anomaly_score") == 1).alias("full_alert"),
    )


def stream_live_triggers(
    spark: SparkSession, data_dir: str, start: datetime = MIDNIGHT
) -> DataFrame:
    """Run the live job with its production triggers and return each stream's read progress.

    Messages from `start` onward arrive while the job is running. The job is stopped once it has
    consumed them, which requires waiting for the archive's next 30-second trigger.
    """
    workspace = Workspace(spark, data_dir)
    topic = FileTopic(spark, workspace.path("topic"))
    progress = monitor.ProgressLog(spark, workspace.path("progress"))
    backlog, new_messages = split_by_arrival_time(
        workspace.sensor_topic.read(), [start]
    )
    topic.append(backlog)
    job = start_live_job(
        topic,
        _scratch_lake(workspace),
        _scratch_document_store(workspace),
        workspace.path("checkpoint"),
        EARLIEST,
    )
    queries = job._asdict()
    try:
        with progress.following(queries):
            progress.await_caught_up(queries, topic.read().count())
            topic.append(new_messages)
            progress.await_caught_up(queries, topic.read().count())
    finally:
        for query in job:
            query.stop()
    return (
        progress.batches()
        .groupBy("stream")
        .agg(
            F.sum("messages").alias("messages_read"),
            timestamp_micros(F.max("position_micros")).alias("read_up_to"),
        )
    )


def consumer_lag_monitor(
    spark: SparkSession, data_dir: str, stop: datetime = MIDNIGHT
) -> DataFrame:
    """Measure both live streams' consumer lag after an outage at `stop` and after catching up.

    Returns one row per `moment` and stream, with throughput, lag in messages and seconds, and the
    count dropped by the watermark.
    """
    workspace = Workspace(spark, data_dir)
    topic = FileTopic(spark, workspace.path("topic"))
    progress = monitor.ProgressLog(spark, workspace.path("progress"))

    def catch_up() -> None:
        progress.record(_drain_live_job(workspace, topic)._asdict())

    def snapshot_lag(phase: str) -> DataFrame:
        lag = monitor.consumer_lag(topic.read(), progress)
        return materialize(lag.select(lit(phase).alias("moment"), "*"))

    before_outage, during_outage = split_by_arrival_time(
        workspace.sensor_topic.read(), [stop]
    )
    topic.append(before_outage)
    catch_up()
    topic.append(during_outage)
    lag_after_outage = snapshot_lag("after_outage")
    catch_up()
    return lag_after_outage.unionByName(snapshot_lag("caught_up"))


def _scratch_lake(workspace: Workspace) -> RawLake:
    return RawLake(workspace.spark, workspace.path("lake"))


def _scratch_document_store(workspace: Workspace) -> JsonDocumentStore:
    return JsonDocumentStore(workspace.spark, workspace.path("documents"))


def _drain_live_job(workspace: Workspace, topic: Topic) -> LiveJob:
    job = start_live_job(
        topic,
        _scratch_lake(workspace),
        _scratch_document_store(workspace),
        workspace.path("checkpoint"),
        starting=EARLIEST,
        archive_every=None,
        score_every=None,
    )
    await_all(*job)
    return job
