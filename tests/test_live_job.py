from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from axlewatch.cli import build_parser
from axlewatch.jobs.warehouse import load_alerts, repair_windows
from axlewatch.operators.codec import decode_measures, filter_valid_event_time
from axlewatch.operators.windows import pandas_rule, scored_windows
from axlewatch.plans.live import consumer_lag_monitor, stream_live_triggers
from axlewatch.runtime import dataframe_from_rows
from axlewatch.schemas import ALERT, MESSAGE
from axlewatch.sources.dataset import FleetData
from axlewatch.sources.documents import JsonDocumentStore
from axlewatch.sources.lake import RawLake
from axlewatch.sources.locations import open_table
from axlewatch.sources.topics import EARLIEST, LATEST
from axlewatch.streaming.control import Consumer, await_all, await_idle
from axlewatch.streaming.live import archive_readings, score_windows, start_live_job
from axlewatch.streaming.monitor import ProgressLog, consumer_lag
from axlewatch.streaming.replay import FailOnceDocumentStore
from tests.support import (
    NAN,
    StreamHarness,
    assert_same_rows,
    timestamp_at,
    reading,
    create_readings_df,
    collect_records,
    to_elapsed_seconds,
    collect_tuples,
)

SECONDS_PER_DAY = 86_400


@pytest.fixture
def feed(spark, folder):
    return StreamHarness(spark, folder)


@pytest.fixture
def lake(spark, folder):
    return RawLake(spark, f"{folder}/lake")


@pytest.fixture
def documents(spark, folder):
    return JsonDocumentStore(spark, f"{folder}/documents")


def read_stored_windows(documents):
    windows = collect_tuples(documents.read(), "window_start", "avg_vib", "readings")
    return [(to_elapsed_seconds(start), mean, count) for start, mean, count in windows]


def append_messages(feed, *messages: tuple[int, int, float]) -> None:
    """Append messages given as (partition, offset, arrival time in seconds) to the topic."""
    rows = [
        dict(zip(MESSAGE.names, (p, offset, timestamp_at(time), b"{}")))
        for p, offset, time in messages
    ]
    feed.topic.append(dataframe_from_rows(feed.topic.spark, MESSAGE, rows).coalesce(1))


def test_windows_are_emitted_once_across_restarts_and_repair_backfills_late_data(
    feed, documents
):
    def run_scoring(*reading_args):
        batch = [reading(*args) for args in reading_args]
        feed.run(lambda consumer: score_windows(consumer, documents), batch)
        return read_stored_windows(documents)

    initial_windows = [(-5, 2.0, 1), (0, 3.0, 2), (5, 4.5, 2), (10, 5.0, 1)]
    assert run_scoring((1, 2.0), (6, 4.0), (10, 5.0)) == []
    assert run_scoring((31, 1.0)) == initial_windows
    # Readings at -30s and 2s are too late for both of their windows; 19s is too late for only one.
    assert run_scoring((-30, 1.0), (2, 9.0), (19, 4.0)) == initial_windows
    assert run_scoring((60, 1.0)) == [
        *initial_windows,
        (15, 4.0, 1),
        (25, 1.0, 1),
        (30, 1.0, 1),
    ]

    readings_df = filter_valid_event_time(decode_measures(feed.topic.read()))
    repairs = collect_tuples(
        repair_windows(readings_df, documents), "window_start", "live_readings"
    )
    assert repairs == [
        (timestamp_at(-35), 0),
        (timestamp_at(-30), 0),
        (timestamp_at(-5), 1),
        (timestamp_at(0), 2),
        (timestamp_at(10), 1),
    ]
    assert repair_windows(readings_df, documents).isEmpty()
    closed_windows_df = scored_windows(readings_df).where(
        col("window_end") <= timestamp_at(50)
    )
    assert_same_rows(documents.read(), closed_windows_df)


def test_repair_ahead_of_stream_keeps_one_complete_document_per_window(feed, documents):
    def run_scoring(*seconds):
        feed.run(
            lambda consumer: score_windows(consumer, documents),
            list(map(reading, seconds)),
        )

    run_scoring(1, 31)
    feed.send([reading(61), reading(91)])
    readings_df = filter_valid_event_time(decode_measures(feed.topic.read()))
    repair_windows(readings_df, documents)
    run_scoring()
    assert read_stored_windows(documents) == [
        (start, 1.0, 1) for start in (-5, 0, 25, 30, 55, 60)
    ]

    repair_windows(readings_df.union(readings_df), documents)
    documents.upsert(
        scored_windows(readings_df).where(col("window_end") <= timestamp_at(70))
    )
    assert [count for _, _, count in read_stored_windows(documents)] == [2] * 6


def test_loads_and_repairs_read_only_affected_date_partitions(
    spark, tmp_path, documents
):
    def create_readings_at(*seconds):
        return filter_valid_event_time(
            create_readings_df(spark, [reading(second, 4.0) for second in seconds])
        )

    alerts_table = open_table(spark, f"{tmp_path}/alerts", ALERT)
    documents.upsert(
        scored_windows(
            create_readings_at(100, SECONDS_PER_DAY + 100, 2 * SECONDS_PER_DAY + 100)
        )
    )
    load_alerts(documents.read(), alerts_table, 1)
    # Corrupt the middle day's files so any read of that partition fails.
    middle_day_files = list(tmp_path.rglob("date=2025-01-02/part-*"))
    for file in middle_day_files:
        file.write_bytes(bytes(file.stat().st_size))

    repairs_df = repair_windows(
        create_readings_at(
            100, 101, 2 * SECONDS_PER_DAY + 200, 2 * SECONDS_PER_DAY + 900
        ),
        documents,
    )
    load_alerts(repairs_df, alerts_table, 2)
    load_alerts(documents.read(since=date(2025, 1, 3)), alerts_table, 3)
    other_days_df = alerts_table.read_dates(
        "window_start", [date(2025, 1, 1), date(2025, 1, 3)]
    )
    assert (len(middle_day_files), repairs_df.count()) == (2, 4)
    assert collect_tuples(other_days_df.groupBy("load_no").count()) == [(1, 4), (2, 2)]


def test_crash_between_write_and_checkpoint_creates_no_duplicates(feed, documents):
    feed.send(
        [reading(0, NAN), reading(0, 4.0, None), reading(0, None, ""), reading(20)]
    )
    failing_store = FailOnceDocumentStore(documents)
    failing_store.run(lambda: score_windows(feed.consumer(), failing_store))
    assert failing_store.crashed
    batch_df = scored_windows(
        filter_valid_event_time(decode_measures(feed.topic.read()))
    )
    assert_same_rows(
        documents.read(), batch_df.where(col("window_end") <= timestamp_at(10))
    )


def test_stream_scoring_supports_pandas_rule(feed, documents):
    rule = pandas_rule(lambda means: means.avg_vib / 2)
    feed.run(
        lambda consumer: score_windows(consumer, documents, rule),
        [reading(0), reading(20)],
    )
    assert collect_tuples(documents.read(), "anomaly_score") == [(0.5,), (0.5,)]


@pytest.mark.parametrize(
    ("first", "restart", "expected"),
    [(LATEST, EARLIEST, [2]), (EARLIEST, LATEST, [1, 2])],
)
def test_starting_offsets_apply_only_to_first_run(feed, lake, first, restart, expected):
    for rpm, starting_offsets in enumerate([first, restart], 1):
        feed.send([reading(rpm=rpm)])
        await_all(archive_readings(feed.consumer(starting_offsets), lake))
    assert [rpm for (rpm,) in collect_tuples(lake.read(), "rpm")] == expected


def test_starting_at_latest_offsets_consumes_new_messages_regardless_of_arrival_time(
    feed, lake
):
    for batch in ([(0, 5, 10), (1, 70, 8)], [(0, 6, 10), (1, 71, 9), (2, 0, 3)]):
        append_messages(feed, *batch)
        await_all(archive_readings(feed.consumer(LATEST), lake))
    assert lake.read().count() == 3


def test_default_triggers_are_30_seconds_for_archive_and_10_for_scoring(
    feed, lake, documents, monkeypatch
):
    monkeypatch.setattr(Consumer, "start", lambda consumer, _: consumer.every)
    feed.send([reading()])
    triggers = start_live_job(feed.topic, lake, documents, feed.checkpoint)
    assert triggers == ("30 seconds", "10 seconds")
    location_args = [
        f"--{name}=x" for name in ("topic", "lake", "documents", "checkpoint")
    ]
    options = build_parser().parse_args(["live", *location_args])
    assert (options.archive_every, options.score_every) == ("30 seconds", "10 seconds")


def test_sink_failure_stops_all_queries_and_propagates(spark, feed, lake):
    class FailingStore:
        def write_batch(self, windows, delivery):
            raise OSError("the store is down")

    feed.send([reading()])
    queries = start_live_job(
        feed.topic, lake, FailingStore(), feed.checkpoint, EARLIEST
    )
    with pytest.raises(StreamingQueryException, match="the store is down"):
        await_all(*queries)
    assert not spark.streams.active


def test_consumer_lag_counts_unread_and_dropped_messages(
    spark, folder, feed, documents
):
    log = ProgressLog(spark, f"{folder}/progress")
    with pytest.raises(LookupError):
        consumer_lag(spark.range(0), log)
    for batch in ([reading(100), reading(101)], [reading(0)]):
        query = feed.run(lambda consumer: score_windows(consumer, documents), batch)
        log.record({"scoring": query})
        log.record({"scoring": query})
    feed.send([reading(102)] * 4)
    lag_df = consumer_lag(feed.topic.read(), log)
    assert collect_tuples(lag_df, "messages_read", "dropped_as_late", "read_up_to") == [
        (3, 2, timestamp_at(2))
    ]
    assert collect_tuples(lag_df, "messages_behind", "seconds_behind") == [(4, 4.0)]
    assert log.read().count() == log.batches().count()


def test_consumer_lag_detects_lagging_partition(spark, tmp_path, lake):
    feed = StreamHarness(spark, f"{tmp_path}/a topic")
    log = ProgressLog(spark, f"{tmp_path}/progress")
    append_messages(feed, (0, 900, 60), (1, 0, 10))
    query = archive_readings(feed.consumer(), lake)
    await_all(query)
    log.record({"archive": query})
    append_messages(feed, *[(1, n, 10 + n) for n in range(1, 51)])
    lag_df = consumer_lag(feed.topic.read(), log)
    assert collect_tuples(lag_df, "messages_behind", "seconds_behind") == [(50, 50.0)]


def test_progress_log_retains_batches_evicted_from_recent_progress(
    spark, folder, feed, configure
):
    configure("spark.sql.streaming.numRecentProgressUpdates", "2")
    append_messages(feed, (0, 0, 0))
    consumer = Consumer(feed.topic, feed.checkpoint, EARLIEST, "10 milliseconds")
    query = consumer.start(consumer.messages().writeStream.format("noop"))
    log = ProgressLog(spark, f"{folder}/progress")
    queries = {"reader": query}
    try:
        with log.following(queries):
            for n in range(1, 6):
                append_messages(feed, (n, 0, n))
                await_idle(query)
            assert len(query.recentProgress) < 3
            log.await_caught_up(queries, 6, patience=30)
            with pytest.raises(TimeoutError):
                log.await_caught_up(queries, 7, patience=0.5)
    finally:
        query.stop()
    lag_df = consumer_lag(feed.topic.read(), log)
    assert collect_tuples(lag_df, "messages_read", "messages_behind") == [(6, 0)]


def test_both_streams_catch_up_after_outage(spark, awkward_dir):
    message_count = FleetData(spark, awkward_dir).sensor_topic.read().count()
    report = collect_records(
        consumer_lag_monitor(spark, awkward_dir), "moment", "stream"
    )
    assert [row["stream"] for row in report] == ["archive", "scoring"] * 2
    assert all(
        row["messages_read"] + row["messages_behind"] == message_count for row in report
    )
    assert [row["messages_behind"] > 0 for row in report] == [True, True, False, False]
    assert [row["dropped_as_late"] > 0 for row in report] == [False, False, False, True]


def test_live_job_with_production_triggers_consumes_messages_sent_while_running(
    spark, awkward_dir
):
    messages_df = FleetData(spark, awkward_dir).sensor_topic.read()
    (topic_stats,) = collect_tuples(messages_df.agg(F.count("*"), F.max("broker_time")))
    progress = collect_tuples(
        stream_live_triggers(spark, awkward_dir),
        "stream",
        "messages_read",
        "read_up_to",
    )
    assert progress == [("archive", *topic_stats), ("scoring", *topic_stats)]
