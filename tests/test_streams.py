import math
from datetime import datetime, timezone

import pytest

from axlewatch.jobs.training import train_on_window_means
from axlewatch.models.registry import ModelRegistry
from axlewatch.operators.codec import decode
from axlewatch.schemas import MEANS, READING, REQUEST
from axlewatch.sources.dataset import FleetData
from axlewatch.sources.segments import SegmentedTable
from axlewatch.sources.tables import FileTable
from axlewatch.streaming import alerts, ingest, scoring, shipments
from axlewatch.streaming.control import await_all
from axlewatch.streaming.publish import publish_stream
from tests.support import (
    NAN,
    StreamHarness,
    timestamp_at,
    reading,
    create_readings_df,
    create_requests_df,
    collect_tuples,
)


@pytest.fixture
def feed(spark, folder):
    return StreamHarness(spark, folder)


@pytest.fixture
def table(spark, folder):
    return lambda schema, name="output": FileTable(spark, f"{folder}/{name}", schema)


def test_every_message_is_accepted_or_quarantined_with_raw_payload(spark, folder, feed):
    sinks = ingest.ValidationSinks.in_folder(spark, f"{folder}/messages")
    # The second and third payloads are synthetic and deliberately malformed.
    payloads = [reading(vibration=None), b"\xff\x00", None, reading()]
    feed.run(lambda consumer: ingest.quarantine_messages(consumer, sinks), payloads)
    assert collect_tuples(sinks.accepted.read(), "msg_offset", "rpm") == [
        (0, 2000),
        (3, 2000),
    ]
    quarantined = collect_tuples(sinks.quarantine.read(), "msg_offset", "payload")
    assert quarantined == [(1, b"\xff\x00"), (2, None)]


@pytest.mark.parametrize("memory", [None, "1 hour"])
def test_deduplicates_equivalent_readings_with_different_serializations(
    feed, table, memory
):
    sink = table(ingest.TIMESTAMPED_READING)
    first_batch = [
        reading(0, 0.0),
        reading(0, NAN),
        reading(0, None),
        reading(0, None),
        reading(99_000),
    ]
    duplicates = [
        reading(0, -0.0, timestamp="2025-01-01 01:00:00+01:00"),
        reading(0, NAN, location={}),
    ]
    for batch in (first_batch, [*duplicates, reading(0, 2.0)]):
        feed.run(
            lambda consumer: ingest.drop_redeliveries(consumer, sink, memory), batch
        )
    vibrations = [value for (value,) in collect_tuples(sink.read(), "vibration")]
    assert vibrations[:-1] == [None, 0.0, 1.0, 2.0] and math.isnan(vibrations[-1])


def test_duplicates_are_reduced_before_shuffle(feed, table, capsys):
    sink = table(ingest.TIMESTAMPED_READING)
    query = feed.run(
        lambda consumer: ingest.drop_redeliveries(consumer, sink), [reading()] * 500
    )
    assert sink.read().count() == 1
    query.explain()
    plan = capsys.readouterr().out
    assert plan.index("Exchange hashpartitioning") < plan.index("MapInArrow")


def test_vehicle_state_is_latest_reading_by_event_time(spark, folder, feed):
    state_table = ingest.vehicle_state_table(spark, f"{folder}/states")
    first_batch = [reading(10, 1.0), reading(10, None), reading(0, 5.0, "parked")]
    for batch in (first_batch, [reading(5, 9.0), reading(20, 9.0, None)]):
        feed.run(
            lambda consumer: ingest.update_vehicle_states(consumer, state_table), batch
        )
    assert collect_tuples(
        state_table.read(), "vehicle_id", "event_time", "vibration", "readings"
    ) == [
        ("parked", timestamp_at(0), 5.0, 1),
        ("van-1", timestamp_at(10), None, 3),
    ]


def test_inactivity_alert_fires_once_without_new_message_from_vehicle(feed, table):
    alert_table = table(alerts.INACTIVITY_ALERT)

    def run(*readings):
        feed.run(
            lambda consumer: alerts.report_silences(consumer, alert_table), readings
        )
        return collect_tuples(alert_table.read())

    assert run(reading(0), reading(60), reading(129.999, vehicle_id="other")) == []
    expected_alert = ("van-1", timestamp_at(60), timestamp_at(120), 2)
    assert run(reading(130, vehicle_id="other")) == [expected_alert]
    assert run(reading(135), reading(900, vehicle_id=None)) == [expected_alert]


def test_dashboard_emits_closed_windows_and_counts_distinct_vehicles(feed, table):
    dashboard = table(alerts.FLEET_MINUTE)
    first_batch = [reading(10, 4.0), reading(10, 5.0, None), reading(30, NAN, "broken")]
    for batch in (first_batch, [reading(54, 4.5), reading(70)]):
        assert dashboard.read_or_empty().isEmpty()
        feed.run(lambda consumer: alerts.summarize_fleet(consumer, dashboard), batch)
    assert collect_tuples(dashboard.read()) == [(timestamp_at(0), 8, 6, 1, 5.0)]


def test_late_shipment_event_updates_its_hourly_aggregate(spark, folder, feed):
    risk_table = shipments.hourly_risk_table(spark, f"{folder}/hours")
    for events in ([("01", 10), ("09", 0)], [("01", 30)]):
        batch = [
            {"timestamp": f"2025-01-{day}", "actual_delay_minutes": delay}
            for day, delay in events
        ]
        feed.run(
            lambda consumer: shipments.update_hourly_risk(consumer, risk_table), batch
        )
    assert collect_tuples(risk_table.read(), "event_count", "avg_delay") == [
        (1, 0.0),
        (2, 20.0),
    ]


def test_running_stream_switches_to_new_model_version(
    spark, folder, table, awkward_dir
):
    old_model, new_model, _ = ModelRegistry(spark, awkward_dir).load_all().values()
    registry = ModelRegistry(spark, f"{folder}/models")
    source = table(REQUEST, "inbox")
    sink = table(scoring.REQUEST_PREDICTION)

    def send_requests(request_id: int, received_at: datetime) -> None:
        bodies = [{"temperature": 90, "vibration": 2, "rpm": 2000}, "not a request"]
        source.append(
            create_requests_df(spark, bodies, request_id, received_at).coalesce(1)
        )

    registry.register(old_model.setThreshold(1.0))
    before_rollover = datetime.now(timezone.utc)
    send_requests(0, timestamp_at(0))
    send_requests(10, before_rollover)
    query = scoring.serve_requests(
        source.read_stream(), registry, sink, f"{folder}/checkpoint", "200 milliseconds"
    )
    try:
        query.processAllAvailable()
        registry.register(new_model.setThreshold(0.0))
        send_requests(20, datetime.now(timezone.utc))
        send_requests(30, before_rollover)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(sink.read(), "request_id", "model_version", "anomaly") == [
        (0, None, None),
        (10, 1, False),
        (20, 2, True),
        (30, 1, False),
    ]


def test_publish_stream_assigns_unique_offsets(spark, feed, table):
    outbox = table(READING, "outbox")
    for start_rpm in (0, 10):
        outbox.append(
            create_readings_df(spark, [reading(rpm=start_rpm + n) for n in range(10)])
        )
        await_all(
            publish_stream(outbox.read_stream(), READING, feed.topic, feed.checkpoint)
        )
    published_df = decode(feed.topic.read(), READING)
    assert collect_tuples(published_df, "rpm") == [(n,) for n in range(20)]
    assert len(set(collect_tuples(published_df, "partition_no", "msg_offset"))) == 20


def test_window_open_during_promotion_is_scored_entirely_by_new_model(
    spark, folder, feed, awkward_dir, data_root
):
    registry = ModelRegistry(spark, f"{folder}/models")
    lakes = [
        FleetData(spark, path).lake
        for path in (awkward_dir, str(data_root / "sf0.001"))
    ]
    old_version, new_version = (train_on_window_means(lake, registry) for lake in lakes)
    sink = SegmentedTable(
        spark, f"{folder}/verdicts", scoring.VERSIONED_WINDOW_PREDICTION
    )

    def start_scoring(consumer):
        return scoring.score_windows_with_promoted(consumer, registry, sink)

    registry.promote(old_version)
    feed.run(start_scoring, [reading(1, 1.0), reading(101, 2.0)])
    registry.promote(new_version)
    feed.run(start_scoring, [reading(102, 4.0), reading(200)])
    predictions_df = sink.read()
    assert (
        collect_tuples(predictions_df, "model_version", "avg_vib")
        == [(old_version, 1.0)] * 2 + [(new_version, 3.0)] * 2
    )
    assert len(set(collect_tuples(predictions_df, "threshold"))) == 2
    for version in (old_version, new_version):
        version_df = predictions_df.where(predictions_df.model_version == version)
        expected_df = registry.load(version).transform(version_df.select(*MEANS))
        assert collect_tuples(version_df, "isolation_score") == collect_tuples(
            expected_df, "isolation_score"
        )
