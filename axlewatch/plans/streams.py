"""Replays of the captured sensor topic and request log through streams other than the live job."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from axlewatch.jobs.training import promote_best_model, train_on_window_means
from axlewatch.plans.live import MIDNIGHT, QUARTER_HOURS
from axlewatch.plans.workspace import Workspace, empty_if_no_model
from axlewatch.schemas import DAILY, MESSAGE_KEY
from axlewatch.sources.segments import SegmentedTable
from axlewatch.sources.topics import EARLIEST, FileTopic
from axlewatch.sources.warehouse import DailyTotalsTable
from axlewatch.streaming import alerts, ingest, scoring
from axlewatch.streaming.control import Consumer, await_all, await_idle
from axlewatch.streaming.replay import split_by_arrival_time


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that would silently decode to nulls and return them with the reason.

    Each row identifies a message by partition and offset. Its `reason` is `malformed`, `mistyped`,
    `no_vehicle` or `no_event_time`. The quarantine table stores the raw payload to help debug the
    producer.
    """
    workspace = Workspace(spark, data_dir)
    sinks = ingest.ValidationSinks.in_folder(spark, workspace.path("messages"))
    workspace.replay_sensors(
        lambda consumer: ingest.quarantine_messages(consumer, sinks)
    )
    payload_size = octet_length("payload").alias("payload_bytes")
    return sinks.quarantine.read().select(*MESSAGE_KEY, "reason", payload_size)


def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, stop: datetime = MIDNIGHT
) -> DataFrame:
    """Deduplicate streamed readings, including duplicates that arrive after a restart.

    Producer retries would otherwise double-count readings. The deduplication key is vehicle id,
    event time and the three measures. Readings without a vehicle id or event time are dropped.
    """
    workspace = Workspace(spark, data_dir)
    reading_table = workspace.new_table("readings", ingest.TIMESTAMPED_READING)
    workspace.replay_sensors(
        lambda consumer: ingest.drop_redeliveries(consumer, reading_table), [stop]
    )
    return reading_table.read()


def stream_daily_upsert(
    spark: SparkSession, data_dir: str, stop: datetime = MIDNIGHT
) -> DataFrame:
    """Upsert the stream into the daily table, with late readings updating earlier days.

    Each micro-batch is merged into the stored table, so it always matches a batch aggregation of
    the messages consumed so far. Returns one row per vehicle and date, including null keys.
    """
    workspace = Workspace(spark, data_dir)
    daily_table = DailyTotalsTable(spark, workspace.path("daily"))
    workspace.replay_sensors(
        lambda consumer: ingest.update_daily_table(consumer, daily_table), [stop]
    )
    return daily_table.means().select(DAILY.names)


def stream_latest_state(
    spark: SparkSession, data_dir: str, stop: datetime = MIDNIGHT
) -> DataFrame:
    """Return each vehicle's latest reading, maintained across a restart for use in dashboards.

    Readings are ordered by event time, so a late message cannot overwrite newer state. All values
    in a row come from the same reading; `readings` counts the vehicle's timestamped readings.
    """
    workspace = Workspace(spark, data_dir)
    state_table = ingest.vehicle_state_table(spark, workspace.path("states"))
    workspace.replay_sensors(
        lambda consumer: ingest.update_vehicle_states(consumer, state_table), [stop]
    )
    return state_table.read()


def stream_silent_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an inactivity alert each time a vehicle stops reporting for over a minute.

    A failed unit raises no vibration alerts, so it is detected by inactivity instead. Each row has
    the `last_seen` time, the timeout timestamp and the reading count since the previous alert.
    """
    workspace = Workspace(spark, data_dir)
    alert_table = workspace.new_table("notices", alerts.INACTIVITY_ALERT)
    workspace.replay_sensors(
        lambda consumer: alerts.report_silences(consumer, alert_table)
    )
    return alert_table.read()


def stream_fleet_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fleet-wide windows, alerts, alerting vehicles and peak vibration per completed minute.

    Each vehicle window is assigned to the minute in which it ends. The peak is the maximum finite
    mean vibration, and only vehicles with an id count as alerting.
    """
    workspace = Workspace(spark, data_dir)
    dashboard_table = workspace.new_table("dashboard", alerts.FLEET_MINUTE)
    workspace.replay_sensors(
        lambda consumer: alerts.summarize_fleet(consumer, dashboard_table)
    )
    return dashboard_table.read()


def stream_confirmed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each live vibration alert against the current model's predictions for its readings.

    The rule uses only vibration, while the model uses all three measures. An alert is `confirmed`
    when the model flags a majority of its valid readings.
    """
    workspace = Workspace(spark, data_dir)
    model = workspace.models.load()
    alert_table = workspace.new_table("alerts", alerts.CHECKED_ALERT)
    workspace.replay_sensors(
        lambda consumer: alerts.confirm_alerts(consumer, model, alert_table)
    )
    return alert_table.read()


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current model's score and prediction for every message in the sensor stream.

    No messages are dropped. Those without three finite measures get a null score, while those
    without a vehicle id or event time are scored as usual.
    """
    workspace = Workspace(spark, data_dir)
    model = workspace.models.load()
    prediction_table = workspace.new_table("verdicts", scoring.READING_PREDICTION)
    workspace.replay_sensors(
        lambda consumer: scoring.score_readings(consumer, model, prediction_table)
    )
    return prediction_table.read()


def stream_model_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid streamed request with the model version active when it was received.

    The version is selected by `received_at` rather than processing time, so replays are
    deterministic. Requests that predate all versions get null predictions.
    """
    workspace = Workspace(spark, data_dir)
    prediction_table = workspace.new_table("verdicts", scoring.REQUEST_PREDICTION)
    requests = workspace.requests.read_stream()
    await_all(
        scoring.serve_requests(
            requests, workspace.models, prediction_table, workspace.path("checkpoint")
        )
    )
    return prediction_table.read()


def stream_follow_promotions(
    spark: SparkSession,
    data_dir: str,
    promotion: datetime = QUARTER_HOURS[0],
    rollback: datetime = QUARTER_HOURS[2],
) -> DataFrame:
    """Score every message in a single running stream across a model promotion and rollback.

    The oldest model serves first. At arrival time `promotion`, the model with the best F1 on the
    features is promoted; at `rollback`, the promotion is reverted. The stream is not notified of
    either change, and each row records the version resolved from the registry.
    """
    workspace = Workspace(spark, data_dir)
    registry = workspace.models.copy_to(workspace.new_registry())
    registry.promote(registry.versions().agg(F.min("model_version")).first()[0])
    topic = FileTopic(spark, workspace.path("topic"))
    prediction_table = SegmentedTable(
        spark, workspace.path("verdicts"), scoring.VERSIONED_PREDICTION
    )
    before_promotion, after_promotion, after_rollback = split_by_arrival_time(
        workspace.sensor_topic.read(), [promotion, rollback]
    )

    topic.append(before_promotion)
    consumer = Consumer(
        topic, workspace.path("checkpoint"), EARLIEST, "100 milliseconds"
    )
    query = scoring.score_with_promoted(consumer, registry, prediction_table)
    try:
        await_idle(query)
        promote_best_model(workspace.features, registry)
        topic.append(after_promotion)
        await_idle(query)
        registry.roll_back()
        topic.append(after_rollback)
        await_idle(query)
    finally:
        query.stop()
    columns = ("vehicle_id", "model_version", "isolation_score", "anomaly")
    return prediction_table.read().select(*MESSAGE_KEY, *columns)


@empty_if_no_model(scoring.WINDOW_PREDICTION)
def window_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score finalized stream windows with a forest trained on lake windows instead of the rule.

    Window means have lower variance than individual readings and need a dedicated model, which is
    registered before the stream starts. Windows with a non-finite mean are excluded.
    """
    workspace = Workspace(spark, data_dir)
    registry = workspace.new_registry()
    prediction_table = workspace.new_table("verdicts", scoring.WINDOW_PREDICTION)
    model = registry.load(train_on_window_means(workspace.lake, registry))
    workspace.replay_sensors(
        lambda consumer: scoring.score_window_means(consumer, model, prediction_table)
    )
    return prediction_table.read()
