"""Shipment events: archive, current status, delay reports and models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from axlewatch.models import shipments as models
from axlewatch.operators.codec import decode
from axlewatch.operators.shipments import DELAY_COLUMN, lane_delays
from axlewatch.plans.workspace import Workspace, empty_if_no_model, utc
from axlewatch.schemas import SHIPMENT, record
from axlewatch.sources.tables import SourceBatchId
from axlewatch.sources.warehouse import ShipmentStatusTable
from axlewatch.streaming import shipments as streams

# Default times for the archive replay's restart and for the train/test split.
REPLAY_STOP = utc("2025-02-28 00:00")
TEST_SPLIT_CUTOFF = utc("2025-02-19 00:00")

_EVENT_FIELDS = {"shipment_id": "string", "event_time": "timestamp"}


def shipment_stream_archive(
    spark: SparkSession, data_dir: str, stop: datetime = REPLAY_STOP
) -> DataFrame:
    """Archive the shipment topic across a restart and return the archive, with one row per message.

    Rows include their partition and offset to verify that no message was lost or duplicated. Late
    and malformed events are retained, the latter with null fields.
    """
    workspace = Workspace(spark, data_dir)
    archive_table = workspace.new_table("archive", streams.ARCHIVED_SHIPMENT)
    workspace.replay_shipments(
        lambda consumer: streams.archive_shipments(consumer, archive_table), [stop]
    )
    return archive_table.read().drop("timestamp")


def shipment_stream_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the shipment stream's delays and temperature anomalies by hour and risk factor.

    No watermark is used because shipment events can arrive days late. A late event updates the
    aggregate for its event-time hour.
    """
    workspace = Workspace(spark, data_dir)
    risk_table = streams.hourly_risk_table(spark, workspace.path("hourly_risk"))
    workspace.replay_shipments(
        lambda consumer: streams.update_hourly_risk(consumer, risk_table)
    )
    return risk_table.read().drop("event_date")


def shipment_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history, upsert the topic's events and return each shipment's current status.

    All status fields come from the latest event by event time, so a late event is counted but never
    overwrites a newer one. Events without an id or event time are excluded.
    """
    workspace = Workspace(spark, data_dir)
    status_table = ShipmentStatusTable(spark, workspace.path("statuses"))
    status_table.add_events(workspace.shipments.read(), SourceBatchId("history"))
    status_table.add_events(
        decode(workspace.shipment_topic.read(), SHIPMENT), SourceBatchId("topic")
    )
    return status_table.statuses()


def shipment_lane_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare carriers on each lane by delay and temperature anomalies.

    Returns one row per origin, destination and carrier (names are not normalized), with the mean
    and exact 90th percentile of the non-null delays.
    """
    return lane_delays(Workspace(spark, data_dir).shipments.read())


@empty_if_no_model(
    record(**_EVENT_FIELDS, actual_delay_minutes="integer", predicted_delay="double")
)
def shipment_delay_regression(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_SPLIT_CUTOFF
) -> DataFrame:
    """Train a delay regression model and return the actual and predicted delays for the test set.

    The features are lane, carrier, planned days and risk factor. Training uses only events before
    `test_from`, so the returned predictions are out-of-sample.
    """
    events = Workspace(spark, data_dir).shipments.read()
    train_events, test_events = models.split_by_time(events, DELAY_COLUMN, test_from)
    return models.with_predicted_delay(
        test_events, models.fit_delay_model(train_events)
    )


@empty_if_no_model(
    record(**_EVENT_FIELDS, temperature_anomaly="boolean", probability="double")
)
def shipment_temperature_classifier(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_SPLIT_CUTOFF
) -> DataFrame:
    """Train a temperature anomaly classifier and return labels and probabilities for the test set.

    Uses the same features and train/test split at `test_from` as the delay model.
    """
    events = Workspace(spark, data_dir).shipments.read()
    train_events, test_events = models.split_by_time(
        events, models.TEMPERATURE_ANOMALY, test_from
    )
    return models.with_temperature_risk(
        test_events, models.fit_temperature_model(train_events)
    )


@empty_if_no_model(streams.FORECAST)
def shipment_stream_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each streamed event's delay and temperature risk with models trained on history.

    Returns one row per message with a shipment id. The forecast uses only features that are
    available before the outcome is known.
    """
    workspace = Workspace(spark, data_dir)
    forecaster = models.ShipmentForecaster.fit(workspace.shipments.read())
    forecast_table = workspace.new_table("forecasts", streams.FORECAST)
    workspace.replay_shipments(
        lambda consumer: streams.forecast_shipments(
            consumer, forecaster, forecast_table
        )
    )
    return forecast_table.read()
