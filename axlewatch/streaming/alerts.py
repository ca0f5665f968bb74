"""Streaming queries that emit alerts and summaries once the watermark closes their windows."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, session_window, window
from pyspark.sql.streaming import StreamingQuery

from axlewatch.functions.measures import finite_value, is_alert
from axlewatch.models.forest import IsolationForestModel
from axlewatch.operators.codec import decode_measures
from axlewatch.operators.spans import SESSION_GAP_SECONDS
from axlewatch.operators.windows import window_means, with_window_bounds
from axlewatch.schemas import SCORED_WINDOW, fields_of, record
from axlewatch.sources.tables import FileTable
from axlewatch.streaming.control import Consumer
from axlewatch.streaming.live import with_watermark

INACTIVITY_ALERT = record(
    vehicle_id="string", last_seen="timestamp", silent_at="timestamp", readings="long"
)
FLEET_MINUTE = record(
    minute_start="timestamp",
    all_windows="long",
    alert_windows="long",
    alerting_vehicles="long",
    peak_avg_vib="double",
)
CHECKED_ALERT = record(
    **fields_of(SCORED_WINDOW, "vehicle_id", "window_start", "avg_vib"),
    scored_readings="long",
    model_flags="long",
    max_score="double",
    confirmed="boolean",
)


def report_silences(
    consumer: Consumer, notices: FileTable, seconds: int = SESSION_GAP_SECONDS
) -> StreamingQuery:
    """Append an `INACTIVITY_ALERT` when a vehicle sends no readings for more than `seconds`.

    Other vehicles advance the watermark, so the alert fires even if the vehicle never sends again.
    """
    readings = decode_measures(consumer.messages(), ()).where(
        col("vehicle_id").isNotNull()
    )
    sessions = (
        with_watermark(readings)
        .groupBy("vehicle_id", session_window("event_time", f"{seconds} seconds"))
        .agg(F.max("event_time").alias("last_seen"), count("*").alias("readings"))
        .withColumn("silent_at", col("session_window.end"))
    )
    return consumer.start(notices.stream_writer(sessions))


def summarize_fleet(consumer: Consumer, dashboard: FileTable) -> StreamingQuery:
    """Append a `FLEET_MINUTE` summary of the vehicle windows ending in each completed minute."""
    readings = with_watermark(decode_measures(consumer.messages(), ["vibration"]))
    is_alerting_vehicle = col("vehicle_id").isNotNull() & (col("alert_windows") > 0)
    minute_summaries = (
        window_means(readings, measures=("vibration",))
        # Pre-aggregate by vehicle and minute to count distinct vehicles without collecting a set.
        .groupBy("vehicle_id", window("window", "1 minute"))
        .agg(
            count("*").alias("all_windows"),
            count_if(is_alert()).alias("alert_windows"),
            F.max(finite_value("avg_vib")).alias("peak_avg_vib"),
        )
        .groupBy("window")
        .agg(
            F.sum("all_windows").alias("all_windows"),
            F.sum("alert_windows").alias("alert_windows"),
            count_if(is_alerting_vehicle).alias("alerting_vehicles"),
            F.max("peak_avg_vib").alias("peak_avg_vib"),
        )
        .withColumn("minute_start", col("window.start"))
    )
    return consumer.start(dashboard.stream_writer(minute_summaries))


def confirm_alerts(
    consumer: Consumer, model: IsolationForestModel, alerts: FileTable
) -> StreamingQuery:
    """Append a `CHECKED_ALERT` per alert window, confirmed if the model flags most of its readings.

    Readings are scored before windowing, so the rule and the model share a single aggregation.
    """
    readings = model.transform(with_watermark(decode_measures(consumer.messages())))
    windows = window_means(
        readings,
        count("isolation_score").alias("scored_readings"),
        count_if("anomaly").alias("model_flags"),
        F.max("isolation_score").alias("max_score"),
        measures=("vibration",),
    )
    checked_alerts = (
        with_window_bounds(windows)
        .where(is_alert())
        .withColumn("confirmed", 2 * col("model_flags") > col("scored_readings"))
    )
    return consumer.start(alerts.stream_writer(checked_alerts))
