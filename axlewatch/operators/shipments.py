"""Aggregates over shipment events."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, struct

from axlewatch.functions.clock import HOUR, period_start
from axlewatch.operators.codec import filter_valid_event_time
from axlewatch.operators.quantiles import interpolated_quantile, rank_values

LANE_KEY = ("origin", "destination", "carrier")
DELAY_COLUMN = "actual_delay_minutes"

# A shipment's current status is its latest event; the remaining fields break ties, in order.
STATUS_FIELDS = ("event_time", DELAY_COLUMN, "risk_factor", "carrier")


def lane_delays(events: DataFrame) -> DataFrame:
    """Aggregate volume, delay and temperature anomalies per origin, destination and carrier."""
    # A struct join key matches even when some of its fields are null.
    lanes = events.withColumn("lane", struct(*LANE_KEY))
    lane_stats = lanes.groupBy("lane").agg(
        count("*").alias("event_count"),
        count_distinct("shipment_id").alias("shipments"),
        avg(DELAY_COLUMN).alias("avg_delay"),
        avg(col("temperature_anomaly").cast("int")).alias("temperature_anomaly_rate"),
    )
    delay_counts = lanes.groupBy("lane", DELAY_COLUMN).agg(
        count(DELAY_COLUMN).alias("copies")
    )
    p90_delays = (
        rank_values(delay_counts, ["lane"], DELAY_COLUMN)
        .groupBy("lane")
        .agg(interpolated_quantile(DELAY_COLUMN, Fraction(9, 10)).alias("p90_delay"))
    )
    return lane_stats.join(p90_delays, "lane").select(
        "lane.*",
        "event_count",
        "shipments",
        "avg_delay",
        "p90_delay",
        "temperature_anomaly_rate",
    )


def hourly_risk(events: DataFrame) -> DataFrame:
    """Aggregate delay and temperature anomalies per event-time hour and risk factor."""
    return (
        filter_valid_event_time(events)
        .groupBy(period_start("event_time", HOUR).alias("hour_start"), "risk_factor")
        .agg(
            count("*").alias("event_count"),
            avg(DELAY_COLUMN).alias("avg_delay"),
            F.max(DELAY_COLUMN).alias("max_delay"),
            count_if("temperature_anomaly").alias("temperature_anomalies"),
        )
    )


def latest_status(events: DataFrame) -> DataFrame:
    """Return the latest event (as a `status` struct) and `event_count` per non-null shipment id."""
    return (
        filter_valid_event_time(events.where(col("shipment_id").isNotNull()))
        .groupBy("shipment_id")
        .agg(
            F.max(struct(*STATUS_FIELDS)).alias("status"),
            count("*").alias("event_count"),
        )
    )
