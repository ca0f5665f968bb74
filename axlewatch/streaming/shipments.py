"""Streaming jobs that consume the shipment topic."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from axlewatch.functions.clock import utc_date
from axlewatch.models.shipments import INPUT_COLUMNS, ShipmentForecaster
from axlewatch.operators.codec import decode, with_event_time
from axlewatch.operators.shipments import DELAY_COLUMN, hourly_risk
from axlewatch.schemas import MESSAGE, MESSAGE_KEY, SHIPMENT, fields_of, record
from axlewatch.sources.keyed import KeyedTable
from axlewatch.sources.tables import FileTable
from axlewatch.streaming.control import Consumer, foreach_batch_writer

ARCHIVED_SHIPMENT = record(
    **fields_of(MESSAGE, *MESSAGE_KEY),
    shipment_id="string",
    event_time="timestamp",
    **fields_of(SHIPMENT, *SHIPMENT.names[1:]),
)
FORECAST = record(
    **fields_of(MESSAGE, *MESSAGE_KEY),
    shipment_id="string",
    predicted_delay="double",
    probability="double",
)
HOURLY_RISK = record(
    hour_start="timestamp",
    risk_factor="string",
    event_count="long",
    avg_delay="double",
    max_delay="integer",
    temperature_anomalies="long",
    event_date="date",
)


def archive_shipments(consumer: Consumer, archive: FileTable) -> StreamingQuery:
    """Append an `ARCHIVED_SHIPMENT` per message, including late and malformed messages."""
    events = with_event_time(decode(consumer.messages(), SHIPMENT))
    return consumer.start(archive.stream_writer(events))


def forecast_shipments(
    consumer: Consumer, forecaster: ShipmentForecaster, output: FileTable
) -> StreamingQuery:
    """Append a `FORECAST` per event with a non-null `shipment_id`, without state or a shuffle."""
    events = decode(consumer.messages(), SHIPMENT, ["shipment_id", *INPUT_COLUMNS])
    forecasts = forecaster.transform(events.where(col("shipment_id").isNotNull()))
    return consumer.start(output.stream_writer(forecasts))


def hourly_risk_table(spark: SparkSession, path: str) -> KeyedTable:
    keys = ["event_date", "hour_start", "risk_factor"]
    return KeyedTable(spark, path, HOURLY_RISK, keys, partition_by="event_date")


def update_hourly_risk(consumer: Consumer, table: KeyedTable) -> StreamingQuery:
    """Upsert hourly aggregates per risk factor. Late events update their event-time hour."""
    required_columns = ["timestamp", "risk_factor", DELAY_COLUMN, "temperature_anomaly"]
    hourly_stats = hourly_risk(decode(consumer.messages(), SHIPMENT, required_columns))
    stats_with_date = hourly_stats.withColumn("event_date", utc_date("hour_start"))
    writer = foreach_batch_writer(stats_with_date, table.upsert)
    return consumer.start(writer.outputMode("update"))
