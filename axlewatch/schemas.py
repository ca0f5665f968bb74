"""Explicit schemas for messages and tables. Readers never use schema inference."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    MapType,
    StringType,
    StructType,
)


def record(**fields: str | DataType) -> StructType:
    """Build a schema of nullable fields, in the order given."""
    schema = StructType()
    for name, data_type in fields.items():
        schema.add(name, data_type)
    return schema


def fields_of(schema: StructType, *names: str) -> dict[str, DataType]:
    """Map the given field names (all by default) to their types, for unpacking into `record`."""
    return {name: schema[name].dataType for name in names or schema.names}


# The three sensor measures, in model feature index order, and the column names of their means.
MEASURES = ("temperature", "vibration", "rpm")
MEANS = ("avg_temp", "avg_vib", "avg_rpm")
DAILY_MEANS = ("avg_temp_daily", "avg_vib_daily", "avg_rpm_daily")

MESSAGE_KEY = ("partition_no", "msg_offset")
MESSAGE = record(
    partition_no="long", msg_offset="long", broker_time="timestamp", payload="binary"
)

# Wire format of the sensor topic, and the schema of the raw lake.
READING = record(
    vehicle_id="string",
    timestamp="string",
    temperature="double",
    vibration="double",
    rpm="integer",
    location=MapType(StringType(), DoubleType()),
)

# Wire format of the shipment topic.
SHIPMENT = record(
    shipment_id="string",
    timestamp="string",
    origin="string",
    destination="string",
    carrier="string",
    estimated_delivery_days="integer",
    actual_delay_minutes="integer",
    risk_factor="string",
    temperature_anomaly="boolean",
)

SCORED_WINDOW = record(
    vehicle_id="string",
    window_start="timestamp",
    window_end="timestamp",
    avg_temp="double",
    avg_vib="double",
    avg_rpm="double",
    readings="long",
    anomaly_score="double",
)

DAILY = record(
    vehicle_id="string",
    reading_date="date",
    avg_temp_daily="double",
    avg_vib_daily="double",
    avg_rpm_daily="double",
    readings_count="long",
)

ALERT = record(
    **fields_of(SCORED_WINDOW, "vehicle_id", "window_start", "window_end", "avg_vib"),
    load_no="integer",
)

SNAPSHOT = record(**fields_of(READING, *MEASURES), is_anomaly="integer")
FEATURES = record(id="long", **fields_of(SNAPSHOT))
CSV_LINE = record(file_id="long", line_no="long", line="string")

REQUEST = record(request_id="long", received_at="timestamp", body="string")

# Node 1 is a tree's root and node i has children 2i and 2i + 1. Leaves have a null feature.
NODE = record(
    node_no="integer", feature="integer", split_value="double", row_count="integer"
)
TREE = record(tree_no="long", nodes=ArrayType(NODE))
