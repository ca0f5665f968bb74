"""The fleet dataset: a directory of Parquet tables used as input by the named queries."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from axlewatch.schemas import CSV_LINE, FEATURES, REQUEST, SHIPMENT
from axlewatch.sources.lake import RawLake
from axlewatch.sources.tables import FileTable
from axlewatch.sources.topics import FileTopic


class FleetData:
    """Lazily read input tables, each a file or directory at `<folder>/<name>.parquet`."""

    def __init__(self, spark: SparkSession, folder: str):
        def make_table(name: str, schema: StructType) -> FileTable:
            return FileTable(spark, f"{folder}/{name}.parquet", schema)

        self.lake = RawLake(spark, f"{folder}/raw_readings.parquet")
        self.features = make_table("features", FEATURES)
        self.csv_lines = make_table("feature_csv_lines", CSV_LINE)
        self.requests = make_table("predict_requests", REQUEST)
        self.shipments = make_table("shipment_events", SHIPMENT)
        self.sensor_topic = FileTopic(spark, f"{folder}/sensor_messages.parquet")
        self.shipment_topic = FileTopic(spark, f"{folder}/shipment_messages.parquet")
