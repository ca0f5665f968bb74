"""Inputs, scratch storage and helpers for a single run of a named query."""

from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import cached_property, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from axlewatch.models.errors import InsufficientDataError
from axlewatch.models.registry import ModelRegistry
from axlewatch.runtime import dataframe_from_rows, new_scratch_dir
from axlewatch.sources.dataset import FleetData
from axlewatch.sources.lake import RawLake
from axlewatch.sources.tables import FileTable
from axlewatch.streaming.replay import StreamJob, replay

Query = Callable[[SparkSession, str], DataFrame]


class Workspace(FleetData):
    """A data directory's input tables and models, plus a new scratch directory for all output."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(spark, data_dir)
        self.spark = spark
        self.models = ModelRegistry(spark, data_dir)

    @cached_property
    def scratch(self) -> str:
        return new_scratch_dir(self.spark, "run")

    def path(self, name: str) -> str:
        return f"{self.scratch}/{name}"

    def new_table(self, name: str, schema: StructType) -> FileTable:
        return FileTable(self.spark, self.path(name), schema)

    def imported_lake(self) -> RawLake:
        """Create a new lake seeded with the data directory's readings."""
        lake = RawLake(self.spark, self.path("lake"))
        lake.append(self.lake.read())
        return lake

    def new_registry(self) -> ModelRegistry:
        return ModelRegistry.named(self.spark, self.path("models"))

    def replay_sensors(
        self, job: StreamJob, stop_times: Sequence[datetime] = ()
    ) -> None:
        replay(self.sensor_topic, self.path("sensors"), job, stop_times)

    def replay_shipments(
        self, job: StreamJob, stop_times: Sequence[datetime] = ()
    ) -> None:
        replay(self.shipment_topic, self.path("shipments"), job, stop_times)


def utc(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=timezone.utc)


def empty_if_no_model(schema: StructType) -> Callable[[Query], Query]:
    """Conform a query's result to `schema`, returning no rows if training data is insufficient."""

    def decorator(query: Query) -> Query:
        @wraps(query)
        def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
            try:
                return query(spark, data_dir).to(schema)
            except InsufficientDataError:
                return dataframe_from_rows(spark, schema)

        return wrapper

    return decorator
