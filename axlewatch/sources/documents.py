"""Document stores for scored windows. Writes are upserts, so each window has one document."""

from collections.abc import Collection, Mapping
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_json, unix_micros

from axlewatch.functions.clock import utc_midnight, is_on_dates, utc_date
from axlewatch.operators.relational import make_struct
from axlewatch.operators.windows import with_window_bounds
from axlewatch.schemas import MEANS, SCORED_WINDOW, fields_of, record
from axlewatch.sources.keyed import KeyedTable
from axlewatch.sources.tables import SourceBatchId

DOCUMENT = record(
    _id="string",
    vehicle_id="string",
    window=record(start="timestamp", end="timestamp"),
    **fields_of(SCORED_WINDOW, *MEANS, "readings", "anomaly_score"),
)


class DocumentStore(Protocol):
    def write_batch(self, windows: DataFrame, batch_id: SourceBatchId) -> None:
        """Store one micro-batch of scored windows."""

    def upsert(self, windows: DataFrame) -> None:
        """Replace or insert the documents for these windows."""

    def read(self, since: date | None = None) -> DataFrame:
        """Return one scored window per document, optionally from the UTC date `since` onward."""

    def read_dates(self, dates: Collection[date]) -> DataFrame:
        """Return the scored windows that start on any of the given UTC dates."""


def to_documents(windows: DataFrame) -> DataFrame:
    """Convert scored windows to documents with nested bounds, keyed by vehicle and window start."""
    key = make_struct(vehicle=col("vehicle_id"), start=unix_micros("window_start"))
    bounds = make_struct(start=col("window_start"), end=col("window_end"))
    return windows.withColumns({"_id": to_json(key), "window": bounds}).select(
        DOCUMENT.names
    )


def to_windows(documents: DataFrame) -> DataFrame:
    return with_window_bounds(documents).select(SCORED_WINDOW.names)


class JsonDocumentStore:
    """Stores documents as JSON Lines in a shared directory, partitioned by window start date.

    If a repair job and the stream both write a window, the document with more readings takes
    precedence.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark,
            path,
            record(**fields_of(DOCUMENT), date="date"),
            keys=["date", "_id"],
            partition_by="date",
            precedence=["readings"],
            file_format="json",
            options={"timeZone": "UTC"},
        )

    def write_batch(self, windows: DataFrame, batch_id: SourceBatchId | None) -> None:
        documents = to_documents(windows).withColumn("date", utc_date("window.start"))
        self.table.upsert(documents, batch_id)

    def upsert(self, windows: DataFrame) -> None:
        self.write_batch(windows, None)

    def read(self, since: date | None = None) -> DataFrame:
        documents = self.table.read_or_empty()
        return to_windows(documents.where(col("date") >= since) if since else documents)

    def read_dates(self, dates: Collection[date]) -> DataFrame:
        return to_windows(self.table.read_or_empty().where(col("date").isin(*dates)))


class MongoDocumentStore:
    """Stores documents in a MongoDB collection via the Spark connector (version 10 or later)."""

    connector = "mongodb"

    def __init__(
        self,
        spark: SparkSession,
        uri: str,
        database: str,
        collection: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        connection_options = {
            "connection.uri": uri,
            "database": database,
            "collection": collection,
        }
        self._options = {**connection_options, **(options or {})}

    def write_batch(self, windows: DataFrame, batch_id: SourceBatchId) -> None:
        self.upsert(windows)

    def upsert(self, windows: DataFrame) -> None:
        writer = (
            to_documents(windows).write.format(self.connector).options(**self._options)
        )
        writer.save(mode="append", operationType="replace", upsertDocument="true")

    def read(self, since: date | None = None) -> DataFrame:
        reader = (
            self.spark.read.format(self.connector)
            .schema(DOCUMENT)
            .options(**self._options)
        )
        windows = to_windows(reader.load())
        return (
            windows.where(col("window_start") >= utc_midnight(since))
            if since
            else windows
        )

    def read_dates(self, dates: Collection[date]) -> DataFrame:
        return self.read().where(is_on_dates("window_start", dates))
