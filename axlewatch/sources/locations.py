"""Factory functions that create topics, tables and document stores from a URI or path.

Connector options, including credentials, are read from the Spark session config under
`spark.axlewatch.kafka.`, `spark.axlewatch.jdbc.` and `spark.axlewatch.mongodb.`, so that they can
be kept in a properties file and off the command line.
"""

from urllib.parse import urlsplit

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from axlewatch.schemas import ALERT, READING
from axlewatch.sources.documents import (
    DocumentStore,
    JsonDocumentStore,
    MongoDocumentStore,
)
from axlewatch.sources.lake import RawLake
from axlewatch.sources.tables import DatedTable, FileTable, JdbcTable, Table
from axlewatch.sources.topics import FileTopic, KafkaTopic, Topic


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Open a topic from `kafka://<brokers>/<topic>` or a directory of captured messages."""
    if not address.startswith("kafka://"):
        return FileTopic(spark, address)
    brokers, _, topic_name = address.removeprefix("kafka://").partition("/")
    if not brokers or not topic_name:
        raise ValueError("a Kafka topic is addressed as kafka://<brokers>/<topic>")
    return KafkaTopic(spark, brokers, topic_name, _options(spark, "kafka"))


def open_table(spark: SparkSession, address: str, schema: StructType) -> Table:
    """Open a table from `jdbc:<database>#<table>` or a Parquet directory.

    JDBC reads are partitioned on the `id` column if the schema has one.
    """
    if not address.startswith("jdbc:"):
        if schema == ALERT:
            return DatedTable(spark, address, schema, "window_start")
        return (
            RawLake(spark, address)
            if schema == READING
            else FileTable(spark, address, schema)
        )
    url, _, table_name = address.rpartition("#")
    if not url or not table_name:
        raise ValueError("a database table is addressed as jdbc:<database>#<table>")
    partition_column = "id" if "id" in schema.names else None
    return JdbcTable(spark, url, table_name, _options(spark, "jdbc"), partition_column)


def open_documents(spark: SparkSession, address: str) -> DocumentStore:
    """Open a store from `mongodb://<hosts>/<database>.<collection>` or a JSON directory."""
    if not address.startswith(("mongodb://", "mongodb+srv://")):
        return JsonDocumentStore(spark, address)
    database, _, collection = urlsplit(address).path.lstrip("/").partition(".")
    if not database or not collection:
        raise ValueError(
            "a collection is addressed as mongodb://<hosts>/<database>.<collection>"
        )
    return MongoDocumentStore(
        spark, address, database, collection, _options(spark, "mongodb")
    )


def _options(spark: SparkSession, connector: str) -> dict[str, str]:
    prefix = f"spark.axlewatch.{connector}."
    settings = spark.conf.getAll.items()
    return {
        key.removeprefix(prefix): value
        for key, value in settings
        if key.startswith(prefix)
    }
