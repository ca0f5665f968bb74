"""File-based and JDBC tables with a common interface."""

from collections.abc import Collection, Mapping
from datetime import date
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, rint, struct, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from axlewatch.functions.clock import is_on_dates, utc_date
from axlewatch.paths import contains_only_matching, path_exists
from axlewatch.runtime import dataframe_from_rows, materialize
from axlewatch.schemas import CSV_LINE, SNAPSHOT, fields_of, record

_STREAM_METADATA_DIR = "_spark_metadata"


class SourceBatchId(NamedTuple):
    """Identifies an input batch. Each `source` must send batches in ascending `sequence` order."""

    source: str
    sequence: int = 0


class Table(Protocol):
    def read(self) -> DataFrame:
        """Return all rows. Raise if the table does not exist."""

    def read_dates(self, time_column: str, dates: Collection[date]) -> DataFrame:
        """Return rows whose `time_column` falls on one of the UTC `dates`, minimizing the scan."""

    def create_if_absent(self, df: DataFrame) -> None:
        """Create the table from `df`, or do nothing if it exists."""

    def append(self, df: DataFrame) -> None:
        """Append `df` without modifying existing rows."""

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""


class FileTable:
    """A file-based table with a fixed schema, optionally partitioned by one column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by
        self.file_format = file_format
        self.options = dict(options or {})

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def read(self) -> DataFrame:
        return self._load(self.spark.read, self.path)

    def read_dates(self, time_column: str, dates: Collection[date]) -> DataFrame:
        return self.read().where(is_on_dates(time_column, dates))

    def read_or_empty(self) -> DataFrame:
        return (
            self.read()
            if self.exists()
            else dataframe_from_rows(self.spark, self.schema)
        )

    def read_stream(self) -> DataFrame:
        """Read an unpartitioned table as a stream, picking up new files as they arrive."""
        # Use a glob because the streaming file source rejects a plain path to a single file.
        parent, separator, name = self.path.rpartition("/")
        return self._load(self.spark.readStream, f"{parent}{separator}{{{name}}}")

    def create_if_absent(self, df: DataFrame) -> None:
        self._writer(df).save(self.path, mode="ignore")

    def append(self, df: DataFrame) -> None:
        if path_exists(self.spark, f"{self.path}/{_STREAM_METADATA_DIR}"):
            raise FileExistsError(
                f"{self.path} has a stream's log, which would hide the rows"
            )
        self._writer(df).save(self.path, mode="append")

    def check_replaceable(self) -> None:
        """Raise if the directory has unrelated files, to avoid overwriting a mistyped path."""
        data_pattern = (
            f"{self.partition_by}=*"
            if self.partition_by
            else f"part-*.{self.file_format}"
        )
        if not contains_only_matching(
            self.spark, self.path, [data_pattern, "_SUCCESS", "_temporary", ".*.crc"]
        ):
            raise FileExistsError(f"{self.path} holds other files than this table's")

    def replace(self, df: DataFrame) -> None:
        self.check_replaceable()
        self._writer(df).save(
            self.path, mode="overwrite", partitionOverwriteMode="static"
        )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df`, once every task has finished."""
        self._writer(df).save(
            self.path, mode="overwrite", partitionOverwriteMode="dynamic"
        )

    def write_batch(self, df: DataFrame, batch_id: SourceBatchId) -> None:
        """Write a micro-batch idempotently to its own directory, which a replay overwrites."""
        batch_dir = f"{self.path}/batch={batch_id.source}-{batch_id.sequence}"
        self._writer(df).save(batch_dir, mode="overwrite")

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends a stream to the table with exactly-once semantics.

        Readers only see files in the sink's metadata log, so raise if there is data but no log.
        """
        has_metadata_log = path_exists(
            self.spark, f"{self.path}/{_STREAM_METADATA_DIR}"
        )
        if not has_metadata_log and not contains_only_matching(
            self.spark, self.path, ["_*", ".*"]
        ):
            raise FileExistsError(
                f"{self.path} holds rows that a stream's log would hide"
            )
        return self._configure(self._arrange(df).writeStream).option("path", self.path)

    def _load(self, reader, path: str | list[str]) -> DataFrame:
        df = (
            reader.format(self.file_format)
            .schema(self.schema)
            .load(path, **self.options)
        )
        return df.select(self.schema.names)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return self._configure(self._arrange(df).write)

    def _arrange(self, df: DataFrame) -> DataFrame:
        df = df.select(self.schema.names)
        # Cast only if needed: `to()` rebuilds every map entry by entry, even if its type matches.
        if df.schema != self.schema:
            df = df.to(self.schema)
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        return df.hint("rebalance", self.partition_by) if self.partition_by else df

    def _configure(self, writer):
        writer = writer.format(self.file_format).options(**self.options)
        return writer.partitionBy(self.partition_by) if self.partition_by else writer


class DatedTable(FileTable):
    """A table partitioned by the UTC date of `time_column`."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, time_column: str
    ):
        super().__init__(spark, path, record(**fields_of(schema), date="date"), "date")
        self._time = time_column

    def read(self) -> DataFrame:
        return super().read().drop("date")

    def read_dates(self, time_column: str, dates: Collection[date]) -> DataFrame:
        if time_column != self._time:
            return super().read_dates(time_column, dates)
        return super().read().where(F.col("date").isin(*dates)).drop("date")

    def _arrange(self, df: DataFrame) -> DataFrame:
        return super()._arrange(df.withColumn("date", utc_date(self._time)))


class FeatureSnapshot(FileTable):
    """Measures and label stored losslessly as CSV files, each with a header."""

    def __init__(self, spark: SparkSession, path: str):
        options = {
            "header": "true",
            "positiveInf": "Infinity",
            "negativeInf": "-Infinity",
        }
        super().__init__(spark, path, SNAPSHOT, file_format="csv", options=options)

    def read(self) -> DataFrame:
        """Read well-formed CSV files, accepting integers written as floats, such as `2140.0`."""
        double_schema = record(**dict.fromkeys(SNAPSHOT.names, "double"))
        df = (
            self.spark.read.schema(double_schema).options(**self.options).csv(self.path)
        )
        int_columns = {name: F.col(name) for name in ("rpm", "is_anomaly")}
        return df.withColumns(
            {
                name: when(col == rint(col), col.try_cast("int"))
                for name, col in int_columns.items()
            }
        )

    def read_lines(self) -> DataFrame:
        """Read all files as raw lines. Sort by `file_id` and `line_no` for the original order."""
        lines = self.spark.read.text(self.path, lineSep="\n", recursiveFileLookup=True)
        line_no = struct("_metadata.file_block_start", monotonically_increasing_id())
        return lines.select("_metadata.file_path", line_no, "value").toDF(
            *CSV_LINE.names
        )

    def write_lines(self, lines: DataFrame) -> None:
        """Write raw lines in order to a new directory, with one file per `file_id`."""
        sorted_lines = lines.repartition("file_id").sortWithinPartitions(
            "file_id", "line_no"
        )
        sorted_lines.select("file_id", "line").write.partitionBy("file_id").text(
            self.path
        )


class JdbcTable:
    """A relational warehouse table. `options`, including credentials, go to Spark's JDBC source.

    If the numeric `partition_column` is set, reads are range-partitioned on it. Both reads and
    writes open at most `max_connections` connections.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        options: Mapping[str, str] | None = None,
        partition_column: str | None = None,
        max_connections: int = 16,
    ):
        self.spark = spark
        self.name = name
        self.split_column = partition_column
        default_options = {
            "fetchsize": "10000",
            "batchsize": "10000",
            "numPartitions": str(max_connections),
        }
        self._options = {"url": url, **default_options, **(options or {})}

    def read(self) -> DataFrame:
        return self._load(dbtable=self.name, **self._ranges())

    def read_dates(self, time_column: str, dates: Collection[date]) -> DataFrame:
        return self.read().where(is_on_dates(time_column, dates))

    def create_if_absent(self, df: DataFrame) -> None:
        self._save(df, "ignore")

    def append(self, df: DataFrame) -> None:
        self._save(df, "append")

    def replace(self, df: DataFrame) -> None:
        """Materialize `df` before overwriting the existing table, then verify the row count.

        The count detects duplicates from a task that is lost just after its commit and retried.
        """
        materialized_df = materialize(df)
        self._save(materialized_df, "overwrite")
        actual_count = self._load(
            query=f"SELECT COUNT(*) AS row_total FROM {self.name}"
        ).first()[0]
        if actual_count != (expected_count := materialized_df.count()):
            raise RuntimeError(
                f"{self.name} holds {actual_count} rows, not {expected_count}; load it again"
            )

    def _ranges(self) -> dict[str, str]:
        if not self.split_column:
            return {}
        column = f'"{self.split_column}"'
        bounds_query = f"SELECT MIN({column}) AS low_end, MAX({column}) AS high_end FROM {self.name}"
        lower_bound, upper_bound = self._load(query=bounds_query).first()
        if lower_bound is None:
            return {}
        return {
            "partitionColumn": self.split_column,
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
        }

    def _load(self, **options) -> DataFrame:
        return self.spark.read.format("jdbc").options(**self._options, **options).load()

    def _save(self, df: DataFrame, mode: str) -> None:
        df.write.format("jdbc").options(**self._options, dbtable=self.name).save(
            mode=mode
        )
