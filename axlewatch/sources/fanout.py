"""Parquet tables with a large number of small partitions, such as one per vehicle in a fleet."""

import os
import re
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    nullif,
    replace,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from axlewatch.paths import to_local_path, is_local_path
from axlewatch.sources.tables import FileTable

# Characters that Spark escapes as %XX in partition directory names, and its placeholder for null.
ESCAPED_CHARS_PATTERN = r"""[\x00-\x1f"#%'*/:=?\[\\\]^{\x7f]"""
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Up to this row count, dictionary encoding and statistics cost more time and space than they save.
_PLAIN_ROWS = 500
_BUFFER_BYTES = 64 << 10
_SHARED_CODECS = ("none", "snappy", "gzip", "zstd")
_BATCHES_PER_ROW_GROUP = 16

_SMALL_FILE_BYTES = 256 << 10
_SMALL_FILES_PER_TASK = 512


def partition_dir_name(column: str, value: str | None) -> str:
    """Return the Hive-style directory name that Spark uses for this partition value."""
    escaped = re.sub(
        ESCAPED_CHARS_PATTERN,
        lambda match: f"%{ord(match[0]):02X}",
        value or NULL_PARTITION_VALUE,
    )
    return f"{column}={escaped}"


def read_by_path(
    spark: SparkSession, tables: Sequence[str], schema: StructType, column: str
) -> DataFrame:
    """Read fan-out tables, adding a `folder` column with each table's directory name.

    Spark's partition discovery is quadratic in the number of partitions, so `column` is parsed
    from each file's path instead. Filters on that column or on `folder` still prune files.
    """
    df = spark.read.schema(schema).parquet(*tables, recursiveFileLookup=True)

    def parent_dir_name(level: int) -> Column:
        return substring_index(
            substring_index("_metadata.file_path", "/", -1 - level), "/", 1
        )

    escaped = substring_index(parent_dir_name(1), "=", -1)
    # The value is escaped twice: once for the directory name and again for the file URI.
    value = when(
        escaped.contains("%"),
        _unescape_partition_value(_unescape_partition_value(escaped)),
    ).when(escaped != NULL_PARTITION_VALUE, escaped)
    path_columns = {column: value, "folder": parent_dir_name(2)}
    is_small = col("_metadata.file_size") < _SMALL_FILE_BYTES
    small_files_df, large_files_df = (
        df.where(condition).withColumns(path_columns)
        for condition in (is_small, ~is_small)
    )
    # By default a task reads at most 32 files, however small. Coalesce only the small files, so
    # that large files keep their own tasks.
    num_tasks = len(df._jdf.inputFiles()) // _SMALL_FILES_PER_TASK
    return large_files_df.union(
        small_files_df.coalesce(
            max(num_tasks, 3 * spark.sparkContext.defaultParallelism)
        )
    )


def _unescape_partition_value(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


class FanOutTable(FileTable):
    """A Parquet table partitioned by a string column, with low per-partition cost on first write.

    On a local or mounted file system, Hadoop without its native library spawns a `chmod` process
    for each directory, file and checksum file, which costs far more than writing a few hundred
    rows. On those file systems, tasks write the same layout with Arrow. Otherwise Spark's writer
    is used.
    """

    def append(self, df: DataFrame) -> None:
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec").lower()
        if (
            self.exists()
            or codec not in _SHARED_CODECS
            or not is_local_path(self.spark, self.path)
        ):
            super().append(df)
            return
        root = to_local_path(self.spark, self.path)
        column = self.partition_by
        staging_dir = root / "_drafts"
        staging_dir.mkdir(parents=True)
        successful_attempts = (
            self._arrange(df.withColumn(column, nullif(column, lit(""))))
            .sortWithinPartitions(column)
            .mapInArrow(
                partial(_write_attempt, staging_dir, column, codec), "attempt string"
            )
        )
        # Spark returns one attempt per task, so failed or speculative duplicates are not committed.
        for (attempt_id,) in successful_attempts.collect():
            _commit_task_attempt(staging_dir / attempt_id, root)


def _write_attempt(
    drafts: Path, column: str, codec: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one file per value of the sorted `column` to a new staging directory; yield its id."""
    attempt_id = uuid.uuid4().hex
    (drafts / attempt_id).mkdir()
    writer_options = {
        "compression": codec,
        "store_schema": False,
        "write_page_checksum": True,
    }
    for file_index, (value, partition_runs) in enumerate(
        groupby(_runs(batches, column), itemgetter(0))
    ):
        partition_dir = (
            drafts
            / attempt_id
            / os.fsdecode(partition_dir_name(column, value).encode())
        )
        partition_dir.mkdir(exist_ok=True)
        partition_batches = map(itemgetter(1), partition_runs)
        row_group = list(islice(partition_batches, _BATCHES_PER_ROW_GROUP))
        is_large = (
            len(row_group) == _BATCHES_PER_ROW_GROUP
            or sum(map(len, row_group)) > _PLAIN_ROWS
        )
        encoding_options = {"use_dictionary": is_large, "write_statistics": is_large}
        with (
            open(
                partition_dir / f"part-{file_index:05}-{attempt_id}.parquet",
                "xb",
                _BUFFER_BYTES,
            ) as file,
            pq.ParquetWriter(
                file, row_group[0].schema, **writer_options, **encoding_options
            ) as writer,
        ):
            while row_group:
                writer.write_table(pa.Table.from_batches(row_group))
                row_group = list(islice(partition_batches, _BATCHES_PER_ROW_GROUP))
    yield pa.record_batch({"attempt": [attempt_id]})


def _runs(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[str | None, pa.RecordBatch]]:
    """Yield (value, batch slice) for each run of equal `column` values, dropping that column."""
    for batch in batches:
        runs = pc.run_end_encode(batch[column].cast(pa.large_binary()))
        data_batch, start = batch.drop_columns(column), 0
        for value, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            yield value and value.decode(errors="replace"), data_batch[start:end]
            start = end


def _commit_task_attempt(attempt: Path, root: Path) -> None:
    """Move an attempt's partition directories into the table, merging with any that exist."""
    for name in os.listdir(attempt):
        staged_dir = attempt / name
        target_dir = root / name
        if target_dir.exists():
            for filename in os.listdir(staged_dir):
                (staged_dir / filename).rename(target_dir / filename)
        else:
            staged_dir.rename(target_dir)
