"""File tables made of immutable segments tracked by a small commit log.

Each write stores its rows in a new directory and then commits the next log entry. Every entry
lists all active segments, so readers only need the latest one. Data is invisible until committed
and is never overwritten or deleted: a rewrite only removes segments from the snapshot.
"""

import json
import threading
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode
from pyspark.sql.types import StructType

from axlewatch.paths import (
    create_once,
    has_match,
    contains_only_matching,
    list_matching_names,
    path_exists,
    read_text,
)
from axlewatch.runtime import dataframe_from_rows
from axlewatch.sources.tables import SourceBatchId, FileTable

# Number of segments in a tier that triggers compaction into one segment of the next tier.
MERGE_WIDTH = 32

_COMMIT_LOCK = threading.Lock()


class Segment(NamedTuple):
    """An immutable set of data files, where `tier` is the compaction level.

    `folder` is a glob relative to the table path. An empty string refers to an entire table with
    no commit log. Such a table rejects writes unless it is empty.
    """

    folder: str
    tier: int = 0


class Snapshot(NamedTuple):
    """Table state at `version`. `deliveries` maps each source to its last committed batch."""

    version: int
    segments: list[Segment]
    deliveries: dict[str, int]

    def holds(self, delivery: SourceBatchId | None) -> bool:
        return (
            bool(delivery)
            and self.deliveries.get(delivery.source, -1) >= delivery.sequence
        )


class SegmentedTable:
    """A table that appends each source batch exactly once and compacts small segments."""

    # Segments in this tier are large enough to be excluded from compaction.
    last_tier: int | None = 2
    segment_table: type[FileTable] = FileTable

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
        self._layout = (schema, partition_by, file_format, options)

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot, using binary search to avoid listing the log directory."""

        def is_uncommitted(version: int) -> bool:
            return not path_exists(self.spark, self._entry(version))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        if upper_bound == 1:
            return Snapshot(0, self._found_in_place(), {})
        version = (
            bisect_left(
                range(upper_bound), True, upper_bound // 2 + 1, key=is_uncommitted
            )
            - 1
        )
        entry = json.loads(read_text(self.spark, self._entry(version)))
        return Snapshot(
            version,
            [Segment(*fields) for fields in entry["segments"]],
            entry["deliveries"],
        )

    def read(self) -> DataFrame:
        """Return all committed rows. Raise if the table does not exist."""
        return self.rows_of(self._existing().segments)

    def read_or_empty(self) -> DataFrame:
        return self.rows_of(self.snapshot().segments)

    def rows_of(self, segments: Sequence[Segment]) -> DataFrame:
        return self._scan([seg.folder for seg in segments]).select(self.schema.names)

    def write_batch(self, df: DataFrame, delivery: SourceBatchId | None = None) -> None:
        """Append `df` unless the batch identified by `delivery` is already committed."""
        snapshot = self.snapshot()
        if snapshot.holds(delivery):
            # A replayed micro-batch must still be evaluated so that the streaming state is updated.
            df.write.format("noop").save(mode="append")
            return
        if not snapshot.version:
            self._check_nothing_is_hidden(snapshot.segments)
        segment = self.write_segment(df)
        has_files = has_match(self.spark, f"{self.path}/{segment.folder}", "[^_.]*")
        self._merge_small(
            self.commit([segment] if has_files else [], delivery=delivery)
        )

    def compact(self) -> None:
        """Merge all segments below the last tier into one."""
        small_segments = [
            seg for seg in self.snapshot().segments if seg.tier != self.last_tier
        ]
        if len(small_segments) > 1:
            self._merge(small_segments, max(1, *(seg.tier for seg in small_segments)))

    def write_segment(self, df: DataFrame, tier: int = 0) -> Segment:
        """Write `df` to a new segment, which is invisible to readers until committed."""
        segment = Segment(f"segment=s{uuid.uuid4().hex}", tier)
        self.segment_table(
            self.spark, f"{self.path}/{segment.folder}", *self._layout
        ).append(df)
        return segment

    def commit(
        self,
        added: Sequence[Segment],
        removed: Sequence[Segment] = (),
        delivery: SourceBatchId | None = None,
    ) -> Snapshot:
        """Commit atomically, retrying on the latest snapshot if another writer commits first."""
        with _COMMIT_LOCK:
            while not (current := self.snapshot()).holds(delivery):
                if not set(removed) <= set(current.segments):
                    raise RewriteConflict(
                        f"another job has rewritten part of {self.path}"
                    )
                retained = [
                    seg for seg in current.segments if seg.folder and seg not in removed
                ]
                committed_batches = current.deliveries | dict(
                    [delivery] if delivery else []
                )
                updated = Snapshot(
                    current.version + 1, [*retained, *added], committed_batches
                )
                if create_once(
                    self.spark,
                    self._entry(updated.version),
                    json.dumps(updated._asdict()),
                ):
                    return updated
            return current

    def _existing(self) -> Snapshot:
        if not self.exists():
            raise FileNotFoundError(self.path)
        return self.snapshot()

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        """Read segment directories that share the same partition layout."""
        if not folders:
            return dataframe_from_rows(self.spark, self.schema)
        _, _, file_format, options = self._layout
        reader = self.spark.read.format(file_format).schema(self.schema)
        paths = [f"{self.path}/{folder}" for folder in folders]
        return reader.load(paths, basePath=self.path, **options or {})

    def _merge_small(self, snapshot: Snapshot) -> None:
        tier = 0
        while tier != self.last_tier:
            tier_segments = [seg for seg in snapshot.segments if seg.tier == tier]
            if len(tier_segments) < MERGE_WIDTH:
                return
            tier += 1
            try:
                snapshot = self._merge(tier_segments, tier)
            except RewriteConflict:
                return

    def _merge(self, segments: Sequence[Segment], tier: int) -> Snapshot:
        return self.commit([self.write_segment(self._merged(segments), tier)], segments)

    def _merged(self, segments: Sequence[Segment]) -> DataFrame:
        return self.rows_of(segments)

    def _entry(self, version: int) -> str:
        return f"{self.path}/_log/{version}.json"

    def _found_in_place(self) -> list[Segment]:
        """Return segments for any table data that predates the first commit."""
        self._check_nothing_is_hidden([])
        return []

    def _check_nothing_is_hidden(self, segments: Sequence[Segment]) -> None:
        allowed_patterns = [
            *(seg.folder for seg in segments if seg.folder),
            "segment=*",
            "_*",
            ".*",
        ]
        if not contains_only_matching(self.spark, self.path, allowed_patterns):
            raise FileExistsError(f"{self.path} holds other files than this table's")


class RewriteConflict(RuntimeError):
    """Raised when a concurrent job already replaced the target segments. Nothing is committed."""


def list_obsolete_dirs(spark: SparkSession, path: str) -> list[str]:
    """List directories removed from the table by compaction or retention but still on disk.

    New reads do not use them, so they are safe to delete once in-flight reads have finished.
    """
    table = SegmentedTable(spark, path, StructType())
    snapshot = table.snapshot()
    if not snapshot.version:
        return []
    log_schema = "version long, segments array<array<string>>"
    log_df = spark.read.json(f"{table.path}/_log/*.json", log_schema)
    segments_df = log_df.where(log_df.version <= snapshot.version).select(
        explode("segments").alias("one")
    )
    committed_dirs = {
        row[0] for row in segments_df.select(col("one")[0]).distinct().collect()
    }
    obsolete_dirs = committed_dirs - {seg.folder for seg in snapshot.segments}
    return [
        f"{table.path}/{name}"
        for name in sorted(list_matching_names(spark, table.path, list(obsolete_dirs)))
    ]
