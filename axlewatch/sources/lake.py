"""The archive of raw readings, stored as Parquet segments partitioned by vehicle."""

import hashlib
import uuid
from collections.abc import Iterator, Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    isnull,
    length,
    lit,
    nullif,
    octet_length,
    regexp_count,
    sha2,
    when,
)

from axlewatch.functions.clock import parse_local_date
from axlewatch.operators.daily import DAILY_TOTALS, daily_totals, merge_daily_totals
from axlewatch.paths import (
    count_entries,
    has_match,
    path_exists,
    supports_unicode_names,
)
from axlewatch.runtime import default_settings, dataframe_from_rows, materialize
from axlewatch.schemas import READING, fields_of, record
from axlewatch.sources.fanout import (
    ESCAPED_CHARS_PATTERN,
    NULL_PARTITION_VALUE,
    FanOutTable,
    partition_dir_name,
    read_by_path,
)
from axlewatch.sources.segments import Segment, SegmentedTable

_STORED_READING = record(**fields_of(READING), original_id="string")

_MAX_ID_BYTES = 255 - len("vehicle_id=")
_DIGEST_CHARS = 64
# Up to this many vehicle directories, the cost of Spark's partition discovery is negligible.
_FEW_FOLDERS = 2000

# Supported layouts for pre-existing readings: under the lake path, or the path as a whole.
_VEHICLE_PARTITION_GLOB = "vehicle_id=*"
_IN_PLACE_GLOBS = (_VEHICLE_PARTITION_GLOB, "reading_date=*", "*.parquet")
_WHOLE_TABLE = ""
_EXPIRED_PREFIX = "_expired-"


class SegmentTotals(NamedTuple):
    """Precomputed `DAILY_TOTALS` for `segments`, so that later steps can avoid rescanning them."""

    segments: list[Segment]
    totals: DataFrame


class RawLake(SegmentedTable):
    """Reads and writes the six fields of `READING`. Ids such as `007` are preserved as strings.

    Pre-existing, imported, streamed and compacted readings are exposed as a single table.

    Partition directory names cannot distinguish empty ids from null, so both read back as null. An
    id that is invalid as a directory name would fail every write of its batch. Such rows are
    partitioned by the id's SHA-256 hash instead, and the id is stored in `original_id` and restored
    on read.
    """

    segment_table = FanOutTable

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _STORED_READING, partition_by="vehicle_id")

    def append(self, readings: DataFrame) -> None:
        self.write_batch(readings)

    def rows_of(self, segments: Sequence[Segment]) -> DataFrame:
        return self._union(self._scans(segments))

    def read_vehicle(self, vehicle_id: str) -> DataFrame:
        """Return one vehicle's readings without listing or scanning other vehicles' partitions."""
        partition_values = [vehicle_id, hashlib.sha256(vehicle_id.encode()).hexdigest()]
        readings = self._union(self._scans(self._existing().segments, partition_values))
        return readings.where(col("vehicle_id") == vehicle_id)

    def sum_up(self) -> SegmentTotals:
        """Aggregate all readings into totals per vehicle and day in a single scan."""
        segments = self._existing().segments
        return SegmentTotals(
            segments, materialize(daily_totals(self.rows_of(segments)))
        )

    def expire(self, before: date) -> SegmentTotals | None:
        """Delete readings whose local date is earlier than `before`, retaining their daily totals.

        The date is taken from the timestamp string. Only segments with expired readings are
        rewritten. Readings and totals are committed atomically, so this is safe to retry after a
        failure and to run alongside streaming writes.
        Returns the totals of the retained readings, or None if there was nothing to scan.
        """

        def is_before_cutoff(reading_date: Column) -> Column:
            return (reading_date < before).eqNullSafe(True)

        segments = self._existing().segments
        scans = [
            scan.select(*READING.names, "folder") for scan in self._scans(segments)
        ]
        if not scans:
            return None
        all_readings = reduce(DataFrame.union, scans)
        # Opening every vehicle's file is the main cost, so get segments and totals in one pass.
        totals_df = materialize(daily_totals(all_readings, "folder"))
        is_expired = is_before_cutoff(col("reading_date"))
        stale_folder_rows = (
            totals_df.where(is_expired).select("folder").distinct().collect()
        )
        stale_folders = {row.folder for row in stale_folder_rows}
        stale_segments = [
            segment for segment in segments if segment.folder in stale_folders
        ]
        if stale_segments:
            is_stale = col("folder").isin(stale_folders)
            # Empty ids become null when their segment is rewritten.
            vehicle_id = nullif("vehicle_id", when(is_stale, ""))
            totals_df = totals_df.withColumn("vehicle_id", vehicle_id)
            readings = all_readings.where(is_stale).drop("folder")
            totals_segment = Segment(
                f"{_EXPIRED_PREFIX}{uuid.uuid4().hex}", self.last_tier
            )
            merge_daily_totals(totals_df.where(is_expired)).write.parquet(
                f"{self.path}/{totals_segment.folder}/totals"
            )
            retained_segment = self.write_segment(
                readings.where(~is_before_cutoff(parse_local_date())), self.last_tier
            )
            self.commit([retained_segment, totals_segment], stale_segments)
            segments = [
                retained_segment,
                *(segment for segment in segments if segment not in stale_segments),
            ]
        return SegmentTotals(segments, totals_df.where(~is_expired).drop("folder"))

    def read_with_expired(
        self, precomputed: SegmentTotals | None = None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the readings and the `DAILY_TOTALS` of any expired ones, as of a single commit.

        Readings covered by `precomputed` are also returned as totals instead of rows, unless one
        of their segments has since been replaced.
        """
        segments = self._existing().segments
        paths = [
            f"{self.path}/{f}/totals"
            for f, _ in segments
            if f.startswith(_EXPIRED_PREFIX)
        ]
        totals = [self.spark.read.schema(DAILY_TOTALS).parquet(*paths)] if paths else []
        if precomputed and set(precomputed.segments) <= set(segments):
            segments = [
                segment for segment in segments if segment not in precomputed.segments
            ]
            totals.append(precomputed.totals)
        return self.rows_of(segments), (
            reduce(DataFrame.unionByName, totals) if totals else None
        )

    def write_segment(self, df: DataFrame, tier: int = 0) -> Segment:
        vehicle_id = col("vehicle_id")
        needs_hashing = ~self._names_a_folder(vehicle_id)
        id_columns = {
            "vehicle_id": when(needs_hashing, sha2(vehicle_id, 256)).otherwise(
                vehicle_id
            ),
            "original_id": when(needs_hashing, vehicle_id),
        }
        return super().write_segment(df.withColumns(id_columns), tier)

    def _scans(
        self, segments: Sequence[Segment], partition_values: Sequence[str] = ()
    ) -> Iterator[DataFrame]:
        """Yield readings with their segment's `folder`, pruned to `partition_values` if possible."""
        folders = [
            segment.folder
            for segment in segments
            if not segment.folder.startswith(_EXPIRED_PREFIX)
        ]
        segment_folders = [
            folder for folder in folders if folder.startswith("segment=")
        ]
        yield from self._by_vehicle(
            [f"{folder}/" for folder in segment_folders], partition_values
        )
        for folder in set(folders) - set(segment_folders):
            if folder == _VEHICLE_PARTITION_GLOB:
                yield from self._by_vehicle([""], partition_values)
            else:
                df = self.spark.read.schema(READING).parquet(
                    f"{self.path}/{folder}".rstrip("/")
                )
                yield df.withColumn("folder", lit(folder))

    def _by_vehicle(
        self, parents: Sequence[str], partition_values: Sequence[str]
    ) -> Iterator[DataFrame]:
        """Scan plain and hashed ids separately, so that a filter on the id prunes partitions."""
        scan_dirs = [parent or _VEHICLE_PARTITION_GLOB for parent in parents]
        if partition_values:
            scan_dirs = [
                parent + partition_dir_name("vehicle_id", value)
                for parent in parents
                for value in partition_values
            ]
            scan_dirs = [
                scan_dir
                for scan_dir in scan_dirs
                if path_exists(self.spark, f"{self.path}/{scan_dir}")
            ]
        if not scan_dirs:
            return
        parallelism = str(2 * self.spark.sparkContext.defaultParallelism)
        discovery_settings = {
            # Spark would otherwise start a task per vehicle just to list its directory.
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
            # It would also try to parse the segment name as a number or timestamp per directory.
            "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
        }
        full_scan_paths = [
            f"{self.path}/{parent}"
            for parent in parents
            if parent and not partition_values
        ]
        with default_settings(self.spark, discovery_settings):
            if (
                sum(count_entries(self.spark, path) for path in full_scan_paths)
                > _FEW_FOLDERS
            ):
                df = read_by_path(
                    self.spark, full_scan_paths, self.schema, "vehicle_id"
                )
            else:
                df = self._discovered(scan_dirs)
        if partition_values:
            df = df.where(col("vehicle_id").isin(*partition_values))
        yield df.where(isnull("original_id"))
        hashed_df = df.where(
            f"length(vehicle_id) = {_DIGEST_CHARS} AND original_id IS NOT NULL"
        )
        yield hashed_df.withColumn("vehicle_id", col("original_id"))

    def _discovered(self, folders: Sequence[str]) -> DataFrame:
        df = self._scan(folders)
        is_segmented = "segment" in df.columns
        folder = (
            concat(lit("segment="), "segment")
            if is_segmented
            else lit(_VEHICLE_PARTITION_GLOB)
        )
        return df.withColumn("folder", folder)

    def _union(self, scans: Iterator[DataFrame]) -> DataFrame:
        dfs = [scan.select(READING.names) for scan in scans]
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else dataframe_from_rows(self.spark, READING)
        )

    def _found_in_place(self) -> list[Segment]:
        matched_patterns = [
            pattern
            for pattern in _IN_PLACE_GLOBS
            if has_match(self.spark, self.path, pattern)
        ]
        if (
            not matched_patterns
            and self.exists()
            and not has_match(self.spark, self.path, "segment=*")
        ):
            matched_patterns = [_WHOLE_TABLE]
        return [Segment(pattern, self.last_tier) for pattern in matched_patterns]

    def _names_a_folder(self, vehicle_id: Column) -> Column:
        num_bytes = octet_length(vehicle_id)
        escaped_bytes = num_bytes + 2 * regexp_count(
            vehicle_id, lit(ESCAPED_CHARS_PATTERN)
        )
        # The first condition short-circuits the regex search for typical ids.
        within_limit = (num_bytes <= _MAX_ID_BYTES // 3) | (
            escaped_bytes <= _MAX_ID_BYTES
        )
        is_valid = (
            within_limit
            & ~vehicle_id.contains("\0")
            & (vehicle_id != NULL_PARTITION_VALUE)
        )
        if supports_unicode_names(self.spark, self.path):
            return is_valid
        return is_valid & (num_bytes == length(vehicle_id))
