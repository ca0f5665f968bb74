"""Compaction, retention and lookup jobs for the raw data lake."""

from datetime import date, datetime
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from axlewatch.functions.measures import coordinates, location_size
from axlewatch.jobs.warehouse import load_daily_table
from axlewatch.operators.codec import with_event_time
from axlewatch.operators.daily import with_reading_date
from axlewatch.paths import paths_overlap
from axlewatch.runtime import dataframe_from_rows
from axlewatch.schemas import MEASURES, READING, fields_of, record
from axlewatch.sources.lake import RawLake
from axlewatch.sources.tables import FileTable, Table

DATED_READING = record(**fields_of(READING), reading_date="date")

# A reading takes 20 to 30 bytes in Parquet, so this produces files of about 128 MB.
ROWS_PER_FILE = 5_000_000

_SLICES = record(date="date", files="long", first_slice="long")


def compact_lake(
    lake: RawLake,
    path: str,
    rows_per_file: int = ROWS_PER_FILE,
    since: date | None = None,
) -> FileTable:
    """Write a compacted, date-partitioned copy of the lake to `path`, overwriting any prior copy.

    With `since`, only partitions on or after that date are overwritten. Each date uses the minimum
    number of files for its row count, with one task per file, so large dates are written in
    parallel and small dates are not split.
    """
    compacted_table = FileTable(
        lake.spark, path, DATED_READING, partition_by="reading_date"
    )
    if paths_overlap(lake.spark, lake.path, path):
        raise ValueError("the lake and its rewrite must be in separate folders")
    compacted_table.check_replaceable()
    readings_df = with_reading_date(lake.read())
    if since:
        readings_df = readings_df.where(col("reading_date") >= since)
    writer = repartition_for_output(readings_df, rows_per_file).write.partitionBy(
        "reading_date"
    )
    overwrite_mode = "dynamic" if since else "static"
    writer.save(path, "parquet", "overwrite", partitionOverwriteMode=overwrite_mode)
    return compacted_table


def repartition_for_output(readings_df: DataFrame, rows_per_file: int) -> DataFrame:
    """Split each date's scanned readings into evenly sized partitions, one per output file."""
    file_counts = (
        readings_df.groupBy("reading_date")
        .agg(ceil(count("*") / rows_per_file))
        .collect()
    )
    offsets = [0, *accumulate(num_files for _, num_files in file_counts)]
    slice_rows = [
        dict(zip(_SLICES.names, (*row, offset)))
        for row, offset in zip(file_counts, offsets)
    ]
    # Small enough to broadcast: at most one row per calendar date.
    slices_df = broadcast(
        dataframe_from_rows(readings_df.sparkSession, _SLICES, slice_rows)
    )
    # Hashing the scan position distributes even duplicate readings and is stable across retries.
    partition_id = (col("first_slice") + pmod(xxhash64("place"), "files")).cast("int")
    return (
        readings_df.withColumn("place", monotonically_increasing_id())
        .join(slices_df, col("reading_date").eqNullSafe(col("date")))
        .repartitionById(max(1, offsets[-1]), partition_id)
        .select(DATED_READING.names)
    )


def apply_retention(lake: RawLake, daily_table: Table, cutoff_date: date) -> None:
    """Expire readings dated before `cutoff_date` and reload the daily table with full history."""
    retained_totals = lake.expire(cutoff_date)
    load_daily_table(lake, daily_table, retained_totals)


def describe_partitions(compacted_table: FileTable) -> DataFrame:
    """Return per-date counts and checksums for reconciling a compacted lake with its source."""
    vehicle_stats_df = (
        compacted_table.read()
        .groupBy("reading_date", "vehicle_id")
        .agg(
            count("*").alias("readings"),
            F.sum("rpm").alias("rpm_sum"),
            F.sum(location_size()).alias("location_entries"),
            count_if(col("_metadata.row_index") == 0).alias("files"),
        )
    )
    return vehicle_stats_df.groupBy("reading_date").agg(
        F.sum("readings").alias("readings"),
        count("vehicle_id").alias("vehicles"),
        *[coalesce(F.sum(c), lit(0)).alias(c) for c in ("rpm_sum", "location_entries")],
        F.sum("files").alias("files"),
    )


def vehicle_history(
    lake: RawLake, vehicle_id: str, start: datetime, end: datetime
) -> DataFrame:
    """Return a vehicle's readings with event time in [start, end), scanning only its partition."""
    event_time = col("event_time")
    return (
        with_event_time(lake.read_vehicle(vehicle_id))
        .where((event_time >= start) & (event_time < end))
        .select("vehicle_id", "event_time", *MEASURES, *coordinates())
    )
