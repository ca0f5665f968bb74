import os
import re
import subprocess
import sys
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, date_add, lit, spark_partition_id

from axlewatch.jobs.lake import (
    compact_lake,
    describe_partitions,
    repartition_for_output,
    apply_retention,
    vehicle_history,
)
from axlewatch.jobs.warehouse import load_daily_table
from axlewatch.operators.daily import daily_means, with_reading_date
from axlewatch.plans.lake import lake_compaction
from axlewatch.schemas import DAILY, READING
from axlewatch.sources import segments
from axlewatch.sources.lake import RawLake
from axlewatch.sources.tables import FileTable
from axlewatch.streaming.live import archive_readings
from tests.support import (
    NAN,
    StreamHarness,
    assert_same_rows,
    timestamp_at,
    get_physical_plan,
    reading,
    create_readings_df,
    collect_records,
    run_sql,
    to_elapsed_seconds,
    collect_tuples,
)

SECONDS_PER_DAY = 86_400

# Synthetic edge cases for partition directory names. The last four IDs cannot be used as one.
VEHICLE_IDS = [
    "007",
    "7",
    "van",
    "VAN",
    "a/b=c %41 ",
    "{x,y}*?[0]\\",
    "grüße\n",
    "x" * 244,
]
VEHICLE_IDS += ["x" * 245, "/" * 90, "a\0b", "__HIVE_DEFAULT_PARTITION__"]


@pytest.fixture
def lake(spark, folder):
    return RawLake(spark, f"{folder}/lake")


@pytest.mark.parametrize("streamed", [False, True])
def test_edge_case_vehicle_ids_round_trip(spark, folder, lake, streamed):
    readings = [
        reading(vehicle_id=vid, rpm=n) for n, vid in enumerate([*VEHICLE_IDS, None, ""])
    ]
    if streamed:
        StreamHarness(spark, folder).run(
            lambda consumer: archive_readings(consumer, lake), readings
        )
    else:
        lake.append(create_readings_df(spark, readings))
    assert lake.read().columns == READING.names
    assert collect_tuples(lake.read(), "rpm", "vehicle_id") == list(
        enumerate([*VEHICLE_IDS, None, None])
    )
    for n, vid in enumerate(VEHICLE_IDS):
        assert collect_tuples(lake.read_vehicle(vid), "rpm", "vehicle_id") == [(n, vid)]
    assert lake.read_vehicle("unknown").isEmpty()
    plan = get_physical_plan(lake.read_vehicle("007"))
    assert re.search(r"PartitionFilters: \[[^]]*vehicle_id#\d+ IN \(007,", plan)
    plan = get_physical_plan(lake.read().where("vehicle_id = '007'"))
    plain_id_filter, hashed_id_filter = re.findall(r"PartitionFilters: \[([^]]*)", plan)
    assert plain_id_filter.endswith("= 007)") and hashed_id_filter.endswith("= 64)")


@pytest.mark.parametrize("layout", ["imported", "by vehicle", "flat"])
def test_read_includes_existing_streamed_and_appended_readings(
    spark, folder, lake, layout
):
    history_df = create_readings_df(spark, [reading(rpm=n) for n in range(100)])
    if layout == "imported":
        lake.append(history_df)
    else:
        history_df.write.parquet(
            lake.path, partitionBy="vehicle_id" if layout != "flat" else None
        )
    feed = StreamHarness(spark, folder)
    feed.run(lambda consumer: archive_readings(consumer, lake), [reading(rpm=100)])
    lake.append(create_readings_df(spark, [reading(rpm=n) for n in range(101, 111)]))
    assert lake.read().count() == 111
    lake.compact()
    feed.run(lambda consumer: archive_readings(consumer, lake), [reading(rpm=111)])
    reopened_lake = RawLake(spark, lake.path)
    for df in (reopened_lake.read(), reopened_lake.read_vehicle("van-1")):
        assert collect_tuples(df, "rpm") == [(n,) for n in range(112)]


def test_append_raises_if_it_would_hide_existing_rows(spark, lake):
    readings_df = create_readings_df(spark, [reading()])
    readings_df.write.parquet(f"{lake.path}/month=1")
    with pytest.raises(FileExistsError):
        lake.append(readings_df)
    assert lake.read().count() == 1


def test_small_segments_are_merged_to_limit_input_files(spark, lake, monkeypatch):
    monkeypatch.setattr(segments, "MERGE_WIDTH", 3)
    for n in range(11):
        lake.append(create_readings_df(spark, [reading(rpm=n)] if n else []))
    assert [segment.tier for segment in lake.snapshot().segments] == [2, 0]
    assert collect_tuples(lake.read(), "rpm") == [(n,) for n in range(1, 11)]
    obsolete_dirs = segments.list_obsolete_dirs(spark, lake.path)
    files = lake.read().inputFiles()
    assert (len(obsolete_dirs), len(files)) == (12, 2)
    assert not any(directory in file for directory in obsolete_dirs for file in files)


def test_repeated_retention_preserves_daily_aggregates(
    spark, folder, lake, monkeypatch
):
    def raise_disk_full(*_):
        raise OSError("the disk is full")

    old = [
        reading(0, 1.0),
        reading(0, 2.0, ""),
        reading(SECONDS_PER_DAY, 4.0),
        reading(timestamp="?"),
    ]
    recent = [reading(2 * SECONDS_PER_DAY)]
    late = [reading(0, 6.0)]
    create_readings_df(spark, old).write.parquet(lake.path)
    lake.append(create_readings_df(spark, recent))
    recent_segment = lake.snapshot().segments[-1]
    daily_table = FileTable(spark, f"{folder}/daily", DAILY)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(segments, "create_once", raise_disk_full)
        lake.expire(date(2025, 1, 2))
    assert lake.read().count() == 5

    for batch in ([], late, []):
        lake.append(create_readings_df(spark, batch))
        apply_retention(lake, daily_table, date(2025, 1, 2))
    assert_same_rows(lake.read(), create_readings_df(spark, old[2:] + recent))
    all_readings_df = create_readings_df(spark, old + recent + late).replace(
        "", None, "vehicle_id"
    )
    assert_same_rows(daily_table.read(), daily_means(all_readings_df))
    assert recent_segment in lake.snapshot().segments


@pytest.mark.parametrize(
    "before", [date(2025, 1, 1), date(2025, 1, 2), date(2026, 1, 1)]
)
def test_daily_table_from_reused_aggregates_matches_full_scan(
    spark, folder, lake, before
):
    edge_cases = [
        reading(n * SECONDS_PER_DAY, n + 0.5, vid)
        for n in range(2)
        for vid in (None, "", "x" * 300)
    ]
    edge_cases += [
        reading(timestamp=None),
        reading(timestamp="?"),
        dict.fromkeys(READING.names),
    ]
    edge_cases += [reading(0, NAN), reading(SECONDS_PER_DAY, None, rpm=None)] * 2
    # Only files that are not partitioned by vehicle distinguish an empty ID from a null one.
    create_readings_df(spark, edge_cases).write.parquet(lake.path)
    lake.append(create_readings_df(spark, edge_cases))
    reused_table, full_table = (
        FileTable(spark, f"{folder}/{name}", DAILY) for name in ("reused", "full")
    )
    apply_retention(lake, reused_table, before)
    load_daily_table(lake, full_table)
    assert sum(
        count for (count,) in collect_tuples(full_table.read(), "readings_count")
    ) == 2 * len(edge_cases)
    assert_same_rows(reused_table.read(), full_table.read())
    load_daily_table(lake, reused_table, lake.sum_up())
    assert_same_rows(reused_table.read(), full_table.read())


@pytest.mark.parametrize("merged", [False, True])
def test_readings_appended_during_retention_are_counted_once(
    spark, folder, lake, monkeypatch, merged
):
    history = [reading(0), reading(SECONDS_PER_DAY)]
    new_readings = [reading(0, 2.0), reading(SECONDS_PER_DAY, 4.0)]
    for record in history:
        lake.append(create_readings_df(spark, [record]))
    concurrent_writer = RawLake(spark, lake.path)
    original_commit = lake.commit

    def commit_after_concurrent_write(*args):
        concurrent_writer.append(create_readings_df(spark, new_readings))
        if merged:
            concurrent_writer._merge(concurrent_writer.snapshot().segments[1:], tier=1)
        return original_commit(*args)

    monkeypatch.setattr(lake, "commit", commit_after_concurrent_write)
    daily_table = FileTable(spark, f"{folder}/daily", DAILY)
    apply_retention(lake, daily_table, date(2025, 1, 2))
    assert_same_rows(
        daily_table.read(),
        daily_means(create_readings_df(spark, history + new_readings)),
    )


def test_second_rewrite_of_same_segment_raises_conflict(spark, lake):
    lake.append(create_readings_df(spark, [reading()]))
    original_segments = lake.snapshot().segments
    first_rewrite, second_rewrite = (lake.write_segment(lake.read()) for _ in range(2))
    lake.append(create_readings_df(spark, [reading()]))
    lake.commit([first_rewrite], original_segments)
    with pytest.raises(segments.RewriteConflict):
        lake.commit([second_rewrite], original_segments)
    assert lake.read().count() == 2


def test_archives_non_ascii_id_without_utf8_locale(spark, folder, lake):
    feed = StreamHarness(spark, folder)
    feed.send([reading(vehicle_id="grüße")])
    command = [
        sys.executable,
        "-m",
        "axlewatch",
        "--conf",
        "spark.master=local[2]",
        "live",
    ]
    command += [f"--{name}={folder}/{name}" for name in ("topic", "lake", "documents")]
    command += ["--checkpoint", feed.checkpoint, "--starting", "earliest", "--once"]
    environment = {**os.environ, "LC_ALL": "C"}
    subprocess.run(
        command, cwd=Path(__file__).parents[1], env=environment, check=True, timeout=600
    )
    assert collect_tuples(lake.read_vehicle("grüße"), "vehicle_id") == [("grüße",)]


def test_vehicle_history_lists_one_partition_and_filters_half_open_interval(
    spark, lake
):
    readings = [
        reading(n, vehicle_id=vid) for n in range(4) for vid in ("a/b", "other")
    ]
    lake.append(create_readings_df(spark, readings))
    history_df = vehicle_history(lake, "a/b", timestamp_at(1), timestamp_at(3))
    assert [
        to_elapsed_seconds(time) for (time,) in collect_tuples(history_df, "event_time")
    ] == [1, 2]
    assert len(history_df.inputFiles()) == 1


def test_skewed_vehicle_is_archived_by_multiple_tasks(spark, folder, lake, configure):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    readings = [reading(n, n / 7) for n in range(2000)]
    StreamHarness(spark, folder).run(
        lambda consumer: archive_readings(consumer, lake), readings
    )
    assert len(lake.read().inputFiles()) > 1
    assert lake.read().count() == len(readings)


def test_compaction_preserves_rows_and_splits_only_large_partitions(
    spark, folder, lake
):
    readings = [reading(0)] * 300 + [
        reading(SECONDS_PER_DAY + n, vehicle_id=str(n)) for n in range(5)
    ]
    lake.append(
        create_readings_df(
            spark, [*readings, reading(timestamp="?", vehicle_id="x" * 300)]
        )
    )
    compact_lake(lake, f"{folder}/by_date")
    compacted = compact_lake(lake, f"{folder}/by_date", rows_per_file=50)
    assert_same_rows(compacted.read().drop("reading_date"), lake.read())
    null_partition, large_partition, small_partition = collect_records(
        describe_partitions(compacted), "reading_date"
    )
    assert (
        null_partition["files"],
        small_partition["files"],
        small_partition["vehicles"],
    ) == (1, 1, 5)
    assert 1 < large_partition["files"] <= 6
    assert (
        len(list(Path(compacted.path).glob("*/*.parquet")))
        == large_partition["files"] + 2
    )


def test_compaction_uses_one_task_per_output_file(spark):
    timestamp_col = date_add(lit(date(2025, 1, 1)), (col("id") % 10).cast("int")).cast(
        "string"
    )
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in READING]
    readings_df = (
        spark.range(10_000)
        .select("id", *null_cols)
        .withColumn("timestamp", timestamp_col)
    )
    repartitioned_df = repartition_for_output(
        with_reading_date(readings_df), rows_per_file=250
    )
    partition_sizes = collect_tuples(
        repartitioned_df.groupBy(spark_partition_id(), "reading_date").count()
    )
    assert [partition_id for partition_id, _, _ in partition_sizes] == list(range(40))
    assert all(180 < row_count < 320 for _, _, row_count in partition_sizes)


def test_incremental_compaction_preserves_earlier_files(spark, folder, lake):
    lake.append(create_readings_df(spark, [reading(0), reading(SECONDS_PER_DAY)]))
    original_files = set(compact_lake(lake, f"{folder}/by_date").read().inputFiles())
    lake.append(create_readings_df(spark, [reading(SECONDS_PER_DAY)]))
    compacted_df = compact_lake(
        lake, f"{folder}/by_date", since=date(2025, 1, 2)
    ).read()
    assert (
        compacted_df.count() == 3
        and len(original_files & set(compacted_df.inputFiles())) == 1
    )


@pytest.mark.parametrize(
    "target", ["{0}", "{0}/lake/", "{0}/lake/new", "file:{0}/x/../lake"]
)
def test_compaction_rejects_target_overlapping_source(folder, lake, target):
    with pytest.raises(ValueError, match="separate folders"):
        compact_lake(lake, target.format(folder))


@pytest.mark.parametrize("data", ["data_dir", "awkward_dir", "empty_dir"])
def test_compaction_preserves_dataset_checksums(spark, request, data):
    dataset_dir = request.getfixturevalue(data)
    partition_stats = collect_records(lake_compaction(spark, dataset_dir))
    totals = "count(*) readings, sum(rpm) rpm_sum, sum(cardinality(location)) location_entries"
    (expected,) = run_sql(dataset_dir, f"SELECT {totals} FROM raw_readings").to_pylist()
    assert all(
        sum(row[name] for row in partition_stats) == (total or 0)
        for name, total in expected.items()
    )
    assert all(row["files"] == 1 for row in partition_stats)
