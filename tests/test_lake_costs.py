"""Test I/O costs of partitioning by vehicle (file and scan counts) that results do not reveal."""

from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import broadcast, udf

from axlewatch.jobs.lake import apply_retention
from axlewatch.plans.live import lake_retention
from axlewatch.schemas import DAILY, READING
from axlewatch.sources import fanout
from axlewatch.sources import lake as lake_module
from axlewatch.sources.documents import JsonDocumentStore
from axlewatch.sources.lake import RawLake
from axlewatch.sources.tables import FileTable
from axlewatch.sources.topics import EARLIEST
from axlewatch.streaming import control, live
from tests.support import (
    StreamHarness,
    reading,
    create_readings_df,
    collect_records,
    collect_tuples,
)

FLEET_READINGS = [reading(n, vehicle_id=f"van-{n % 5}", rpm=n) for n in range(20)]


@pytest.fixture
def lake(spark, folder):
    return RawLake(spark, f"{folder}/lake")


def list_vehicle_files(lake: RawLake) -> list[Path]:
    """List all files in the vehicle partition directories, including hidden files."""
    return list(Path(lake.path).glob("segment=*/vehicle_id=*/*"))


def test_live_job_writes_one_file_per_vehicle_in_backlog(spark, folder, lake):
    feed = StreamHarness(spark, folder)
    documents = JsonDocumentStore(spark, f"{folder}/documents")
    feed.send(FLEET_READINGS)
    queries = live.start_live_job(
        feed.topic, lake, documents, feed.checkpoint, EARLIEST, None, None
    )
    control.await_all(*queries)
    assert len(list_vehicle_files(lake)) == 5
    assert collect_records(lake.read(), "rpm") == collect_records(
        create_readings_df(spark, FLEET_READINGS), "rpm"
    )


def test_task_retry_after_write_does_not_duplicate_readings(spark, lake, monkeypatch):
    original_write_attempt = fanout._write_attempt

    def fail_once(*args):
        yield from original_write_attempt(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    monkeypatch.setattr(fanout, "_write_attempt", fail_once)
    lake.append(create_readings_df(spark, FLEET_READINGS))
    assert collect_tuples(lake.read(), "rpm") == [(n,) for n in range(20)]


@pytest.mark.parametrize("codec", ["snappy", "zstd", "lz4_raw"])
def test_writes_one_file_per_vehicle_across_arrow_batches(
    spark, folder, configure, codec
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    configure("spark.sql.parquet.compression.codec", codec)
    lake = RawLake(spark, f"file://{folder}/a lake")
    readings_df = create_readings_df(spark, FLEET_READINGS).crossJoin(
        broadcast(spark.range(25))
    )
    lake.append(readings_df.select(READING.names))
    assert len(lake.read().inputFiles()) == 5
    assert collect_records(lake.read(), "rpm") == collect_records(
        readings_df.drop("id"), "rpm"
    )


def test_import_writes_one_file_per_vehicle_and_scan_skips_type_inference(spark, lake):
    lake.append(create_readings_df(spark, FLEET_READINGS))
    assert len(list_vehicle_files(lake)) == 5
    # Partition type inference would parse this synthetic segment name as the integer 7.
    numeric_segment = lake.snapshot().segments[0]._replace(folder="segment=007")
    lake.read().write.parquet(
        f"{lake.path}/{numeric_segment.folder}", partitionBy="vehicle_id"
    )
    assert set(collect_tuples(next(lake._scans([numeric_segment])), "folder")) == {
        (numeric_segment.folder,)
    }


def test_expire_lists_lake_once_and_scans_it_twice(spark, lake, monkeypatch):
    for _ in range(2):
        lake.append(
            create_readings_df(spark, [reading(0), reading(timestamp="2025-02-01")])
        )
    original_scan = lake._scan
    listings = []
    rows_read = spark.sparkContext.accumulator(0)
    count_rows_udf = udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()

    def scan_spy(folders):
        listings.append(folders)
        return original_scan(folders).where(count_rows_udf())

    monkeypatch.setattr(lake, "_scan", scan_spy)
    assert lake.read().count() == 4
    rows_per_scan, rows_read.value = rows_read.value, 0
    listings.clear()
    lake.expire(date(2025, 1, 2))
    assert (len(listings), rows_read.value) == (1, 2 * rows_per_scan)
    retained_df, expired_df = lake.read_with_expired()
    assert collect_tuples(retained_df, "timestamp") == [("2025-02-01",)] * 2
    assert collect_tuples(expired_df, "reading_date", "readings_count") == [
        (date(2025, 1, 1), 2)
    ]


@pytest.mark.parametrize(
    ("before", "passes"), [(date(2025, 1, 2), 2), (date(2025, 1, 1), 1)]
)
def test_daily_load_after_expire_does_not_rescan_lake(
    spark, folder, lake, monkeypatch, before, passes
):
    lake.append(
        create_readings_df(spark, [reading(0), reading(timestamp="2025-02-01")])
    )
    original_scan = lake._scan
    rows_read = spark.sparkContext.accumulator(0)
    count_rows_udf = udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        lake, "_scan", lambda folders: original_scan(folders).where(count_rows_udf())
    )
    assert lake.read().count() == 2
    rows_per_scan, rows_read.value = rows_read.value, 0
    daily_table = FileTable(spark, f"{folder}/daily", DAILY)
    apply_retention(lake, daily_table, before)
    assert rows_read.value == passes * rows_per_scan
    assert collect_tuples(daily_table.read(), "reading_date") == [
        (date(2025, 1, 1),),
        (date(2025, 2, 1),),
    ]


def test_retention_query_lists_lake_twice(spark, awkward_dir, monkeypatch):
    original_scan, listings = RawLake._scan, []

    def scan_spy(lake, folders):
        listings.append(folders)
        return original_scan(lake, folders)

    monkeypatch.setattr(RawLake, "_scan", scan_spy)
    daily_df = lake_retention(spark, awkward_dir)
    assert len(listings) == 2
    assert not any("segment=" in file for file in daily_df.inputFiles())


def test_resumed_archive_is_plain_parquet_with_one_file_per_vehicle_per_run(
    spark, folder, lake
):
    locations = [None, {}, {"lat": None}, {f"key{n}": n / 7 for n in range(64)}]
    readings = [
        record | {"location": locations[record["rpm"] % 4]} for record in FLEET_READINGS
    ]
    feed = StreamHarness(spark, folder)
    for batch in (readings[:10], readings[10:], []):
        feed.run(lambda consumer: live.archive_readings(consumer, lake), batch)
    assert len(list_vehicle_files(lake)) == 10
    parquet_df = spark.read.schema(READING).parquet(lake.path).select(READING.names)
    assert collect_records(parquet_df, "rpm") == collect_records(
        create_readings_df(spark, readings), "rpm"
    )


def test_each_processing_time_trigger_adds_one_file_per_reporting_vehicle(
    spark, folder, lake
):
    feed = StreamHarness(spark, folder)
    feed.send(FLEET_READINGS)
    consumer = control.Consumer(
        feed.topic, feed.checkpoint, EARLIEST, "100 milliseconds"
    )
    query = live.archive_readings(consumer, lake)
    try:
        control.await_idle(query)
        feed.send([reading(rpm=20)])
        control.await_idle(query)
    finally:
        query.stop()
    assert len(list_vehicle_files(lake)) == 6
    assert collect_tuples(lake.read(), "rpm") == [(n,) for n in range(21)]


def test_large_fleet_is_read_in_few_tasks_without_partition_discovery(
    spark, lake, configure
):
    configure("spark.sql.files.openCostInBytes", "32m")
    fleet_df = create_readings_df(
        spark, [reading(vehicle_id=f"van-{n}", rpm=n) for n in range(2100)]
    )
    lake.append(fleet_df)
    stored_df = lake.read()
    scans = stored_df._jdf.queryExecution().sparkPlan().collectLeaves()
    assert all(
        scans.apply(n).relation().partitionSchema().isEmpty()
        for n in range(scans.size())
    )
    assert stored_df.rdd.getNumPartitions() <= 4 * spark.sparkContext.defaultParallelism
    assert collect_records(stored_df, "rpm") == collect_records(fleet_df, "rpm")


def test_ids_parsed_from_paths_match_partition_discovery(spark, folder, monkeypatch):
    lake = RawLake(spark, f"{folder}/a+b %41 lake")
    ids = [
        None,
        "",
        "007",
        "a/b",
        "a=b",
        "a+b c",
        "%2F",
        "%",
        "é\u2003車",
        "e\u0301",
        "\n",
        "\0",
    ]
    ids += [
        "x" * 64,
        "x" * 300,
        fanout.NULL_PARTITION_VALUE,
        "_x",
        ".",
        "a:b?#[]{}|<>`",
    ]
    readings = [
        reading(vehicle_id=vid, rpm=n) for n, vid in enumerate([*ids, *["busy"] * 900])
    ]
    lake.append(create_readings_df(spark, readings))
    discovered_rows = collect_records(lake.read(), "rpm")
    monkeypatch.setattr(lake_module, "_FEW_FOLDERS", 0)
    max_file_bytes = max(file.stat().st_size for file in list_vehicle_files(lake))
    monkeypatch.setattr(fanout, "_SMALL_FILE_BYTES", max_file_bytes)
    assert collect_records(lake.read(), "rpm") == discovered_rows
    assert [row["vehicle_id"] for row in discovered_rows[: len(ids)]] == [
        vid or None for vid in ids
    ]


def test_path_based_read_supports_expiry_and_prunes_other_vehicles(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(lake_module, "_FEW_FOLDERS", 0)
    recent = [
        reading(vehicle_id=vid, timestamp="2025-02-01") for vid in ("a/b", "other")
    ]
    lake.append(create_readings_df(spark, recent))
    lake.append(create_readings_df(spark, [reading(0), recent[0]]))
    recent_segment = lake.snapshot().segments[0]
    lake.expire(date(2025, 1, 2))
    assert recent_segment in lake.snapshot().segments
    assert collect_tuples(lake.read(), "timestamp") == [("2025-02-01",)] * 3
    # Corrupt the other vehicle's file so the read fails unless that file is pruned.
    (file,) = Path(lake.path).glob("segment=*/vehicle_id=other/*")
    file.write_bytes(bytes(file.stat().st_size))
    assert (
        collect_tuples(lake.read().where("vehicle_id = 'a/b'"), "vehicle_id")
        == [("a/b",)] * 2
    )
