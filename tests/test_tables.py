import math
from pathlib import Path

import pytest

from axlewatch.operators.daily import daily_means
from axlewatch.runtime import dataframe_from_rows
from axlewatch.schemas import DAILY, SHIPMENT, SNAPSHOT, record
from axlewatch.sources import segments
from axlewatch.sources.keyed import KeyedTable, change_type
from axlewatch.sources.tables import SourceBatchId, FeatureSnapshot, FileTable
from axlewatch.sources.warehouse import DailyTotalsTable, ShipmentStatusTable
from axlewatch.streaming.control import await_all, start_query
from tests.support import (
    NAN,
    assert_same_rows,
    reading,
    create_readings_df,
    collect_tuples,
)

SECONDS_PER_DAY = 86_400
KEY_VALUE = record(key="string", value="long")


def create_key_value_df(spark, *rows):
    return dataframe_from_rows(
        spark, KEY_VALUE, [dict(zip(KEY_VALUE.names, row)) for row in rows]
    )


def test_file_table_create_if_absent_append_and_replace(spark, folder):
    table = FileTable(spark, f"{folder}/pairs", KEY_VALUE, partition_by="key")
    assert table.read_or_empty().isEmpty()
    table.create_if_absent(create_key_value_df(spark, ("01", 1)))
    table.create_if_absent(create_key_value_df(spark, ("ignored", 2)))
    table.append(create_key_value_df(spark, ("1", 3)))
    assert collect_tuples(table.read()) == [("01", 1), ("1", 3)]
    table.replace(create_key_value_df(spark, ("new", 4)))
    assert collect_tuples(table.read()) == [("new", 4)]


@pytest.mark.parametrize("stranger", ["notes.txt", ".hidden", "key=1", "part-0.csv"])
def test_replace_does_not_overwrite_unrelated_files(spark, tmp_path, stranger):
    (tmp_path / stranger).write_text("not part of the table")
    for path in (tmp_path, tmp_path / stranger):
        with pytest.raises(FileExistsError):
            FileTable(spark, str(path), KEY_VALUE).replace(create_key_value_df(spark))
    assert (tmp_path / stranger).is_file()


def test_replayed_batch_overwrites_only_its_own_output(spark, folder):
    table = FileTable(spark, f"{folder}/pairs", KEY_VALUE)
    for source, value in (("one", 1), ("one", 2), ("other", 3)):
        table.write_batch(
            create_key_value_df(spark, (source, value)), SourceBatchId(source, 0)
        )
    assert collect_tuples(table.read()) == [("one", 2), ("other", 3)]


def test_csv_snapshot_round_trip_is_lossless(spark, folder):
    values = [0.1 + 0.2, 1e-320, 1.7976931348623157e308, -0.0, NAN, math.inf, -math.inf]
    rows = [
        {"temperature": value, "rpm": n, "is_anomaly": -1}
        for n, value in enumerate(values)
    ]
    features_df = dataframe_from_rows(spark, SNAPSHOT, [*rows, {}, {}])
    snapshot = FeatureSnapshot(spark, f"{folder}/snapshot")
    snapshot.replace(features_df.repartition(3))
    assert repr(collect_tuples(snapshot.read())) == repr(collect_tuples(features_df))
    headers = {
        file.read_text().splitlines()[0] for file in Path(snapshot.path).rglob("*.csv")
    }
    assert headers == {"temperature,vibration,rpm,is_anomaly"}


@pytest.mark.parametrize("partition_by", [None, "key"])
def test_upsert_matches_null_keys_and_preserves_unmatched_rows(
    spark, folder, partition_by
):
    table = KeyedTable(spark, f"{folder}/pairs", KEY_VALUE, ["key"], partition_by)
    table.upsert(create_key_value_df(spark, (None, 1), ("kept", 2), ("changed", 3)))
    table.upsert(create_key_value_df(spark))
    table.upsert(create_key_value_df(spark, (None, 4), ("changed", 5), ("new", 6)))
    assert collect_tuples(table.read()) == [
        (None, 4),
        ("changed", 5),
        ("kept", 2),
        ("new", 6),
    ]


def test_incremental_daily_totals_match_full_rebuild_and_are_idempotent(spark, folder):
    old_readings = [
        reading(0, 1.0),
        reading(0, 2.0),
        reading(SECONDS_PER_DAY),
        reading(0, None, None, timestamp="?"),
    ]
    new_readings = [
        reading(0, 6.0),
        reading(0, 4.0, None, timestamp=None),
        reading(0, NAN, ""),
    ]
    daily_table = DailyTotalsTable(spark, f"{folder}/daily")
    daily_table.add_readings(
        create_readings_df(spark, old_readings), SourceBatchId("lake")
    )
    unchanged_files = set(
        Path(daily_table.path).glob("*/reading_date=2025-01-02/*.parquet")
    )
    for _ in range(2):
        daily_table.add_readings(
            create_readings_df(spark, new_readings), SourceBatchId("topic", 3)
        )

    rebuilt_df = daily_means(create_readings_df(spark, old_readings + new_readings))
    assert_same_rows(daily_table.means().select(DAILY.names), rebuilt_df)
    assert collect_tuples(
        daily_table.means().select("vehicle_id", change_type("topic"))
    ) == [
        (None, "updated"),
        ("", "inserted"),
        ("van-1", "unchanged"),
        ("van-1", "updated"),
    ]
    assert unchanged_files and all(file.exists() for file in unchanged_files)


def test_retry_completes_partially_written_batch(spark, folder, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("the disk is full")

    batch = [reading(0), reading(SECONDS_PER_DAY)]
    daily_table = DailyTotalsTable(spark, f"{folder}/daily")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(segments, "create_once", raise_disk_full)
        daily_table.add_readings(
            create_readings_df(spark, batch[:1]), SourceBatchId("topic")
        )
    assert daily_table.means().isEmpty()
    daily_table.add_readings(create_readings_df(spark, batch), SourceBatchId("topic"))
    assert collect_tuples(daily_table.means(), "readings_count") == [(1,), (1,)]


def test_small_upsert_does_not_rewrite_large_table(spark, folder):
    def create_range_df(count: int, value: int):
        return spark.range(count).selectExpr("string(id) AS key", f"{value}L AS value")

    def get_file_mtimes() -> dict:
        return {
            file: file.stat().st_mtime_ns
            for file in Path(table.path).rglob("*.parquet")
        }

    table = KeyedTable(spark, f"{folder}/pairs", KEY_VALUE, ["key"])
    table.upsert(create_range_df(100_000, 0))
    mtimes_before = get_file_mtimes()
    table.upsert(create_range_df(100, 1), SourceBatchId("stream", 0))
    table.upsert(create_range_df(10, 2), SourceBatchId("stream", 1))
    mtimes_after = get_file_mtimes()
    table.upsert(create_range_df(100, 1), SourceBatchId("stream", 0))
    assert (
        mtimes_before.items() <= mtimes_after.items()
        and get_file_mtimes() == mtimes_after
    )
    assert (
        spark.read.parquet(
            *map(str, mtimes_after.keys() - mtimes_before.keys())
        ).count()
        == 110
    )
    assert collect_tuples(table.read().groupBy("value").count()) == [
        (0, 99_900),
        (1, 90),
        (2, 10),
    ]


def test_keyed_table_rejects_directory_with_unrelated_files(spark, folder):
    FileTable(spark, f"{folder}/pairs", KEY_VALUE).append(
        create_key_value_df(spark, ("a", 1))
    )
    with pytest.raises(FileExistsError):
        KeyedTable(spark, f"{folder}/pairs", KEY_VALUE, ["key"]).read()


def test_segment_compaction_preserves_rows(spark, folder, monkeypatch):
    monkeypatch.setattr(segments, "MERGE_WIDTH", 2)
    keyed_table = KeyedTable(spark, f"{folder}/pairs", KEY_VALUE, ["key"])
    daily_table = DailyTotalsTable(spark, f"{folder}/daily")
    for n in range(5):
        keyed_table.upsert(create_key_value_df(spark, ("falling", -n), (str(n % 2), n)))
        daily_table.add_readings(
            create_readings_df(spark, [reading(0, n)]), SourceBatchId(str(n % 2), n)
        )
    assert [len(table.snapshot().segments) for table in (keyed_table, daily_table)] == [
        2,
        2,
    ]
    assert collect_tuples(keyed_table.read()) == [("0", 4), ("1", 3), ("falling", -4)]
    totals_df = daily_table.means().selectExpr(
        "readings_count", "avg_vib_daily", "sort_array(sources)"
    )
    assert collect_tuples(totals_df) == [(5, 2.0, ["0", "1"])]


def test_table_rejects_mixing_batch_writes_and_streaming_file_sink(spark, folder):
    batch_table, stream_table = (
        FileTable(spark, f"{folder}/{name}", KEY_VALUE)
        for name in ("inbox", "streamed")
    )
    batch_table.append(create_key_value_df(spark, ("a", 1)))
    writer = stream_table.stream_writer(batch_table.read_stream())
    await_all(start_query(spark, writer, f"{folder}/checkpoint"))
    with pytest.raises(FileExistsError):
        stream_table.append(create_key_value_df(spark, ("hidden", 2)))
    with pytest.raises(FileExistsError):
        batch_table.stream_writer(stream_table.read_stream())


def test_snapshot_parses_integers_formatted_as_floats(spark, tmp_path):
    (tmp_path / "part.csv").write_text(
        f"{','.join(SNAPSHOT.names)}\n85.5,1.0,2140.0,1.0\n"
    )
    assert collect_tuples(FeatureSnapshot(spark, str(tmp_path)).read()) == [
        (85.5, 1.0, 2140, 1)
    ]


def test_late_shipment_event_is_counted_but_does_not_overwrite_status(spark, folder):
    def create_event_df(day: int, carrier: str | None):
        row = {"shipment_id": "S-1", "timestamp": f"2025-01-0{day}", "carrier": carrier}
        return dataframe_from_rows(spark, SHIPMENT, [row])

    status_table = ShipmentStatusTable(spark, f"{folder}/statuses")
    status_table.add_events(create_event_df(5, None), SourceBatchId("history"))
    for _ in range(2):
        status_table.add_events(create_event_df(4, "Swift"), SourceBatchId("topic"))
    assert collect_tuples(status_table.statuses(), "carrier", "event_count") == [
        (None, 2)
    ]
