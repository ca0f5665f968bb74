"""Tests for the streaming job's micro-batch overhead and task parallelism."""

import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id

from axlewatch.schemas import READING
from axlewatch.sources.lake import RawLake
from axlewatch.sources.tables import FileTable
from axlewatch.sources.topics import get_consumed_offsets
from axlewatch.streaming.control import await_all, foreach_batch_writer
from tests.support import (
    StreamHarness,
    get_physical_plan,
    reading,
    create_readings_df,
    collect_tuples,
)


def test_messages_written_by_one_task_are_read_in_parallel(spark, folder, configure):
    configure("spark.sql.files.maxPartitionBytes", "2m")
    harness = StreamHarness(spark, folder)
    total = 80_000
    partition_counts = []
    harness.topic.append(
        spark.range(total, numPartitions=1).selectExpr(
            "0L AS partition_no",
            "id AS msg_offset",
            "timestamp_seconds(id) AS broker_time",
            "binary(sha2(string(id), 512)) AS payload",
        )
    )

    def count_by_partition(batch_df, _):
        partition_counts.extend(
            n for _, n in collect_tuples(batch_df.groupBy(spark_partition_id()).count())
        )

    consumer = harness.consumer()
    query = consumer.start(
        foreach_batch_writer(consumer.messages(), count_by_partition)
    )
    await_all(query)
    assert sum(partition_counts) == total and max(partition_counts) < total / 3
    assert get_consumed_offsets(spark, query.recentProgress) == {0: total - 1}


def test_write_does_not_rebuild_location_map_when_type_matches(spark, folder):
    table = FileTable(spark, f"{folder}/readings", READING)
    table.append(create_readings_df(spark, [reading()]))
    assert "map_from_arrays" not in get_physical_plan(table._arrange(table.read()))


def test_only_high_volume_vehicles_get_dictionary_encoding_and_statistics(
    spark, tmp_path
):
    readings = [reading(vehicle_id="quiet"), *[reading(vehicle_id="busy")] * 1000]
    RawLake(spark, f"{tmp_path}/lake").append(create_readings_df(spark, readings))
    for vehicle_id, expected in (("quiet", False), ("busy", True)):
        (file,) = tmp_path.glob(f"lake/segment=*/vehicle_id={vehicle_id}/*")
        column = pq.read_metadata(file).row_group(0).column(0)
        assert column.has_dictionary_page == column.is_stats_set == expected
