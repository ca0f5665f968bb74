"""Test JDBC against embedded Derby in the Spark JVM, and Kafka and MongoDB against fake connectors.

The fakes verify what would be passed to the real connectors and how their rows are parsed. All
hostnames are placeholders, and nothing connects to them.
"""

import pickle
import uuid
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
)
from pyspark.sql.datasource import WriterCommitMessage as Committed

from axlewatch.jobs.warehouse import append_features, load_alerts, load_daily_table
from axlewatch.operators.codec import encode, filter_valid_event_time
from axlewatch.operators.daily import daily_means
from axlewatch.operators.windows import scored_windows
from axlewatch.runtime import default_settings, dataframe_from_rows
from axlewatch.schemas import ALERT, DAILY, FEATURES, READING, SNAPSHOT
from axlewatch.sources.lake import RawLake
from axlewatch.sources.locations import open_documents, open_table, open_topic
from axlewatch.sources.tables import SourceBatchId, JdbcTable
from axlewatch.streaming.control import Consumer, await_all
from axlewatch.streaming.live import archive_readings
from axlewatch.streaming.monitor import ProgressLog
from tests.support import (
    assert_same_rows,
    timestamp_at,
    reading,
    create_readings_df,
    collect_tuples,
)

KAFKA_RECORD = (
    "key binary, value binary, partition int, offset long, timestamp timestamp"
)


@pytest.fixture
def database(spark, folder) -> str:
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.file", f"{folder}/derby.log"
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture
def stand_in(spark, tmp_path):
    """Register the fake `stand_in` connector; return a function listing its (options, rows) calls."""
    start_time = timestamp_at(5)
    window_end = timestamp_at(15)

    def record_call(options, rows):
        (tmp_path / f"{uuid.uuid4()}.call").write_bytes(
            pickle.dumps((dict(options), rows))
        )

    class FakeStreamReader(DataSourceStreamReader):
        def __init__(self, options):
            self.options = options

        def initialOffset(self):
            return {"sensors": {"3": 41}}

        def latestOffset(self):
            return {"sensors": {"3": 43}}

        def partitions(self, start, end):
            return [
                InputPartition(offset)
                for offset in range(start["sensors"]["3"], end["sensors"]["3"])
            ]

        def read(self, partition):
            record_call(self.options, [])
            yield None, b'{"rpm": %d}' % partition.value, 3, partition.value, start_time

    class FakeDataSource(DataSource, DataSourceReader, DataSourceWriter):
        @classmethod
        def name(cls):
            return "stand_in"

        def schema(self):
            return KAFKA_RECORD

        def reader(self, schema):
            return self

        def streamReader(self, schema):
            return FakeStreamReader(self.options)

        def writer(self, schema, overwrite):
            return self

        def read(self, partition):
            record_call(self.options, [])
            if "collection" in self.options:
                yield "an id", "van-1", (
                    start_time,
                    window_end,
                ), 90.0, 4.0, 2000.0, 3, 1.0
            else:
                yield None, b"{}", 3, 41, start_time

        def write(self, rows):
            record_call(self.options, [row.asDict(recursive=True) for row in rows])
            return Committed()

    spark.dataSource.register(FakeDataSource)
    return lambda: [
        pickle.loads(file.read_bytes()) for file in Path(tmp_path).glob("*.call")
    ]


def test_jdbc_features_are_appended_and_read_in_parallel(spark, database):
    features_table = open_table(spark, f"{database}#features", FEATURES)
    snapshot_df = dataframe_from_rows(
        spark, SNAPSHOT, [{"rpm": n, "vibration": n / 3} for n in range(40)]
    )
    for _ in range(2):
        append_features(features_table, snapshot_df, ["rpm"])
    stored_df = features_table.read()
    assert stored_df.rdd.getNumPartitions() > 1
    expected = [(n + 1, n % 40, n % 40 / 3) for n in range(80)]
    assert collect_tuples(stored_df, "id", "rpm", "vibration") == expected


def test_daily_load_overwrites_jdbc_table(spark, folder, database):
    lake, daily_table = RawLake(spark, f"{folder}/lake"), open_table(
        spark, f"{database}#daily", DAILY
    )
    for batch in (
        [reading(0, 1.0)],
        [reading(1, 2.0), reading(0, None, None, timestamp="?")],
    ):
        lake.append(create_readings_df(spark, batch))
        load_daily_table(lake, daily_table)
    assert_same_rows(daily_table.read(), daily_means(lake.read()))


def test_jdbc_replace_preserves_table_on_failure_and_detects_duplicate_writes(
    spark, database
):
    table = open_table(spark, f"{database}#numbers", FEATURES)
    table.replace(spark.range(3))
    with pytest.raises(ArithmeticException):
        table.replace(spark.range(3).selectExpr("1 div id AS id"))
    assert table.read().count() == 3

    class DuplicatingJdbcTable(JdbcTable):
        def _save(self, df, mode):
            super()._save(df.union(df), mode)

    with pytest.raises(RuntimeError, match="holds 6 rows, not 3"):
        DuplicatingJdbcTable(spark, database, "numbers").replace(spark.range(3))


def test_jdbc_alert_load_is_idempotent(spark, database):
    alerts_table = open_table(spark, f"{database}#alerts", ALERT)
    first_batch = [reading(0, 4.0, None), reading(0, 1.0)]
    for load_no, readings in enumerate(
        [first_batch, [*first_batch, reading(60, 5.0)], first_batch], 1
    ):
        load_alerts(
            scored_windows(
                filter_valid_event_time(create_readings_df(spark, readings))
            ),
            alerts_table,
            load_no,
        )
    assert collect_tuples(
        alerts_table.read(), "vehicle_id", "window_start", "load_no"
    ) == [
        (None, timestamp_at(-5), 1),
        (None, timestamp_at(0), 1),
        ("van-1", timestamp_at(55), 2),
        ("van-1", timestamp_at(60), 2),
    ]


def test_kafka_batch_read_uses_earliest_offsets_and_session_options(spark, stand_in):
    with default_settings(spark, {"spark.axlewatch.kafka.failOnDataLoss": "false"}):
        topic = open_topic(spark, "kafka://one.invalid:9092,two.invalid:9092/sensors")
    topic.connector = "stand_in"
    assert collect_tuples(topic.read()) == [(3, 41, timestamp_at(5), b"{}")]
    ((options, _),) = stand_in()
    assert options == {
        "kafka.bootstrap.servers": "one.invalid:9092,two.invalid:9092",
        "subscribe": "sensors",
        "startingoffsets": "earliest",
        "minpartitions": str(spark.sparkContext.defaultParallelism),
        "failondataloss": "false",
    }


def test_kafka_stream_starts_from_latest_offsets_and_records_progress(
    spark, folder, stand_in
):
    topic = open_topic(spark, "kafka://broker.invalid/sensors")
    topic.connector = "stand_in"
    lake = RawLake(spark, f"{folder}/lake")
    progress_log = ProgressLog(spark, f"{folder}/progress")
    query = archive_readings(Consumer(topic, f"{folder}/checkpoint"), lake)
    await_all(query)
    progress_log.record({"archive": query})
    assert collect_tuples(lake.read(), "rpm") == [(41,), (42,)]
    assert collect_tuples(progress_log.read(), "offsets") == [([(3, 42)],)]
    assert {options["startingoffsets"] for options, _ in stand_in()} == {"latest"}


def test_mongodb_documents_are_read_as_windows(spark, stand_in):
    store = open_documents(spark, "mongodb://store.invalid/fleet.windows")
    store.connector = "stand_in"
    window = ("van-1", timestamp_at(5), timestamp_at(15), 90.0, 4.0, 2000.0, 3, 1.0)
    assert (
        collect_tuples(store.read())
        == collect_tuples(store.read_dates([date(2025, 1, 1)]))
        == [window]
    )
    assert store.read(since=date(2025, 1, 2)).isEmpty()


def test_kafka_publish_writes_values_without_keys(spark, stand_in):
    topic = open_topic(spark, "kafka://broker.invalid/sensors")
    topic.connector = "stand_in"
    topic.publish(encode(create_readings_df(spark, [reading()]), READING))
    ((options, (message,)),) = stand_in()
    assert (options["topic"], list(message)) == ("sensors", ["value"])


def test_mongodb_upserts_use_stable_ids_on_replay(spark, stand_in):
    store = open_documents(spark, "mongodb://store.invalid/fleet.windows")
    store.connector = "stand_in"
    readings = [reading(vehicle_id=vehicle_id) for vehicle_id in (None, "", "null")]
    for _ in range(2):
        windows_df = scored_windows(
            filter_valid_event_time(create_readings_df(spark, readings))
        )
        store.write_batch(windows_df.coalesce(1), SourceBatchId("stream"))
    (options, first_batch), (_, replayed_batch) = stand_in()
    assert (options["database"], options["collection"]) == ("fleet", "windows")
    assert (options["operationtype"], options["upsertdocument"]) == ("replace", "true")
    assert (
        len({document["_id"] for document in first_batch + replayed_batch})
        == len(first_batch)
        == 6
    )
    assert list(first_batch[0]["window"]) == ["start", "end"]


def test_rejects_incomplete_uris(spark):
    with pytest.raises(ValueError):
        open_topic(spark, "kafka://broker.invalid")
    with pytest.raises(ValueError):
        open_table(spark, "jdbc:postgresql://warehouse.invalid/fleet", DAILY)
    with pytest.raises(ValueError):
        open_documents(spark, "mongodb://store.invalid/fleet")
