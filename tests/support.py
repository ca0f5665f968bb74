"""Helpers for building small inputs and comparing results."""

import json
import math
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from axlewatch.runtime import dataframe_from_rows
from axlewatch.schemas import MESSAGE, READING, REQUEST
from axlewatch.sources.topics import EARLIEST, FileTopic
from axlewatch.streaming.control import Consumer, await_all

BASE_TIME = datetime(2025, 1, 1, tzinfo=timezone.utc)
NAN = float("nan")


def timestamp_at(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def to_elapsed_seconds(timestamp: datetime) -> float:
    return (timestamp - BASE_TIME).total_seconds()


def reading(seconds: float = 0, vibration=1.0, vehicle_id="van-1", **fields) -> dict:
    return {
        "vehicle_id": vehicle_id,
        "timestamp": timestamp_at(seconds).replace(tzinfo=None).isoformat(),
        "temperature": 90.0,
        "vibration": vibration,
        "rpm": 2000,
        "location": {"lat": 40.0, "lon": -74.0},
        **fields,
    }


def create_readings_df(spark, readings) -> DataFrame:
    return dataframe_from_rows(spark, READING, readings)


def encode_payload(payload: dict | str | bytes | None) -> bytes | None:
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    return text.encode() if isinstance(text, str) else text


def create_messages_df(spark, payloads, first_offset: int = 0) -> DataFrame:
    """Create messages for a single topic partition, with broker timestamps one second apart."""
    messages = [
        {
            "partition_no": 0,
            "msg_offset": offset,
            "broker_time": timestamp_at(offset),
            "payload": encode_payload(payload),
        }
        for offset, payload in enumerate(payloads, first_offset)
    ]
    return dataframe_from_rows(spark, MESSAGE, messages)


class StreamHarness:
    """Run a streaming job against a file-backed topic, resuming from the same checkpoint each run."""

    def __init__(self, spark, folder: str):
        self.topic = FileTopic(spark, f"{folder}/topic")
        self.checkpoint = f"{folder}/checkpoint"
        self._sent = 0

    def send(self, payloads) -> None:
        self.topic.append(create_messages_df(self.topic.spark, payloads, self._sent))
        self._sent += len(payloads)

    def consumer(self, starting_offsets: str = EARLIEST) -> Consumer:
        return Consumer(self.topic, self.checkpoint, starting_offsets)

    def run(self, job, payloads):
        """Send the payloads, run `job` until it catches up, and return the terminated query."""
        self.send(payloads)
        query = job(self.consumer())
        await_all(query)
        return query


def create_requests_df(
    spark, bodies, first_id: int = 0, received_at: datetime = BASE_TIME
) -> DataFrame:
    serialized_bodies = [
        json.dumps(body) if isinstance(body, dict) else body for body in bodies
    ]
    requests = [
        {"request_id": request_id, "received_at": received_at, "body": body}
        for request_id, body in enumerate(serialized_bodies, first_id)
    ]
    return dataframe_from_rows(spark, REQUEST, requests)


def collect_records(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect rows as dicts. Unlike `collect`, timestamps are UTC regardless of the local time zone."""
    return (df.orderBy(*order_by) if order_by else df).toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def collect_matrix(df: DataFrame, *columns: str) -> np.ndarray:
    """Collect the columns as a 2D array of doubles, converting nulls to NaN."""
    numeric_df = df.select(*[df[name].cast("double") for name in columns])
    return numeric_df.toArrow().to_pandas().to_numpy()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "**/*.parquet" if table_path.is_dir() else table_path
            )
            connection.sql(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and small floating-point errors."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return sorted(zip(*[column.to_pylist() for column in columns]), key=_sort_key)


def _sort_key(row: tuple) -> list:
    """Sort by non-float values first, so floating-point error cannot misalign the compared rows."""
    exact_keys = [
        (2, 0) if isinstance(v, float) else (0, 0) if v is None else (1, v) for v in row
    ]
    float_keys = [
        (1, 0) if math.isnan(v) else (0, v) for v in row if isinstance(v, float)
    ]
    return exact_keys + float_keys


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
