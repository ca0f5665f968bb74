import json
import math

import pytest

from axlewatch.operators.codec import decode, encode
from axlewatch.plans.expected import load_expected_sql
from axlewatch.plans.topics import publish_readings, publish_shipments
from axlewatch.schemas import READING, SHIPMENT
from tests.support import (
    assert_same_rows,
    create_messages_df,
    reading,
    create_readings_df,
    collect_records,
    run_sql,
)


def decode_payloads(spark, payloads, fields=()):
    return collect_records(
        decode(create_messages_df(spark, payloads), READING, fields), "msg_offset"
    )


def test_decodes_reading_into_typed_fields(spark):
    (row,) = decode_payloads(
        spark, [reading(0, 2.5, "test", temperature=100, rpm=3000, unknown=1)]
    )
    assert [row[name] for name in READING.names] == [
        "test",
        "2025-01-01T00:00:00",
        100.0,
        2.5,
        3000,
        [("lat", 40.0), ("lon", -74.0)],
    ]
    assert row["payload_fault"] is None


def test_malformed_payloads_yield_rows_with_null_fields(spark):
    # These synthetic payloads are intentionally malformed.
    payloads = [
        None,
        "",
        "  ",
        "null",
        "3",
        '"van"',
        '[{"rpm": 1}]',
        '{"rpm": 1, "vibration": ',
    ]
    payloads += [
        '{"rpm": "x", "vibration": 1.0',
        b'{"rpm": 1, "vehicle_id": "caf\xe9"}',
    ]
    for row, _ in zip(decode_payloads(spark, payloads), payloads, strict=True):
        assert row["payload_fault"] == "malformed"
        assert {row[name] for name in READING.names} == {None}


def test_type_mismatch_nulls_only_the_affected_field(spark):
    mistyped_fields = [
        ("rpm", value) for value in (3.5, 3000.0, "3", 2**31, True, [1], {"rpm": 1})
    ]
    mistyped_fields += [
        ("temperature", value) for value in ("1.5", "", [1.5], {"vibration": 9.0})
    ]
    mistyped_fields += [
        ("location", value) for value in ({"lat": "north", "lon": 1.0}, [40, -74], 3)
    ]
    rows = decode_payloads(
        spark, [{**reading(), name: value} for name, value in mistyped_fields]
    )
    for row, (name, _) in zip(rows, mistyped_fields, strict=True):
        assert row["payload_fault"] == "mistyped"
        assert [field for field in READING.names if row[field] is None] == [name]
        assert row["vibration"] == 1.0


def test_doubles_accept_non_finite_literals_and_strings_accept_any_value(spark):
    (row,) = decode_payloads(
        spark, ['{"vehicle_id": 3, "temperature": NaN, "vibration": "-Infinity"}']
    )
    assert (row["vehicle_id"], row["vibration"], row["payload_fault"]) == (
        "3",
        -math.inf,
        None,
    )
    assert math.isnan(row["temperature"])


def test_rejects_unsupported_infinity_literals(spark):
    literals = ["+INF", "-INF", "+Infinity"]
    for row in decode_payloads(
        spark, [f'{{"rpm": 1, "unknown": {literal}}}' for literal in literals]
    ):
        assert (row["rpm"], row["payload_fault"]) == (None, "malformed")
    for row in decode_payloads(
        spark,
        [reading(vibration=literal, temperature=math.inf) for literal in literals],
    ):
        assert (row["vibration"], row["temperature"]) == (None, math.inf)
        assert row["payload_fault"] == "mistyped"
    map_row, id_row = decode_payloads(
        spark, [reading(location={"lat": "+INF"}), reading(0, 1, '"+INF')]
    )
    assert (map_row["location"], map_row["payload_fault"]) == (None, "mistyped")
    assert (id_row["vehicle_id"], id_row["payload_fault"]) == ('"+INF', None)


def test_number_in_string_field_preserves_original_text(spark):
    literals = ["1.50", "1e3", "-0", "1e999", "0.10000000000000000001", "7"]
    leading_fields = (
        '"a": [{"vehicle_id": 2.0}, "]"], "b": "\\"vehicle_id\\": 3.0", "c": 4'
    )
    rows = decode_payloads(
        spark,
        [
            f'{{{leading_fields}, "vehicle_id" : {literal} }}'
            for literal in [*literals, '"1.0"']
        ],
    )
    assert [row["vehicle_id"] for row in rows] == [*literals, "1.0"]


def test_decodes_only_requested_fields(spark):
    (row,) = decode_payloads(spark, [reading(location="nowhere")], ["rpm"])
    assert (row["rpm"], row["payload_fault"]) == (2000, None)
    assert "location" not in row


def test_encode_preserves_field_order_and_nulls_and_converts_timestamp_to_utc(spark):
    record = reading(
        vibration=None, timestamp="2025-01-01T01:00:00.25+01:00", location={"a": None}
    )
    (row,) = collect_records(encode(create_readings_df(spark, [record]), READING))
    expected = {**record, "timestamp": "2025-01-01T00:00:00.250000"}
    assert list(json.loads(row["payload"]).items()) == list(expected.items())


@pytest.mark.parametrize("data", ["data_dir", "awkward_dir"])
def test_published_rows_round_trip(spark, request, data):
    source_dir = request.getfixturevalue(data)
    timestamp_expr = (
        f"strftime({load_expected_sql('shared/event_time')}, '%Y-%m-%dT%H:%M:%S.%f')"
    )
    time_text_expr = f"replace({timestamp_expr}, '.000000', '') AS time_text"
    readings_sql = f"""
        SELECT vehicle_id, {time_text_expr}, temperature, vibration, rpm, location['lat'] AS lat,
            location['lon'] AS lon, cardinality(location) AS location_size
        FROM raw_readings
    """
    assert_same_rows(
        publish_readings(spark, source_dir).drop("payload"),
        run_sql(source_dir, readings_sql),
    )

    published = publish_shipments(spark, source_dir).toArrow()
    passthrough_columns = ", ".join(SHIPMENT.names[2:])
    events_sql = f"SELECT shipment_id, {time_text_expr}, {passthrough_columns} FROM shipment_events"
    assert_same_rows(published.drop_columns("payload"), run_sql(source_dir, events_sql))
    field_orders = {
        tuple(json.loads(payload)) for payload in published["payload"].to_pylist()
    }
    assert field_orders == {
        tuple(run_sql(source_dir, "FROM shipment_events").column_names)
    }
