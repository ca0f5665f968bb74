"""The faulty bodies, payloads and lines here are made up for the tests."""

from axlewatch.operators.validation import (
    parse_snapshot_lines,
    validate_messages,
    validate_requests,
)
from axlewatch.runtime import dataframe_from_rows
from axlewatch.schemas import CSV_LINE, MEASURES, SNAPSHOT
from tests.support import (
    NAN,
    create_messages_df,
    reading,
    collect_records,
    create_requests_df,
)

VALID_BODY = {"temperature": 110, "vibration": 4.2, "rpm": 5800}


def validate_bodies(spark, bodies):
    return collect_records(
        validate_requests(create_requests_df(spark, bodies)), "request_id"
    )


def test_requests_accept_multiple_numeric_formats(spark):
    bodies = [
        VALID_BODY,
        {
            "rpm": 5800.0,
            "note": {"rpm": "x"},
            "vibration": "4.2",
            "temperature": "1.1e2",
        },
        ' { "temperature" : 110.0 , "vibration" : 42e-1 , "rpm" : "5800.0" } ',
    ]
    for row in validate_bodies(spark, bodies):
        assert (row["accepted"], row["faults"]) == (True, [])
        assert {name: row[name] for name in MEASURES} == VALID_BODY


def test_rejected_request_lists_all_errors_and_has_null_measures(spark):
    cases = [
        (body, {"body": "malformed"}) for body in (None, "", "[]", "7", '{"rpm": 1')
    ]
    for value in (
        "hot",
        "",
        " 1",
        "+1",
        "01",
        "NaN",
        "1e999",
        True,
        [1],
        NAN,
        float("inf"),
    ):
        cases.append(({**VALID_BODY, "vibration": value}, {"vibration": "not_number"}))
    for value in (1.5, "1.5", 2**31, -(2**31) - 1):
        cases.append(({**VALID_BODY, "rpm": value}, {"rpm": "not_integer"}))
    multiple_errors = {
        "temperature": "missing",
        "vibration": "missing",
        "rpm": "not_number",
    }
    cases.append(
        ({"Temperature": 1, "vibration": None, "rpm": "fast"}, multiple_errors)
    )

    for row, (_, expected_errors) in zip(
        validate_bodies(spark, [body for body, _ in cases]), cases, strict=True
    ):
        assert {
            error["field"]: error["reason"] for error in row["faults"]
        } == expected_errors
        assert [row[name] for name in ("accepted", *MEASURES)] == [
            False,
            None,
            None,
            None,
        ]


def test_message_validation_reports_first_matching_rejection_reason(spark):
    cases = [
        ("{", "malformed"),
        (reading(vehicle_id=None, rpm="fast"), "mistyped"),
        (reading(vehicle_id="", timestamp="soon"), "no_vehicle"),
        (reading(timestamp="soon"), "no_event_time"),
        (reading(vibration=NAN, rpm=None, extra=1), None),
    ]
    validated_df = validate_messages(
        create_messages_df(spark, [payload for payload, _ in cases])
    )
    assert [row["reason"] for row in collect_records(validated_df, "msg_offset")] == [
        reason for _, reason in cases
    ]


def test_csv_lines_are_fully_parsed_or_marked_invalid(spark):
    invalid_row = (False, None, None, None, None)
    expected = {
        "85.5,-1,2140.0,1\r": (True, 85.5, -1.0, 2140, 1),
        ",,,": (True, None, None, None, None),
        "1,2,-2147483648,7": (True, 1.0, 2.0, -(2**31), 7),
        **dict.fromkeys(
            ["1,2,3", "1,2,3,4,", "1,2,3.5,0", "1,2,2147483648,0", " 1,2,3,0"],
            invalid_row,
        ),
        **dict.fromkeys(
            ["1.,2,3,0", "1e2,2,3,0", '"1",2,3,0', "1,2,3,0\r\r", " "], invalid_row
        ),
    }
    raw_lines = [*expected, "", "\r", "temperature,vibration,rpm,is_anomaly\r"]
    input_rows = [
        {"file_id": 1, "line_no": n, "line": line} for n, line in enumerate(raw_lines)
    ]
    parsed_rows = collect_records(
        parse_snapshot_lines(dataframe_from_rows(spark, CSV_LINE, input_rows))
    )
    columns = ("valid", *SNAPSHOT.names)
    assert {
        raw_lines[row["line_no"]]: tuple(map(row.get, columns)) for row in parsed_rows
    } == expected
