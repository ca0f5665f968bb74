"""Strict validation of external input: prediction requests, sensor messages and CSV lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    lit,
    regexp_replace,
    rint,
    split,
    struct,
    when,
)

from axlewatch.functions.measures import is_finite
from axlewatch.operators.codec import MALFORMED, MISTYPED, decode, with_event_time
from axlewatch.operators.relational import with_computed_columns
from axlewatch.schemas import MEASURES, READING, SNAPSHOT, record

_JSON_NUMBER = r"^-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+\z"
_REQUEST_NUMBERS = record(**dict.fromkeys(MEASURES, "double"))
_REQUEST_TEXT = record(**dict.fromkeys(MEASURES, "string"))

_CSV_HEADER = ",".join(SNAPSHOT.names)
_CSV_DECIMAL = r"(?:-?\d++(?:\.\d++)?+)?+"
_CSV_DOUBLE = r"(?:-?\d++(?:\.\d++)?+(?:[eE][+-]?\d++)?+|NaN|-?Infinity)?+"
_CSV_WHOLE = r"(?:-?\d++(?:\.0++)?+)?+"


def _is_int(number: Column) -> Column:
    return number.between(-(2**31), 2**31 - 1) & (number == rint(number))


def _quoted_number(text: Column) -> Column:
    return when(text.rlike(_JSON_NUMBER), text.try_cast("double"))


def _field_error_reason(measure: str) -> Column:
    number = col(measure)
    reason = when(number.isNull() & col("_texts")[measure].isNull(), "missing").when(
        ~is_finite(measure), "not_number"
    )
    return reason.when(~_is_int(number), "not_integer") if measure == "rpm" else reason


def _make_field_error(field: str, reason: Column) -> Column:
    return struct(lit(field).alias("field"), reason.alias("reason"))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Validate each request's `body`, adding its typed measures, `accepted` and a `faults` array.

    A request needs three finite numbers, quoted or unquoted, and `rpm` must be an integer. The
    measures of a rejected request are all null, so no model scores it.
    """
    # Only the few bodies with a mistyped field are parsed a second time, as strings.
    strings = when(col("payload_fault") == MISTYPED, from_json("body", _REQUEST_TEXT))
    numbers = {
        name: coalesce(name, _quoted_number(col("_texts")[name])) for name in MEASURES
    }
    reasons = {name: _field_error_reason(name) for name in MEASURES}
    field_errors = array(
        *[_make_field_error(name, reason) for name, reason in reasons.items()]
    )
    errors = when(
        col("payload_fault") == MALFORMED,
        array(_make_field_error("body", lit(MALFORMED))),
    ).otherwise(F.filter(field_errors, lambda error: error["reason"].isNotNull()))
    measures = [
        when(col("accepted"), col(name).try_cast(READING[name].dataType)).alias(name)
        for name in MEASURES
    ]
    return (
        with_computed_columns(
            decode(requests, _REQUEST_NUMBERS, payload="body"), _texts=strings
        )
        .withColumns(numbers)
        .withColumn("accepted", coalesce(*reasons.values()).isNull())
        .select(*requests.columns, "accepted", *measures, errors.alias("faults"))
    )


def valid_requests(requests: DataFrame) -> DataFrame:
    """Return the accepted requests with their typed measures."""
    return validate_requests(requests).where("accepted").drop("accepted", "faults")


def validate_messages(messages: DataFrame) -> DataFrame:
    """Decode sensor messages and add the first rejection `reason`, or null if valid."""
    reason = coalesce(
        col("payload_fault"),
        when(coalesce("vehicle_id", lit("")) == "", "no_vehicle"),
        when(col("event_time").isNull(), "no_event_time"),
    )
    return with_event_time(decode(messages, READING)).withColumn("reason", reason)


def parse_snapshot_lines(lines: DataFrame, allow_any_double: bool = False) -> DataFrame:
    """Parse each CSV `line` into a `valid` flag and four typed fields, skipping headers and blanks.

    A line with any bad field is invalid and gets four nulls, so partial rows never reach training.
    With `allow_any_double`, a measure may also be NaN, infinite or in scientific notation, as in
    the snapshots that this library writes.
    """
    line = col("line")
    measure_pattern = _CSV_DOUBLE if allow_any_double else _CSV_DECIMAL
    line_pattern = rf"^{measure_pattern},{measure_pattern},{_CSV_WHOLE},{_CSV_WHOLE}\z"
    fields = when(line.rlike(line_pattern), split(line, ",").try_cast("array<double>"))
    values = {name: col("_fields")[index] for index, name in enumerate(SNAPSHOT.names)}
    ints_valid = _is_int(values["rpm"]) & _is_int(values["is_anomaly"])
    typed_cols = [
        when(col("valid"), values[field.name].try_cast(field.dataType)).alias(
            field.name
        )
        for field in SNAPSHOT
    ]
    data_lines = lines.withColumn("line", regexp_replace(line, r"\r\z", "")).where(
        ~line.isin("", _CSV_HEADER)
    )
    return (
        with_computed_columns(data_lines, _fields=fields)
        .withColumn(
            "valid", col("_fields").isNotNull() & coalesce(ints_valid, lit(True))
        )
        .select(*lines.drop("line").columns, "valid", *typed_cols)
    )
