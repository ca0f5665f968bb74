"""Encode and decode topic messages in the JSON wire format."""

import math
import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    from_json,
    lit,
    map_values,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    to_json,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import DataType, DoubleType, MapType, StringType, StructType

from axlewatch.functions.clock import event_time, format_iso_timestamp
from axlewatch.operators.relational import expand_struct, with_computed_columns
from axlewatch.schemas import MEASURES, READING, fields_of, record

MALFORMED = "malformed"
MISTYPED = "mistyped"

_CORRUPT_RECORD_COLUMN = "_unread_text"
_PARSER_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowSingleQuotes": "false",
}

# Infinity literals that Spark's parser accepts but the wire format does not allow.
_NONSTANDARD_INFINITIES = ("+INF", "-INF", "+Infinity")

_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NORMALIZED_NUMBER = r'^(?:-?0\z|-?\d++\.|"-?Infinity)'
_MAX_NESTING_DEPTH = 16


def _parse_json(text: Column, **fields) -> Column:
    return from_json(
        text, record(**fields, **{_CORRUPT_RECORD_COLUMN: "string"}), _PARSER_OPTIONS
    )


def decode(
    messages: DataFrame,
    schema: StructType,
    fields: Sequence[str] = (),
    payload: str = "payload",
) -> DataFrame:
    """Add the payload's fields (all of `schema` by default) and a `payload_fault` to each message.

    Invalid payloads never raise or drop rows. A payload that is not a UTF-8 JSON object is marked
    `malformed` and all its fields are null. In a `mistyped` payload, only fields with a type
    mismatch are null. The parser skips unrequested fields, so request only those you need.
    """
    field_types = fields_of(schema, *fields)
    raw = col(payload).cast("string")
    text = when(~_has_unquoted_nonstandard_infinity(raw), try_validate_utf8(raw))
    # Null or blank input parses to a null struct; treat it like any other non-object payload.
    parsed = coalesce(
        _parse_json(text, **field_types), _parse_json(lit("null"), **field_types)
    )
    # The parser reports syntax errors and type mismatches the same way. Reparsing the few corrupt
    # records with no data fields fails only on syntax errors.
    is_malformed = _parse_json(col(_CORRUPT_RECORD_COLUMN))[
        _CORRUPT_RECORD_COLUMN
    ].isNotNull()
    invalid_infinity_flags = _flag_quoted_nonstandard_infinities(raw, field_types)
    fault = when(
        col(_CORRUPT_RECORD_COLUMN).isNotNull(),
        when(is_malformed, MALFORMED).otherwise(MISTYPED),
    )
    fault = fault.when(
        reduce(operator.or_, invalid_infinity_flags.values(), lit(False)), MISTYPED
    )
    is_well_formed = ~col("payload_fault").eqNullSafe(MALFORMED)

    def validate_field(name: str) -> Column:
        if name in invalid_infinity_flags:
            return when(invalid_infinity_flags[name], None).when(
                is_well_formed, col(name)
            )
        is_string = field_types[name] == StringType()
        return when(
            is_well_formed,
            _extract_raw_text_field(raw, name) if is_string else col(name),
        )

    return (
        messages.select("*", expand_struct(parsed))
        .withColumn("payload_fault", fault)
        .withColumns({name: validate_field(name) for name in field_types})
        .drop(_CORRUPT_RECORD_COLUMN)
    )


def _has_unquoted_nonstandard_infinity(text: Column) -> Column:
    """Check for an unquoted nonstandard infinity literal, which makes the JSON malformed."""
    is_candidate = text.contains("INF") | text.contains("+Inf")
    return is_candidate & regexp_replace(text, _JSON_STRING, "").rlike(r"INF|\+Inf")


def _flag_quoted_nonstandard_infinities(
    text: Column, field_types: Mapping[str, DataType]
) -> dict[str, Column]:
    """Flag quoted nonstandard infinities per double or map field, reparsing only infinite values."""
    flags = {}
    for name, data_type in field_types.items():
        if data_type == DoubleType():
            raw_value = from_json(text, f"{name} string")[name]
            flags[name] = F.abs(name).eqNullSafe(math.inf) & raw_value.isin(
                *_NONSTANDARD_INFINITIES
            )
        elif isinstance(data_type, MapType):
            raw_values = map_values(
                from_json(text, f"{name} map<string, string>")[name]
            )
            has_infinity = arrays_overlap(map_values(name), lit([math.inf, -math.inf]))
            flags[name] = has_infinity.eqNullSafe(True) & arrays_overlap(
                raw_values, lit(list(_NONSTANDARD_INFINITIES))
            )
    return flags


def _extract_raw_text_field(text: Column, name: str) -> Column:
    """Return a string field, taking numbers from the raw JSON because the parser normalizes them."""
    nested_pattern = ""
    for _ in range(_MAX_NESTING_DEPTH):
        nested_pattern = (
            rf'(?:{_JSON_STRING}|[^"\[\]{{}}]++|[\[{{]{nested_pattern}[\]}}])*+'
        )
    value_pattern = rf"(?:{_JSON_STRING}|[\[{{]{nested_pattern}[\]}}]|[^,]++)"
    preceding_fields = (
        rf'(?:\s*+(?!"{name}"){_JSON_STRING}\s*+:\s*+{value_pattern}\s*+,)*+'
    )
    number_pattern = (
        rf'^\s*+\{{{preceding_fields}\s*+"{name}"\s*+:\s*+(-?\d[\d.eE+-]*+)'
    )
    raw_number = nullif(regexp_extract(text, number_pattern, 1), lit(""))
    return coalesce(when(col(name).rlike(_NORMALIZED_NUMBER), raw_number), name)


def with_event_time(df: DataFrame) -> DataFrame:
    """Add `event_time`, parsed from the producer's `timestamp` string."""
    return with_computed_columns(df, event_time=event_time())


def filter_valid_event_time(df: DataFrame) -> DataFrame:
    """Add `event_time` and drop rows whose timestamp cannot be parsed."""
    return with_event_time(df).where(col("event_time").isNotNull())


def decode_measures(
    messages: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Decode vehicle ID, timestamp and measures from sensor messages, skipping the location map."""
    return decode(messages, READING, ("vehicle_id", "timestamp", *measures))


def encode(df: DataFrame, schema: StructType) -> DataFrame:
    """Serialize each row to a JSON `payload` in `schema` order, with nulls and a UTC timestamp."""
    fields = [
        format_iso_timestamp("event_time").alias(n) if n == "timestamp" else n
        for n in schema.names
    ]
    text = to_json(struct(*fields), {"ignoreNullFields": "false"})
    return with_event_time(df).select(text.cast("binary").alias("payload"))
