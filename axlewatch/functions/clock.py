"""ISO 8601 timestamp parsing and formatting, and UTC time bucketing.

These functions are independent of the session time zone and do not raise on malformed strings.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    current_timezone,
    date_from_unix_date,
    expr,
    instr,
    length,
    lit,
    pmod,
    replace,
    rpad,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    when,
)

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Spark casts also accept bare years, one-digit months and zone names, so validate the format first.
_DATE = r"^ *+(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"[T ]\d\d:\d\d:\d\d(?:\.\d++)?+"
_WITHOUT_OFFSET = rf"{_DATE}(?:{_TIME})?+ *+\z"
_WITH_OFFSET = rf"{_DATE}{_TIME}(?:Z|[+-]\d\d:\d\d) *+\z"
_LEADING_DATE = rf"{_DATE}(?:[T ]|\z)"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def event_time(col_name: str = "timestamp") -> Column:
    """Parse an ISO string to a timestamp, or null if invalid. Assume UTC if it has no offset."""
    iso_string = col(col_name)
    since_epoch = iso_string.try_cast("timestamp_ntz") - expr(_EPOCH)
    # The time zone check is resolved at planning time; in UTC, a direct cast halves the cost.
    utc_timestamp = when(
        current_timezone().isin("UTC", "Etc/UTC"), iso_string.try_cast("timestamp")
    ).otherwise(timestamp_micros(call_function("div", since_epoch, expr(_MICROSECOND))))
    is_naive = _has_standard_timestamp_format(iso_string) | iso_string.rlike(
        _WITHOUT_OFFSET
    )
    return when(is_naive, utc_timestamp).when(
        iso_string.rlike(_WITH_OFFSET), iso_string.try_cast("timestamp")
    )


def parse_local_date(col_name: str = "timestamp") -> Column:
    """Parse the sender's local date from the start of an ISO string, ignoring time and offset."""
    iso_string = col(col_name)
    return when(
        _has_standard_date_format(iso_string) | iso_string.rlike(_LEADING_DATE),
        iso_string.try_cast("date"),
    )


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as an ISO UTC string: no offset, and six-digit microseconds if nonzero."""
    utc_ntz = expr(_EPOCH) + expr(_MICROSECOND) * unix_micros(timestamp)
    iso_string = replace(utc_ntz.cast("string"), lit(" "), lit("T"))
    is_whole_second = unix_micros(timestamp) % MICROS_PER_SECOND == 0
    return when(is_whole_second, iso_string).otherwise(rpad(iso_string, 26, "0"))


def period_index(timestamp: Column | str, seconds: int) -> Column:
    """Return the epoch-based index of the `seconds`-long period containing `timestamp`."""
    micros = unix_micros(timestamp)
    period_micros = lit(seconds * MICROS_PER_SECOND)
    return call_function("div", micros - pmod(micros, period_micros), period_micros)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Truncate `timestamp` to the start of its epoch-aligned, `seconds`-long period."""
    return timestamp_seconds(period_index(timestamp, seconds) * seconds)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_midnight(day: date, offset_days: int = 0) -> Column:
    """Return the timestamp of midnight UTC on `day` plus `offset_days`."""
    return timestamp_seconds(lit(((day - date(1970, 1, 1)).days + offset_days) * DAY))


def is_on_dates(col_name: str, dates: Collection[date]) -> Column:
    """Check whether a timestamp falls on one of the given UTC dates.

    Includes a range predicate that can be pushed down to any source.
    """
    if not dates:
        return lit(False)
    in_range = (col(col_name) >= utc_midnight(min(dates))) & (
        col(col_name) < utc_midnight(max(dates), 1)
    )
    return in_range & utc_date(col_name).isin(*dates)


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the UTC week containing `timestamp`."""
    return trunc(utc_date(timestamp), "week")


def _has_standard_date_format(iso_string: Column) -> Column:
    """Detect a `YYYY-MM-DDT` prefix by its separators, at a third of the cost of a regex.

    If the separators match, the subsequent cast rejects any non-digits between them.
    """
    return (
        _starts_with_year(iso_string)
        & (instr(iso_string, "T") == 11)
        & ~iso_string.contains(" ")
    )


def _has_standard_timestamp_format(iso_string: Column) -> Column:
    """Detect the `YYYY-MM-DDThh:mm:ss.ffffff` format without a regex."""
    raw_bytes = iso_string.cast("binary")
    # Wrap the fraction in digits so the cast rejects non-digits, such as a sign or a zone name.
    fraction = concat(
        lit("1"), raw_bytes.substr(21, 6).cast("string"), lit("1")
    ).try_cast("int")
    matches_layout = (length(raw_bytes) == 26) & (raw_bytes.substr(20, 1) == b".")
    return matches_layout & _starts_with_year(iso_string) & fraction.isNotNull()


def _starts_with_year(iso_string: Column) -> Column:
    return (iso_string >= "1000") & (iso_string.cast("binary").substr(5, 1) == b"-")
