"""UTC time expressions that are independent of the session time zone and do not fail on extreme values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    regexp_replace,
    replace,
    timestamp_micros,
    timestamp_millis,
    translate,
    try_multiply,
    try_subtract,
    unix_millis,
    when,
)

from tickwarden.functions.numbers import as_column, floor_div

SECOND_MS = 1_000
MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000

# Caps the partition count of tables queried by time, even when timestamps contain extreme outliers.
DAY_BUCKETS = 4_096

_ZONED_ISO_PATTERN = (
    r"\A([+-]\d{4,6}(?=-)|\d{4})-?(\d\d)-?(\d\d)"
    r"[T ](\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?"
    r"(Z|[+-]\d\d(?::?\d\d)?)\z"
)
_FILE_TIMESTAMP_PATTERN = r"(?s)\A(?!0000)(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d).*"


def floor_to_period(epoch_ms: Column | str, period_ms: int) -> Column:
    """Round epoch milliseconds down to a multiple of `period_ms`."""
    return try_subtract(as_column(epoch_ms), pmod(as_column(epoch_ms), lit(period_ms)))


def utc_date(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date, or null if out of range."""
    return date_from_unix_date(floor_div(epoch_ms, DAY_MS).try_cast("int"))


def day_bucket(epoch_ms: Column | str) -> Column:
    """Return the partition bucket for the timestamp's UTC day."""
    return pmod(floor_div(epoch_ms, DAY_MS), lit(DAY_BUCKETS)).cast("int")


def minute_of_day(epoch_ms: Column | str) -> Column:
    """Return the minute of the UTC day, from 0 to 1439."""
    return pmod(floor_div(epoch_ms, MINUTE_MS), lit(DAY_MS // MINUTE_MS)).cast("int")


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert epoch seconds to a timestamp, or null if out of range."""
    return timestamp_micros(try_multiply(as_column(seconds), lit(1_000_000)))


def to_second_timestamp(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp, rounded down to the second."""
    return from_epoch_seconds(floor_div(epoch_ms, SECOND_MS))


def truncate_timestamp(timestamp: Column | str, period_ms: int) -> Column:
    """Truncate a timestamp to the start of its UTC minute, hour or day, as given by `period_ms`."""
    return timestamp_millis(floor_to_period(unix_millis(timestamp), period_ms))


def _format_time_field(
    epoch_ms: Column, unit_ms: int, modulus: int, digits: int = 2
) -> Column:
    return lpad(
        pmod(floor_div(epoch_ms, unit_ms), lit(modulus)).cast("string"), digits, "0"
    )


def format_utc_timestamp(timestamp: Column | str, separator: str = " ") -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss` in UTC."""
    epoch_ms = unix_millis(timestamp)
    time_of_day = concat_ws(
        ":",
        _format_time_field(epoch_ms, HOUR_MS, 24),
        _format_time_field(epoch_ms, MINUTE_MS, 60),
        _format_time_field(epoch_ms, SECOND_MS, 60),
    )
    return concat(utc_date(epoch_ms).cast("string"), lit(separator), time_of_day)


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601 with milliseconds, such as `2025-02-03T04:05:06.000Z`."""
    millis = _format_time_field(unix_millis(timestamp), 1, SECOND_MS, digits=3)
    return concat(format_utc_timestamp(timestamp, "T"), lit("."), millis, lit("Z"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a time zone, returning null for any other input."""
    extended = regexp_replace(text, _ZONED_ISO_PATTERN, "$1-$2-$3T$4:$5:$6.$7$8")
    with_seconds = replace(extended, lit(":."), lit(":00."))
    return when(text.rlike(_ZONED_ISO_PATTERN), with_seconds.try_cast("timestamp"))


def format_file_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as `yyyyMMdd_HHmmss` in UTC, as used in the paths of landed files."""
    return translate(format_utc_timestamp(timestamp, "_"), "-:", "")


def parse_file_timestamp(file_name: Column | str) -> Column:
    """Parse a file name's timestamp prefix, as written by `format_file_timestamp`, returning null if it is invalid."""
    iso = regexp_replace(file_name, _FILE_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6Z")
    return when(
        as_column(file_name).rlike(_FILE_TIMESTAMP_PATTERN), iso.try_cast("timestamp")
    )
