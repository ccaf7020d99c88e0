"""Tick decoding and validation for the typed archive and each JSON message format.

The decoders keep every row and add `reason`: null for a valid row, otherwise the first failed check.
`filter_accepted` and `rejected` then split valid from invalid rows without losing any.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    nvl,
    octet_length,
    regexp_extract,
    when,
)

from tickwarden.functions.json_values import INTEGER, NUMBER, STRING, JsonTypeSpec
from tickwarden.functions.numbers import is_finite
from tickwarden.operators.json_payloads import with_json_fields
from tickwarden.operators.lookup import join_lookup

# Deduplication key: rows that match on these columns are resends of the same trade.
TICK_KEY_COLUMNS = ("code", "raw_timestamp", "trade_price", "trade_volume")

_TRADE_JSON_FIELDS = {"code": STRING, "trade_price": NUMBER, "trade_volume": NUMBER}

# The fan-out's narrow record format, with numbers too short to overflow. Matching records need no further validation.
_INTEGER_PATTERN = r"(?:0|[1-9]\d{0,17}+)"
_DECIMAL_PATTERN = rf"{_INTEGER_PATTERN}(?:\.\d{{1,40}}+)?+"
_NARROW_FAST_PATH_PATTERN = (
    rf'\A\{{"code": ?"([\w-]{{1,64}}+)", ?"trade_price": ?{_DECIMAL_PATTERN}, ?"trade_volume": ?{_DECIMAL_PATTERN}, ?'
    rf'"raw_timestamp": ?{_INTEGER_PATTERN}, ?"timestamp": ?{_INTEGER_PATTERN}\}}\z'
)


def is_valid_tick() -> Column:
    """Return a predicate for rows that the rules can evaluate: a non-null code and a finite price and volume."""
    return isnotnull("code") & is_finite("trade_price", "trade_volume")


def filter_valid_ticks(archive: DataFrame) -> DataFrame:
    """Return the rows that the detection rules can evaluate."""
    return archive.filter(is_valid_tick())


def filter_timestamped_ticks(archive: DataFrame) -> DataFrame:
    """Return the valid ticks that have an exchange timestamp."""
    return filter_valid_ticks(archive).filter(col("raw_timestamp").isNotNull())


def filter_executed_trades(archive: DataFrame) -> DataFrame:
    """Return the timestamped ticks with a positive price and volume, which excludes halted markets."""
    return filter_timestamped_ticks(archive).filter(
        (col("trade_price") > 0) & (col("trade_volume") > 0)
    )


def trade_rejection_reason() -> Column:
    """Return the rejection reason for a typed row, or null if it is a valid tick."""
    return (
        when(col("code").isNull(), "bad_code")
        .when(~is_finite("trade_price"), "bad_price")
        .when(~is_finite("trade_volume"), "bad_volume")
    )


def payload_rejection_reason(
    payload: str, validity_column: str = "is_object"
) -> Column:
    """Return a payload's rejection reason based on a validity flag from `with_json_fields`, or null if it is valid."""
    return when(nvl(octet_length(payload), lit(0)) == 0, "no_value").when(
        ~col(validity_column), "malformed"
    )


def apply_checks(decoded: DataFrame, **checks: Column) -> DataFrame:
    """Set `reason` to the name of the first failed check, keeping any existing reason."""
    failure_reasons = [when(~condition, reason) for reason, condition in checks.items()]
    return decoded.withColumn("reason", coalesce("reason", *failure_reasons))


def filter_accepted(decoded: DataFrame) -> DataFrame:
    """Return the rows that pass every check, without the `reason` column."""
    return decoded.filter(col("reason").isNull()).drop("reason")


def rejected(decoded: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns, which should include `reason`, from the rows that fail a check."""
    return decoded.filter(col("reason").isNotNull()).select(*columns)


def rejected_records(decoded: DataFrame) -> DataFrame:
    """Return quarantine rows for rejected topic records: partition, offset, timestamp, reason and raw value."""
    return rejected(
        decoded, "partition_no", "record_offset", "record_ts", "reason", "record_value"
    )


def decode_trades(
    df: DataFrame, payload: str, **extra_fields: JsonTypeSpec
) -> DataFrame:
    """Parse `code`, `trade_price`, `trade_volume` and any extra fields from a JSON payload, and add `reason`."""
    decoded = with_json_fields(df, payload, _TRADE_JSON_FIELDS | extra_fields)
    return decoded.withColumn(
        "reason", coalesce(payload_rejection_reason(payload), trade_rejection_reason())
    )


def decode_narrow(records: DataFrame) -> DataFrame:
    """Decode narrow-topic records. `raw_timestamp` (ms) and `timestamp` (s) may be null."""
    return decode_trades(
        records, "record_value", raw_timestamp=INTEGER, timestamp=INTEGER
    )


def filter_quarantine_candidates(records: DataFrame) -> DataFrame:
    """Return the narrow-topic records that miss the fast path and must be decoded for quarantine checks."""
    return records.filter(_extract_fast_path_code() == "")


def screen_narrow(records: DataFrame, markets: DataFrame | None = None) -> DataFrame:
    """Validate narrow-topic records, adding only `reason`. Fast-path records skip JSON parsing.

    If `markets` is given, a record must also have a listed code and a timestamp.
    """
    with_code = records.withColumn("plain_code", _extract_fast_path_code())
    is_fast_path = col("plain_code") != ""
    parse_input = with_code.withColumn(
        "doubtful_value", when(~is_fast_path, col("record_value"))
    )
    decoded = decode_trades(
        parse_input, "doubtful_value", timestamp=INTEGER
    ).withColumns(
        {
            "code": coalesce("code", "plain_code"),
            "reason": when(~is_fast_path, col("reason")),
        }
    )
    if markets is not None:
        has_timestamp = is_fast_path | isnotnull("timestamp")
        decoded = apply_checks(
            with_listing(decoded, markets),
            unlisted=col("is_listed"),
            bad_time=has_timestamp,
        )
    return decoded.select(*records.columns, "reason")


def _extract_fast_path_code() -> Column:
    """Extract the code from a record matching the fast-path pattern, or return an empty string if it does not match."""
    return regexp_extract(
        coalesce(col("record_value").cast("string"), lit("")),
        _NARROW_FAST_PATH_PATTERN,
        1,
    )


def decode_messages(
    df: DataFrame, payload: str, **extra_fields: JsonTypeSpec
) -> DataFrame:
    """Decode full ticker messages. The `timestamp` field is required and is renamed to `raw_timestamp`."""
    decoded = decode_trades(df, payload, timestamp=INTEGER, **extra_fields)
    return apply_checks(decoded, bad_time=isnotnull("timestamp")).withColumnRenamed(
        "timestamp", "raw_timestamp"
    )


def is_snapshot() -> Column:
    """Return a predicate for snapshot messages, which resend a market's last trade when a connection opens."""
    return col("stream_type").eqNullSafe("SNAPSHOT")


def with_listing(df: DataFrame, markets: DataFrame) -> DataFrame:
    """Left-join `markets` on the exact code to add `is_listed` (whether it is subscribed) and `listed_partition`."""
    market_lookup = markets.select(
        "code", col("partition_no").alias("listed_partition")
    )
    joined = join_lookup(df, market_lookup, ["code"], "left")
    return joined.withColumn("is_listed", col("listed_partition").isNotNull())
