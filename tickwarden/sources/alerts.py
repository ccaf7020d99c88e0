"""Decoding, validation and deduplication of alerts from the alert topics and the alert archive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from tickwarden.functions.json_values import ANY, INTEGER, NUMBER, STRING
from tickwarden.functions.numbers import is_finite
from tickwarden.functions.times import from_epoch_seconds, parse_iso_timestamp
from tickwarden.sources.ticks import apply_checks, decode_trades

ALERT_TYPES = ("volume", "price")
ALERT_COLUMNS = (
    "code",
    "trade_price",
    "trade_volume",
    "alert_type",
    "rate",
    "raw_timestamp",
    "tick_ts",
)
# Deduplication key: identifies an alert regardless of which detector raised it.
ALERT_KEY_COLUMNS = (
    "code",
    "alert_type",
    "raw_timestamp",
    "trade_price",
    "trade_volume",
)

_ALERT_JSON_FIELDS = {"alert_type": STRING, "rate": NUMBER, "raw_timestamp": INTEGER}


def decode_alerts(records: DataFrame) -> DataFrame:
    """Decode valid alerts from either alert topic, keeping each record's topic, partition and offset.

    A valid alert has a code, a known type and a finite rate. Other fields are null if missing or invalid.
    """
    return decode_published_alerts(records).filter(is_finite("rate"))


def decode_published_alerts(records: DataFrame) -> DataFrame:
    """Decode this library's own alerts. Unlike `decode_alerts`, keep null rates, which indicate double overflow."""
    decoded = decode_trades(
        records, "record_value", timestamp=ANY, **_ALERT_JSON_FIELDS
    )
    tick_ts = coalesce(
        from_epoch_seconds(INTEGER.read("timestamp")),
        parse_iso_timestamp(STRING.read("timestamp")),
    )
    return (
        decoded.filter(col("code").isNotNull() & col("alert_type").isin(*ALERT_TYPES))
        .withColumn("tick_ts", tick_ts)
        .select("topic", "partition_no", "record_offset", *ALERT_COLUMNS)
    )


def decode_and_validate_alerts(records: DataFrame) -> DataFrame:
    """Decode alert records, setting `reason` for those missing a finite rate or any of `ALERT_KEY_COLUMNS`."""
    return apply_checks(
        decode_trades(records, "record_value", **_ALERT_JSON_FIELDS),
        bad_type=col("alert_type").isNotNull(),
        bad_time=col("raw_timestamp").isNotNull(),
        bad_rate=is_finite("rate"),
    )


def deduplicate_alerts(archive: DataFrame, *columns: str) -> DataFrame:
    """Return `alert_id` and the given columns, one row per alert. Duplicates in the archive are always exact copies."""
    return archive.select("alert_id", *columns).distinct()


def filter_timestamped_alerts(archive: DataFrame) -> DataFrame:
    """Return the archived alerts that have a code and an exchange timestamp."""
    return archive.filter(col("code").isNotNull() & col("raw_timestamp").isNotNull())
