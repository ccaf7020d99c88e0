"""Serialization of alerts to keyed JSON records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, to_json, unix_seconds

from tickwarden.functions.numbers import finite_or_null
from tickwarden.functions.times import format_iso_timestamp
from tickwarden.sources.topics import ISO_ALERT_TOPIC


def build_alert_records(alerts: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Build one record per alert and topic for `Topics.publish`, ranking each tick's volume alert first.

    `alerts` must contain the `ALERT_COLUMNS`, plus `partition_no` and `record_offset` for ordering.
    """
    topic_records = [
        struct(lit(topic).alias("topic"), _serialize_alert(topic).alias("record_value"))
        for topic in topics
    ]
    return alerts.select(
        "partition_no",
        "record_offset",
        col("alert_type").eqNullSafe("price").cast("int").alias("record_rank"),
        col("code").alias("record_key"),
        inline(array(*topic_records)),
    )


def _serialize_alert(topic: str) -> Column:
    timestamp = (
        format_iso_timestamp("tick_ts")
        if topic == ISO_ALERT_TOPIC
        else unix_seconds("tick_ts")
    )
    payload = struct(
        "code",
        finite_or_null("trade_price").alias("trade_price"),
        finite_or_null("trade_volume").alias("trade_volume"),
        "alert_type",
        finite_or_null("rate").alias("rate"),
        "raw_timestamp",
        timestamp.alias("timestamp"),
    )
    return to_json(payload, {"ignoreNullFields": "false"})
