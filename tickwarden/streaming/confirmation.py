"""Identify price alerts confirmed by a volume alert for the same code, so they can be prioritized."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    struct,
    try_add,
    when,
)

from tickwarden.functions.numbers import max_of, sum_of
from tickwarden.functions.times import MINUTE_MS, floor_to_period
from tickwarden.operators.time_ranges import BEFORE, aggregate_time_ranges
from tickwarden.sources.alerts import (
    ALERT_TYPES,
    deduplicate_alerts,
    filter_timestamped_alerts,
)
from tickwarden.streaming.job import StreamJob
from tickwarden.streaming.live_table import LiveTable

LEAD_MS = MINUTE_MS

_ALERT_COLUMNS = ("alert_id", "code", "raw_timestamp", "alert_type", "minute_ms")
_EARLIEST_MS = -(2**63)


def _assign_minute_buckets(alerts: DataFrame) -> DataFrame:
    """Bucket alerts by minute. Volume alerts are also copied to the next bucket, as they can confirm alerts there."""
    window_end = when(
        col("alert_type") == "volume", try_add("raw_timestamp", lit(LEAD_MS))
    )
    event_minute = coalesce(
        floor_to_period("raw_timestamp", MINUTE_MS), lit(_EARLIEST_MS)
    )
    buckets = array_compact(array(event_minute, floor_to_period(window_end, MINUTE_MS)))
    return deduplicate_alerts(alerts, "code", "raw_timestamp", "alert_type").withColumn(
        "minute_ms", explode(buckets)
    )


def _update_confirmations(new: DataFrame, stored: DataFrame) -> DataFrame:
    """Return new alerts with their confirmations, plus stored price alerts in their buckets whose count increased."""
    alerts = new.unionByName(
        stored.selectExpr(*_ALERT_COLUMNS, "backers AS backers_before"),
        allowMissingColumns=True,
    )
    is_volume = col("alert_type") == "volume"
    aggs = {
        "volume_alerts": sum_of(is_volume.cast("long")),
        "latest": max_of(when(is_volume, struct("raw_timestamp", "alert_id"))),
    }
    join_keys = ["minute_ms", "code", "raw_timestamp"]
    confirmations = aggregate_time_ranges(
        alerts, join_keys[:-1], join_keys[-1], LEAD_MS, aggs, [BEFORE]
    ).select(
        *join_keys,
        (col("volume_alerts") + coalesce("volume_alerts_before", lit(0))).alias(
            "backers"
        ),
        coalesce("latest", "latest_before").alias("latest_backer"),
    )
    has_changed = isnull("backers_before") | (
        ~is_volume & (col("backers") > col("backers_before"))
    )
    return (
        alerts.join(confirmations, join_keys).filter(has_changed).drop("backers_before")
    )


def _get_latest_versions(alerts: DataFrame) -> DataFrame:
    """Return the latest version of each alert. Confirmations only increase, so the maximum values are the latest."""
    return alerts.groupBy(*_ALERT_COLUMNS).agg(
        *(F.max(name).alias(name) for name in ("backers", "latest_backer"))
    )


_CONFIRMED_ALERTS = LiveTable(
    "backed_alerts",
    "alert_id bigint, code string, raw_timestamp bigint, alert_type string, minute_ms bigint, backers bigint, "
    "latest_backer struct<raw_timestamp: bigint, alert_id: bigint>",
    changes=_assign_minute_buckets,
    merge=_get_latest_versions,
    time="minute_ms",
    revise=_update_confirmations,
)


def confirmation_job(alerts: DataFrame, output: str) -> StreamJob:
    """Build a job that updates price alert confirmations from a stream of archived alerts in `alert_id` order."""
    valid_df = (
        filter_timestamped_alerts(alerts)
        .filter(col("alert_type").isin(*ALERT_TYPES))
        .select(*_ALERT_COLUMNS[:-1])
    )
    return StreamJob(
        alerts.sparkSession,
        [_CONFIRMED_ALERTS.stage(valid_df, output, each_alert_once=True)],
    )


def read_confirmations(spark: SparkSession, output: str) -> DataFrame:
    """Return price alerts with the trailing minute's volume alert count, and the latest one's ID and lead time."""
    return (
        _CONFIRMED_ALERTS.read(spark, output)
        .filter(col("alert_type") == "price")
        .select(
            "alert_id",
            "code",
            "raw_timestamp",
            "backers",
            col("latest_backer.alert_id").alias("volume_alert_id"),
            (col("raw_timestamp") - col("latest_backer.raw_timestamp")).alias(
                "lead_ms"
            ),
        )
    )
