"""Alert breadth: count the codes alerting at once, to distinguish market-wide events from single-code anomalies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    try_subtract,
    when,
)

from tickwarden.functions.numbers import finite_or_null
from tickwarden.functions.times import MINUTE_MS, floor_to_period
from tickwarden.sources.alerts import deduplicate_alerts, filter_timestamped_alerts
from tickwarden.streaming.job import StreamJob
from tickwarden.streaming.live_table import LiveTable

WINDOW_MINUTES = 5


def _merge_activity(activity: DataFrame) -> DataFrame:
    return activity.groupBy("start_ms", "code").agg(
        F.sum("alerts").alias("alerts"),
        bool_or("rises").alias("rises"),
        bool_or("falls").alias("falls"),
    )


def _aggregate_activity(alerts: DataFrame) -> DataFrame:
    return _merge_activity(
        deduplicate_alerts(alerts, "start_ms", "code", "rises", "falls").withColumn(
            "alerts", lit(1)
        )
    )


_ALERT_MINUTES = LiveTable(
    "alert_minutes",
    "start_ms bigint, code string, alerts bigint, rises boolean, falls boolean",
    changes=_aggregate_activity,
    merge=_merge_activity,
    time="start_ms",
)


def breadth_job(alerts: DataFrame, output: str) -> StreamJob:
    """Build a job that aggregates activity per code and minute from a stream of archived alerts in `alert_id` order."""
    price_change = when(col("alert_type") == "price", finite_or_null("rate"))
    bucketed_df = filter_timestamped_alerts(alerts).select(
        "alert_id",
        floor_to_period("raw_timestamp", MINUTE_MS).alias("start_ms"),
        "code",
        (price_change > 0).alias("rises"),
        (price_change < 0).alias("falls"),
    )
    return StreamJob(
        alerts.sparkSession,
        [_ALERT_MINUTES.stage(bucketed_df, output, each_alert_once=True)],
    )


def read_breadth(
    spark: SparkSession, output: str, window_minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Return counts of alerts and of alerting, rising and falling codes per sliding window (one-minute slide)."""
    window_offsets = lit([minutes * MINUTE_MS for minutes in range(window_minutes)])
    windowed_df = (
        _ALERT_MINUTES.read(spark, output)
        .withColumn("lead_ms", explode(window_offsets))
        .withColumn("start_ms", try_subtract("start_ms", "lead_ms"))
    )
    return (
        _merge_activity(windowed_df)
        .groupBy("start_ms")
        .agg(
            F.sum("alerts").alias("alerts"),
            count("*").alias("codes"),
            count_if("rises").alias("rising_codes"),
            count_if("falls").alias("falling_codes"),
        )
    )
