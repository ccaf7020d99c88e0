"""Sessionize each code's alerts into episodes that end after five minutes without an alert."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, pmod, try_add

from tickwarden.functions.numbers import floor_div
from tickwarden.functions.times import DAY_MS, MINUTE_MS
from tickwarden.sources.alerts import deduplicate_alerts, filter_timestamped_alerts
from tickwarden.streaming.job import StreamJob
from tickwarden.streaming.live_table import LiveTable

EPISODE_GAP_MS = 5 * MINUTE_MS

_COUNT_COLUMNS = ("alerts", "price_alerts", "volume_alerts")


def _build_partial_episodes(alerts: DataFrame) -> DataFrame:
    """Pre-aggregate alerts per code and `EPISODE_GAP_MS` window to limit rows. A window never spans two episodes."""
    return (
        deduplicate_alerts(alerts, "code", "raw_timestamp", "alert_type")
        .groupBy("code", floor_div("raw_timestamp", EPISODE_GAP_MS).alias("period"))
        .agg(
            F.min("raw_timestamp").alias("start_ms"),
            F.max("raw_timestamp").alias("end_ms"),
            count("*").alias("alerts"),
            count_if(col("alert_type") == "price").alias("price_alerts"),
            count_if(col("alert_type") == "volume").alias("volume_alerts"),
        )
        .drop("period")
    )


def _merge_episodes(episodes: DataFrame, scope: Column) -> DataFrame:
    """Merge partial episodes with the same code and `scope` that overlap or are at most `EPISODE_GAP_MS` apart."""
    window = Window.partitionBy("code", "scope").orderBy("start_ms", "end_ms")
    max_preceding_end = F.max("end_ms").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    return (
        episodes.withColumn("scope", scope)
        .withColumn(
            "follows_quiet",
            col("start_ms") > try_add(max_preceding_end, lit(EPISODE_GAP_MS)),
        )
        .withColumn("episode", count_if("follows_quiet").over(window))
        .groupBy("code", "scope", "episode")
        .agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            *counts
        )
        .drop("scope", "episode")
    )


_DAILY_EPISODES = LiveTable(
    "episodes",
    "code string, start_ms bigint, end_ms bigint, alerts bigint, price_alerts bigint, volume_alerts bigint",
    changes=_build_partial_episodes,
    merge=lambda episodes: _merge_episodes(episodes, floor_div("start_ms", DAY_MS)),
    time="start_ms",
)


def episodes_job(alerts: DataFrame, output: str) -> StreamJob:
    """Upsert episodes from a stream of archived alerts in `alert_id` order. A late alert may merge two episodes."""
    timestamped = filter_timestamped_alerts(alerts).select(
        "alert_id", "code", "raw_timestamp", "alert_type"
    )
    return StreamJob(
        alerts.sparkSession,
        [_DAILY_EPISODES.stage(timestamped, output, each_alert_once=True)],
    )


def read_episodes(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per episode. Episodes are stored per day, so those spanning midnight are merged on read."""
    daily = _DAILY_EPISODES.read(spark, output)
    day = lit(DAY_MS)
    near_midnight = (pmod("start_ms", day) <= EPISODE_GAP_MS) | (
        pmod("end_ms", day) >= DAY_MS - EPISODE_GAP_MS
    )
    return daily.filter(~near_midnight).unionByName(
        _merge_episodes(daily.filter(near_midnight), lit(0))
    )
