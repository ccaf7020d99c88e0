"""Alert reports: digests, rankings, detector parity and latency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    greatest,
    grouping_id,
    row_number,
    struct,
    try_subtract,
    unix_millis,
    when,
)

from tickwarden.functions.json_values import INTEGER, STRING
from tickwarden.functions.numbers import finite_or_null, is_finite
from tickwarden.functions.times import utc_date
from tickwarden.operators.grouping import Grouping
from tickwarden.operators.json_payloads import with_json_fields
from tickwarden.operators.order_statistics import Histogram, order_statistics
from tickwarden.sources.alerts import (
    ALERT_KEY_COLUMNS,
    ALERT_TYPES,
    decode_and_validate_alerts,
    deduplicate_alerts,
    filter_timestamped_alerts,
)
from tickwarden.sources.ticks import filter_accepted
from tickwarden.sources.topics import ALERT_TOPICS, EPOCH_ALERT_TOPIC, ISO_ALERT_TOPIC

# Relative tolerance for treating two rates as equal.
_RATE_TOLERANCE = 1e-9


def digest(archive: DataFrame) -> DataFrame:
    """Roll up alerts by day, code and type. `depth` is the number of columns a row is grouped by."""
    rollup_cols = ("trade_date", "code", "alert_type")
    return (
        deduplicate_alerts(archive, "code", "alert_type", "rate", "raw_timestamp")
        .groupBy(utc_date("raw_timestamp").alias("trade_date"), "code", "alert_type")
        .agg(
            count("*").alias("alerts"),
            F.min("raw_timestamp").alias("first_ms"),
            F.max("raw_timestamp").alias("last_ms"),
            F.max(F.abs(finite_or_null("rate"))).alias("max_abs_rate"),
        )
        .rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - bit_count(grouping_id())).alias("depth"),
            F.sum("alerts").alias("alerts"),
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
            F.max("max_abs_rate").alias("max_abs_rate"),
        )
        .select("depth", *rollup_cols, "alerts", "first_ms", "last_ms", "max_abs_rate")
    )


def rank_top_alerts(archive: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` alerts by absolute rate for each UTC day and alert type, at most one per code."""
    partition_cols = ("trade_date", "alert_type")
    sort_key = struct((-F.abs("rate")).alias("weakness"), "alert_id", "rate")
    return (
        filter_timestamped_alerts(archive)
        .filter(is_finite("rate") & col("alert_type").isin(*ALERT_TYPES))
        .withColumn("trade_date", utc_date("raw_timestamp"))
        .groupBy(*partition_cols, "code")
        .agg(F.min(sort_key).alias("best"))
        .withColumn(
            "place",
            row_number().over(Window.partitionBy(*partition_cols).orderBy("best")),
        )
        .filter(col("place") <= top_n)
        .select(*partition_cols, "place", "best.alert_id", "code", "best.rate")
    )


def check_detector_parity(records: DataFrame) -> DataFrame:
    """Check whether each alert appears in both detectors' topics with the same rate."""
    alerts = filter_accepted(
        decode_and_validate_alerts(records.filter(col("topic").isin(*ALERT_TOPICS)))
    )
    topic_filters = {
        "kafka": col("topic") == EPOCH_ALERT_TOPIC,
        "spark": col("topic") == ISO_ALERT_TOPIC,
    }
    sort_key = struct("record_ts", "partition_no", "record_offset", "rate")
    kafka_rate = col("kafka_rate")
    spark_rate = col("spark_rate")
    status = (
        when(spark_rate.isNull(), "only_kafka")
        .when(kafka_rate.isNull(), "only_spark")
        .when(
            F.abs(kafka_rate - spark_rate)
            <= _RATE_TOLERANCE * greatest(F.abs(kafka_rate), F.abs(spark_rate)),
            "match",
        )
        .otherwise("rate_differs")
    )
    return (
        alerts.groupBy(*ALERT_KEY_COLUMNS)
        .agg(
            *(
                count_if(in_topic).alias(f"{name}_copies")
                for name, in_topic in topic_filters.items()
            ),
            *(
                F.min(when(in_topic, sort_key))["rate"].alias(f"{name}_rate")
                for name, in_topic in topic_filters.items()
            ),
        )
        .withColumn("status", status)
    )


def compute_latency_percentiles(
    records: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact percentiles of trade-to-publish latency per topic, UTC day and alert type."""

    def summarize_latency(histogram: Histogram) -> list[int]:
        return [histogram.size, *map(histogram.at_percentile, (0, *percentiles, 100))]

    sent_ms = unix_millis("record_ts")
    dated_records = records.withColumn("record_date", utc_date(sent_ms))
    latencies = (
        with_json_fields(
            dated_records,
            "record_value",
            {"alert_type": STRING, "raw_timestamp": INTEGER},
        )
        .select(
            "topic",
            "record_date",
            "alert_type",
            try_subtract(sent_ms, "raw_timestamp").alias("latency_ms"),
        )
        .dropna()
    )
    # Raw record counts are an upper bound on group sizes, which avoids parsing the JSON just to count rows.
    grouping = Grouping.measure(dated_records, "topic", "record_date").refined(
        "alert_type"
    )
    stat_cols = [
        "records",
        "min_ms",
        *(f"p{percentile}_ms" for percentile in percentiles),
        "max_ms",
    ]
    schema = ", ".join(f"{name} bigint" for name in stat_cols)
    return order_statistics(
        grouping.rereadable(latencies),
        grouping,
        "latency_ms",
        summarize_latency,
        schema,
    )
