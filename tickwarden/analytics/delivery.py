"""Producer metrics derived from the broker's delivery reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    isnull,
    max_by,
    struct,
    unix_millis,
    when,
)

from tickwarden.functions.numbers import ceil_div
from tickwarden.functions.times import HOUR_MS, truncate_timestamp
from tickwarden.operators.blocks import with_row_number
from tickwarden.operators.grouping import Grouping
from tickwarden.operators.order_statistics import Histogram, order_statistics

DELIVERY_TIMEOUT_MS = 1_500


def build_progress_reports(reports: DataFrame, block_size: int = 1_000) -> DataFrame:
    """Return every `block_size`-th delivery and the last one per producer run and topic, with the running count."""
    detail_cols = ("report_id", "code", "reported_at")
    deliveries = reports.filter(isnull("error_text")).select(
        "run_id", "topic", *detail_cols
    )
    by_run = Grouping.measure(deliveries, "run_id", "topic")
    is_complete = col("delivered") % block_size == 0
    return (
        with_row_number(
            by_run.rereadable(deliveries.distinct()), by_run, ["report_id"], "number"
        )
        .groupBy("run_id", "topic", ceil_div("number", block_size).alias("block_no"))
        .agg(
            F.max("number").alias("delivered"),
            max_by(struct(*detail_cols), "number").alias("last"),
        )
        .select(
            "run_id",
            "topic",
            "block_no",
            "delivered",
            is_complete.alias("complete"),
            "last.*",
        )
    )


def compute_hourly_failures(reports: DataFrame) -> DataFrame:
    """Compute the failure rate, number of affected codes and most frequent error per topic and UTC hour."""
    error = col("error_text")
    deduped_reports = reports.select(
        "report_id",
        "topic",
        truncate_timestamp("reported_at", HOUR_MS).alias("hour_start"),
        "error_text",
        when(error.isNotNull(), col("code")).alias("failed_code"),
    ).distinct()
    # Grouping sets aggregate by error and by code in a single pass, giving one row per distinct value of each.
    group_cols = ["topic", "hour_start"]
    by_error = [*group_cols, "error_text"]
    by_code = [*group_cols, "failed_code"]
    counts = deduped_reports.groupingSets(
        [by_error, by_code], *group_cols, "error_text", "failed_code"
    ).agg(when(grouping("error_text") == 0, count("*")).alias("reports"))
    failure_count = F.sum(when(error.isNotNull(), col("reports")).otherwise(0))
    top_error = F.min(when(error.isNotNull(), struct(-col("reports"), error)))
    return counts.groupBy(*group_cols).agg(
        F.sum("reports").alias("reports"),
        failure_count.alias("failed"),
        (failure_count / F.sum("reports")).alias("failure_share"),
        count("failed_code").alias("failed_codes"),
        top_error["error_text"].alias("top_error"),
    )


def compute_ack_latency(
    reports: DataFrame, timeout_ms: int = DELIVERY_TIMEOUT_MS
) -> DataFrame:
    """Compute broker ack latency percentiles and the number of records over the timeout, per topic and UTC hour.

    A producer drops a record after the timeout, so latencies approaching it are an early warning of lost ticks.
    """

    def summarize_latency(histogram: Histogram) -> tuple:
        over_timeout = histogram.without_lowest(
            lambda latency_ms: latency_ms <= timeout_ms
        ).size
        return (
            histogram.size,
            *map(histogram.at_percentile, (50, 99, 100)),
            over_timeout,
        )

    hourly_reports = reports.withColumn(
        "hour_start", truncate_timestamp("reported_at", HOUR_MS)
    )
    by_hour = Grouping.measure(hourly_reports, "topic", "hour_start")
    latency = (unix_millis("reported_at") - unix_millis("sent_at")).alias("wait_ms")
    latencies = (
        hourly_reports.filter(isnull("error_text"))
        .select("report_id", *by_hour.keys, latency)
        .dropna()
        .distinct()
    )
    schema = "delivered bigint, p50_ms bigint, p99_ms bigint, max_ms bigint, over_timeout bigint"
    return order_statistics(
        by_hour.rereadable(latencies), by_hour, "wait_ms", summarize_latency, schema
    )
