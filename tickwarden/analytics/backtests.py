"""Backtests for tuning the detection rules on the archive with alternative settings or inputs."""

from collections.abc import Sequence
from dataclasses import asdict, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from tickwarden.analytics.archive_health import deduplicate_ticks
from tickwarden.analytics.market import build_deterministic_bars
from tickwarden.analytics.price_rule import apply_price_rule
from tickwarden.analytics.volume_rule import scan_volumes
from tickwarden.detector.batch import LIMIT_COLUMNS, evaluate_ticks, explode_alerts
from tickwarden.detector.rules import (
    Limits,
    latest,
    compute_percent_deviations,
    classify_spikes,
    compute_trailing_means,
)
from tickwarden.functions.numbers import is_finite
from tickwarden.functions.times import MINUTE_MS, utc_date
from tickwarden.operators.grouping import Grouping
from tickwarden.operators.lookup import join_lookup
from tickwarden.operators.order_statistics import Histogram, order_statistics
from tickwarden.operators.scan import State, trailing_scan
from tickwarden.sources.ticks import filter_timestamped_ticks, filter_valid_ticks
from tickwarden.storage.scratch import stage

_TICK_COLUMNS = ("seq", "code", "trade_price", "trade_volume")


def sweep_price_limits(
    archive: DataFrame,
    buffer_sizes: Sequence[int] = (20, 50, 200),
    pct_limits: Sequence[float] = (0.5, 1.5, 2.5, 5.0),
) -> DataFrame:
    """Count price alerts for each combination of buffer size and threshold, using one pass and one sort.

    A sliding window frame is re-aggregated for every row, which is slow for large buffers.
    This uses a scan instead, which emits only counts.
    """
    grid = list(product(buffer_sizes, map(float, pct_limits)))
    max_buffer_size = max(buffer_sizes)
    param_cols = ("buffer_size", "pct_limit")
    count_cols = ("judged", "alerts_up", "alerts_down")

    def process_batch(state: State | None, batch: pa.RecordBatch):
        history = state[0] if state else ()
        prices = batch["trade_price"].to_numpy()
        means = {
            size: compute_trailing_means(history[-size:], prices, size)
            for size in buffer_sizes
        }
        rates = {
            size: compute_percent_deviations(prices, means[size])
            for size in buffer_sizes
        }
        subtotals = [
            (
                size,
                limit,
                *map(
                    np.count_nonzero,
                    (
                        ~np.isnan(means[size]),
                        rates[size] >= limit,
                        rates[size] <= -limit,
                    ),
                ),
            )
            for size, limit in grid
        ]
        return (
            [latest(history, prices, max_buffer_size)],
            np.zeros(len(grid), int),
            dict(zip(param_cols + count_cols, zip(*subtotals))),
        )

    ticks = filter_valid_ticks(archive).select("seq", "code", "trade_price")
    schema = "buffer_size int, pct_limit double, judged bigint, alerts_up bigint, alerts_down bigint"
    subtotals = trailing_scan(
        ticks,
        Grouping.measure(archive, "code"),
        ["seq"],
        process_batch,
        schema,
        depth=max_buffer_size,
    )
    grid_df = archive.sparkSession.tvf.inline(
        array(*(struct(*map(lit, params)) for params in grid))
    )
    has_alerts = col("alerts_up") + col("alerts_down") > 0
    return (
        subtotals.unionByName(grid_df.toDF(*param_cols), allowMissingColumns=True)
        .groupBy(*param_cols)
        .agg(
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols),
            count_distinct(when(has_alerts, col("code"))).alias("alerting_codes"),
        )
    )


def sweep_volume_limits(
    archive: DataFrame,
    z_limits: Sequence[float] = (5.0, 20.0, 50.0),
    ratio_limits: Sequence[float] = (5.0, 10.0, 20.0),
    limits: Limits = Limits(),
) -> DataFrame:
    """Count volume alerts per code and threshold pair in a single pass, with a separate baseline for each pair."""
    grid = [
        replace(limits, z_limit=z, ratio_limit=ratio)
        for z, ratio in product(z_limits, ratio_limits)
    ]

    def process_batch(state: State | None, batch: pa.RecordBatch):
        history, *baselines = state or [()] * (1 + len(grid))
        volumes = batch["trade_volume"].to_numpy()
        means = compute_trailing_means(history, volumes, limits.buffer_size)
        baselines, spikes = zip(
            *(
                classify_spikes(b, volumes, means, params)
                for b, params in zip(baselines, grid)
            )
        )
        scores = [result.score[result.is_alert] for result in spikes]
        subtotals = {
            "z_limit": [params.z_limit for params in grid],
            "ratio_limit": [params.ratio_limit for params in grid],
            "alerts": [len(z) for z in scores],
            "max_z": [z.max() if len(z) else None for z in scores],
        }
        return (
            [latest(history, volumes, limits.buffer_size), *baselines],
            np.zeros(len(grid), int),
            subtotals,
        )

    return (
        scan_volumes(
            archive,
            process_batch,
            "z_limit double, ratio_limit double, alerts bigint, max_z double",
            limits,
        )
        .groupBy("code", "z_limit", "ratio_limit")
        .agg(F.sum("alerts").alias("alerts"), F.max("max_z").alias("max_z"))
    )


def calibrate_price_limit(
    archive: DataFrame, ticks_per_alert: int = 100, limits: Limits = Limits()
) -> DataFrame:
    """Return each code's current alert count and the exact price threshold reached by one in `ticks_per_alert` ticks."""

    def calibrate(histogram: Histogram) -> tuple:
        evaluated_count = histogram.size
        alert_histogram = histogram.without_lowest(
            lambda values: values < limits.pct_limit
        )
        suggested_limit = histogram.at_rank(
            evaluated_count - (evaluated_count - 1) // ticks_per_alert
        )
        return (
            evaluated_count,
            alert_histogram.size,
            suggested_limit,
            histogram.at_rank(evaluated_count),
        )

    ticks = filter_valid_ticks(archive).select("seq", "code", "trade_price")
    by_code = Grouping.measure(archive, "code")
    deviations = (
        apply_price_rule(ticks, by_code, limits)
        .select("code", F.abs("rate").alias("deviation"))
        .dropna()
    )
    schema = "judged bigint, current_alerts bigint, suggested_limit double, max_deviation double"
    return order_statistics(
        by_code.rereadable(deviations), by_code, "deviation", calibrate, schema
    )


def detect_with_market_settings(
    archive: DataFrame, markets: DataFrame, defaults: Limits = Limits()
) -> DataFrame:
    """Apply both rules with per-code settings from `markets`. Missing or invalid settings fall back to `defaults`."""
    ticks = filter_valid_ticks(archive).select(*_TICK_COLUMNS)
    enriched_ticks = join_lookup(
        ticks, markets.select("code", *LIMIT_COLUMNS), ["code"], "left"
    )
    settings = {
        name: when(is_finite(name) & (col(name) > 0), col(name)).otherwise(default)
        for name, default in asdict(defaults).items()
    }
    by_code = Grouping.measure(archive, "code")
    # Skip codes whose buffer is too large to finish warm-up: they never alert and would keep their full history in state.
    eligible_ticks = enriched_ticks.withColumns(settings).filter(
        col("buffer_size") < by_code.largest_group
    )
    scan = evaluate_ticks(eligible_ticks, limits=None, grouping=by_code)
    return explode_alerts(scan.rows).select(
        "seq", "code", "alert_type", "rate", "buffer_size"
    )


def compute_resend_impact(archive: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Compare alerts before and after deduplicating resent ticks. A null rate means that run did not raise the alert."""
    ticks = filter_timestamped_ticks(archive).select(*_TICK_COLUMNS)
    by_code = Grouping.measure(archive, "code")
    deduped_ticks = stage(
        deduplicate_ticks(archive).select(*_TICK_COLUMNS), "originals"
    )
    both_runs = ticks.withColumn("deduped", lit(False)).unionByName(
        deduped_ticks.withColumn("deduped", lit(True))
    )
    by_run = replace(
        by_code, keys=("code", "deduped"), total_rows=2 * by_code.total_rows
    )
    return (
        explode_alerts(evaluate_ticks(both_runs, limits=limits, grouping=by_run).rows)
        .groupBy("seq", "alert_type", "code")
        .agg(
            F.max(when(~col("deduped"), col("rate"))).alias("rate_all"),
            F.max(when(col("deduped"), col("rate"))).alias("rate_deduped"),
        )
        .join(
            deduped_ticks.select("seq", lit(True).alias("is_original")), "seq", "left"
        )
        .select(
            "seq",
            "alert_type",
            "code",
            isnull("is_original").alias("is_resend"),
            "rate_all",
            "rate_deduped",
        )
    )


def compute_daily_alert_rates(
    archive: DataFrame, limits: Limits = Limits()
) -> DataFrame:
    """Count ticks, evaluated ticks and alerts per code and UTC day, with the share of evaluated ticks that alerted."""
    ticks = filter_valid_ticks(archive).select(
        *_TICK_COLUMNS, utc_date("raw_timestamp").alias("trade_date")
    )
    is_price_alert = col("price_rate").isNotNull()
    is_volume_alert = col("volume_rate").isNotNull()
    alert_or_warm_up_ticks = evaluate_ticks(
        ticks, limits=limits, keep_warm_up=True
    ).rows
    evaluated_count = F.sum("count") - count_if("is_warm_up")
    return (
        ticks.groupBy("code", "trade_date")
        .count()
        .unionByName(alert_or_warm_up_ticks, allowMissingColumns=True)
        .groupBy("code", "trade_date")
        .agg(
            F.sum("count").alias("ticks"),
            evaluated_count.alias("judged"),
            count_if(is_price_alert).alias("price_alerts"),
            count_if(is_volume_alert).alias("volume_alerts"),
            count_if(is_price_alert & is_volume_alert).alias("both_alerts"),
            try_divide(
                count_if(is_price_alert | is_volume_alert), evaluated_count
            ).alias("alert_share"),
        )
    )


def detect_bar_alerts(archive: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Apply both rules to one-minute bars to reduce the alert noise caused by tiny fractional trades."""
    minute_bars = build_deterministic_bars(archive, MINUTE_MS).select(
        "code",
        col("start_ms").alias("minute_ms"),
        col("close_price").alias("trade_price"),
        col("volume").alias("trade_volume"),
    )
    by_code = Grouping.measure(minute_bars, "code")
    alerts = explode_alerts(
        evaluate_ticks(
            by_code.rereadable(minute_bars), ["minute_ms"], limits, grouping=by_code
        ).rows
    )
    return alerts.withColumnsRenamed({"trade_price": "price", "trade_volume": "volume"})
