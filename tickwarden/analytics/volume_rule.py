"""Volume rule diagnostics that explain why a trade did or did not trigger an alert."""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, try_divide, when

from tickwarden.detector.batch import detect_alerts
from tickwarden.detector.rules import (
    Limits,
    latest,
    compute_robust_scores,
    classify_spikes,
    compute_trailing_means,
)
from tickwarden.functions.numbers import max_of, min_of, sum_of
from tickwarden.functions.times import MINUTE_MS
from tickwarden.operators.blocks import with_lookback_columns
from tickwarden.operators.grouping import Grouping
from tickwarden.operators.scan import State, StepFn, ordered_scan, trailing_scan
from tickwarden.operators.time_ranges import AFTER, BEFORE, aggregate_time_ranges
from tickwarden.operators.trailing import with_trailing_mean
from tickwarden.sources.ticks import filter_timestamped_ticks, filter_valid_ticks


def scan_volumes(
    archive: DataFrame, step_fn: StepFn, added_fields: str, limits: Limits
) -> DataFrame:
    """Apply `step_fn` to each code's `seq` and `trade_volume` in arrival order; see `ordered_scan`."""
    ticks = filter_valid_ticks(archive).select("seq", "code", "trade_volume")
    by_code = Grouping.measure(archive, "code")
    return ordered_scan(
        ticks, by_code, ["seq"], step_fn, added_fields, run_up=limits.run_up
    ).rows


def compute_mean_ratios(archive: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Compute each evaluated volume's ratio to its trailing mean, setting `is_candidate` if it meets the threshold."""

    def add_mean(df: DataFrame, window: WindowSpec) -> DataFrame:
        return with_trailing_mean(
            df, window, "trade_volume", limits.buffer_size, "mean_volume"
        )

    ticks = filter_valid_ticks(archive).select("seq", "code", "trade_volume")
    volume = col("trade_volume")
    mean = col("mean_volume")
    return (
        with_lookback_columns(
            ticks,
            Grouping.measure(archive, "code"),
            ["seq"],
            limits.buffer_size,
            add_mean,
        )
        .filter(mean.isNotNull())
        .withColumns(
            {
                "ratio": try_divide(volume, mean),
                "is_candidate": volume >= limits.ratio_limit * mean,
            }
        )
    )


def compute_trailing_scores(archive: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Compute each evaluated volume's robust z-score against its trailing window, including earlier spikes.

    Spark has no sliding median, and sorting two collected arrays per row is far slower than NumPy.
    """
    window_size = limits.buffer_size

    def process_batch(state: State | None, batch: pa.RecordBatch):
        volumes = np.concatenate(
            [state[0] if state else (), batch["trade_volume"].to_numpy()]
        )
        to_score = volumes[window_size:]
        baselines = (
            sliding_window_view(volumes[:-1], window_size)
            if len(to_score)
            else np.empty((0, window_size))
        )
        scores = dict(
            zip(
                ("median_volume", "mad_volume", "z"),
                compute_robust_scores(baselines, to_score),
            )
        )
        return (
            [volumes[-window_size:]],
            np.arange(len(batch) - len(to_score), len(batch)),
            scores,
        )

    ticks = filter_valid_ticks(archive).select("seq", "code", "trade_volume")
    added_fields = "median_volume double, mad_volume double, z double"
    scored = trailing_scan(
        ticks,
        Grouping.measure(archive, "code"),
        ["seq"],
        process_batch,
        added_fields,
        depth=window_size,
    )
    return scored.drop("trade_volume").withColumn(
        "over_limit", F.abs("z") >= limits.z_limit
    )


def classify_volume_spikes(archive: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Return each spike with its alert-free baseline, z-score and `verdict`: alert, low_score or flat_baseline."""

    def process_batch(state: State | None, batch: pa.RecordBatch):
        (history, baseline), volumes = (
            state or ((), ()),
            batch["trade_volume"].to_numpy(),
        )
        means = compute_trailing_means(history, volumes, limits.buffer_size)
        baseline, spikes = classify_spikes(baseline, volumes, means, limits)
        spike_columns = {
            "mean_volume": means[spikes.positions],
            "baseline_median": spikes.median,
            "baseline_mad": spikes.mad,
            "z": spikes.score,
        }
        return (
            [latest(history, volumes, limits.buffer_size), baseline],
            spikes.positions,
            spike_columns,
        )

    added_fields = (
        "mean_volume double, baseline_median double, baseline_mad double, z double"
    )
    spikes = scan_volumes(archive, process_batch, added_fields, limits)
    verdict = when(col("baseline_mad") == 0, "flat_baseline").when(
        F.abs("z") >= limits.z_limit, "alert"
    )
    return spikes.withColumn("verdict", verdict.otherwise("low_score"))


def compute_alert_context(
    archive: DataFrame, limits: Limits = Limits(), window_ms: int = MINUTE_MS
) -> DataFrame:
    """Summarize the code's trading in the windows before and after each volume alert, with the overall price range."""
    ticks = filter_timestamped_ticks(archive).drop("tick_ts")
    alerts = detect_alerts(ticks, limits=limits).filter(col("alert_type") == "volume")
    price = col("trade_price")
    aggregates = {
        "ticks": sum_of(lit(1)),
        "volume": sum_of("trade_volume"),
        "low": min_of(price),
        "high": max_of(price),
    }
    alert_context = aggregate_time_ranges(
        ticks,
        ["code"],
        "raw_timestamp",
        window_ms,
        aggregates,
        [BEFORE, AFTER],
        at=alerts,
    )
    sum_columns = ["ticks_before", "volume_before", "ticks_after", "volume_after"]
    return alert_context.select(
        "seq",
        "code",
        "rate",
        *(coalesce(name, lit(0)).alias(name) for name in sum_columns),
        least("low", "low_before", "low_after").alias("low_price"),
        greatest("high", "high_before", "high_after").alias("high_price"),
    )
