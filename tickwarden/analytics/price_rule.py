"""The per-tick price rule and its variants. The rule has no feedback, so it can use window functions."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lag,
    lit,
    max_by,
    min_by,
    signum,
    struct,
    when,
)

from tickwarden.detector.rules import Limits
from tickwarden.functions.numbers import max_of, min_of, percent_change, sum_of
from tickwarden.functions.times import MINUTE_MS
from tickwarden.operators.blocks import with_lookback_columns, with_running_totals
from tickwarden.operators.grouping import Grouping
from tickwarden.operators.scan import State, ordered_scan
from tickwarden.operators.time_ranges import AFTER, BEFORE, aggregate_time_ranges
from tickwarden.operators.trailing import with_trailing_mean
from tickwarden.sources.ticks import (
    filter_executed_trades,
    filter_timestamped_ticks,
    filter_valid_ticks,
)

# Deviations below this, in percent, are rounding noise and are reported as 0.
_NOISE_TOLERANCE = 1e-9
# The initial value's effect on an EWMA never reaches zero, but it decays below the rounding error.
_LEVEL_TOLERANCE = 1e-13


def apply_price_rule(
    ticks: DataFrame, by_code: Grouping, limits: Limits = Limits()
) -> DataFrame:
    """Return the ticks after each code's warm-up, with `mean_price`, `rate` (null if the mean is 0) and `is_alert`."""

    def add_mean(df: DataFrame, window: WindowSpec) -> DataFrame:
        return with_trailing_mean(
            df, window, "trade_price", limits.buffer_size, "mean_price"
        )

    rate = percent_change("trade_price", "mean_price")
    return (
        with_lookback_columns(ticks, by_code, ["seq"], limits.buffer_size, add_mean)
        .where(col("mean_price").isNotNull())
        .withColumn("rate", when(F.abs(rate) < _NOISE_TOLERANCE, 0.0).otherwise(rate))
        .withColumn("is_alert", coalesce(F.abs("rate") >= limits.pct_limit, lit(False)))
    )


def compute_price_deviations(
    archive: DataFrame, limits: Limits = Limits()
) -> DataFrame:
    """Compute each evaluated tick's deviation from the trailing mean price, whether or not it triggers an alert."""
    ticks = filter_valid_ticks(archive).select("seq", "code", "trade_price")
    return apply_price_rule(ticks, Grouping.measure(archive, "code"), limits)


def find_alert_runs(archive: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Return one row per maximal run of a code's consecutive ticks that alert in the same direction."""

    def mark_runs(df: DataFrame, window: WindowSpec) -> DataFrame:
        return (
            with_trailing_mean(
                df, window, "trade_price", limits.buffer_size, "mean_price"
            )
            .withColumn("rate", percent_change("trade_price", "mean_price"))
            .withColumn(
                "rises", when(F.abs("rate") >= limits.pct_limit, col("rate") > 0)
            )
            .withColumn(
                "opens_run", ~col("rises").eqNullSafe(lag("rises").over(window))
            )
        )

    ticks = filter_valid_ticks(archive).select("seq", "code", "trade_price")
    by_code = Grouping.measure(archive, "code")
    marked = with_lookback_columns(
        ticks, by_code, ["seq"], limits.buffer_size + 1, mark_runs
    )
    alerts = by_code.rereadable(marked.where(isnotnull("rises")))
    run_start_seq = when(col("opens_run"), col("seq"))
    return (
        with_running_totals(
            alerts,
            by_code.thinned_to(alerts),
            ["seq"],
            {"opened_at": max_of(run_start_seq)},
        )
        .groupBy(
            "code", coalesce(run_start_seq, "opened_at").alias("first_seq"), "rises"
        )
        .agg(
            F.max("seq").alias("last_seq"),
            when(col("rises"), "up").otherwise("down").alias("direction"),
            count("*").alias("alerts"),
            max_by("rate", F.abs("rate")).alias("peak_rate"),
            min_by("trade_price", "seq").alias("first_price"),
            max_by("trade_price", "seq").alias("last_price"),
        )
        .drop("rises")
    )


def compute_follow_through(
    archive: DataFrame, limits: Limits = Limits(), horizon_ms: int = 5 * MINUTE_MS
) -> DataFrame:
    """For each price alert, find the code's last tick in the next `horizon_ms` and whether the move `held` there."""
    ticks = filter_timestamped_ticks(archive).select(
        "seq", "code", "raw_timestamp", "trade_price"
    )
    alerts = apply_price_rule(ticks, Grouping.measure(archive, "code"), limits).where(
        "is_alert"
    )
    aggregates = {"last": max_of(struct("raw_timestamp", "seq", "trade_price"))}
    outcomes = aggregate_time_ranges(
        ticks, ["code"], "raw_timestamp", horizon_ms, aggregates, [AFTER], at=alerts
    )
    later_rate = percent_change("last_after.trade_price", "mean_price")
    return outcomes.select(
        "seq",
        "code",
        "trade_price",
        "rate",
        col("last_after.seq").alias("later_seq"),
        col("last_after.trade_price").alias("later_price"),
        (signum("rate") * later_rate >= limits.pct_limit).alias("held"),
    )


def detect_time_window_alerts(
    archive: DataFrame, limits: Limits = Limits(), window_ms: int = 5 * MINUTE_MS
) -> DataFrame:
    """Apply the price rule over a time window instead of a tick count, so codes are comparable at any tick rate."""

    def breaches_threshold(column: str) -> Column:
        return F.abs(percent_change(column, "mean_price")) >= limits.pct_limit

    trades = filter_executed_trades(archive).select(
        "seq", "code", "raw_timestamp", "trade_price"
    )
    price = col("trade_price")
    aggregates = {
        "ticks": sum_of(lit(1)),
        "prices": sum_of(price),
        "low": min_of(price),
        "high": max_of(price),
    }
    # Only the few timestamps whose min or max price breaches the threshold are joined back to the ticks.
    candidates = (
        aggregate_time_ranges(
            trades, ["code"], "raw_timestamp", window_ms, aggregates, [BEFORE]
        )
        .withColumn("mean_price", col("prices_before") / col("ticks_before"))
        .where(breaches_threshold("low") | breaches_threshold("high"))
        .select(
            "code",
            "raw_timestamp",
            col("ticks_before").alias("window_ticks"),
            "mean_price",
        )
    )
    return (
        trades.join(candidates, ["code", "raw_timestamp"])
        .where(breaches_threshold("trade_price"))
        .withColumn("rate", percent_change(price, "mean_price"))
        .select("seq", "code", "raw_timestamp", "window_ticks", "mean_price", "rate")
    )


def detect_ewma_alerts(archive: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Apply the price rule against an exponentially weighted moving average whose span is the buffer size."""
    span = limits.buffer_size

    def process_batch(state: State | None, batch: pa.RecordBatch):
        prices = batch["trade_price"].to_numpy()
        prev_ewma, warmup_count = state[0] if state else (prices[0], 0)
        ewma = (
            pd.Series(np.concatenate([[prev_ewma], prices]))
            .ewm(span=span, adjust=False)
            .mean()
            .to_numpy()
        )
        rates = (prices - ewma[:-1]) / ewma[:-1] * 100
        alert_indices = np.flatnonzero(
            (np.abs(rates) >= limits.pct_limit)
            & (warmup_count + np.arange(len(prices)) >= span)
        )
        next_state = np.array([ewma[-1], min(warmup_count + len(prices), span)])
        return (
            [next_state],
            alert_indices,
            {"smoothed_price": ewma[alert_indices], "rate": rates[alert_indices]},
        )

    ticks = (
        filter_valid_ticks(archive)
        .where(col("trade_price") > 0)
        .select("seq", "code", "trade_price")
    )
    by_code = Grouping.measure(archive, "code")
    added_fields = "smoothed_price double, rate double"
    return ordered_scan(
        ticks,
        by_code,
        ["seq"],
        process_batch,
        added_fields,
        run_up=20 * span,
        tolerance=_LEVEL_TOLERANCE,
    ).rows
