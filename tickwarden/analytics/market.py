"""Market context for alerts: candles, movers, volatility and correlation."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    log,
    log2,
    max_by,
    min_by,
    nanvl,
    pmod,
    row_number,
    sort_array,
    sqrt,
    struct,
    try_multiply,
    try_subtract,
    when,
)

from tickwarden.functions.numbers import floor_div, percent_change
from tickwarden.functions.times import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    floor_to_period,
    utc_date,
)
from tickwarden.operators.grouping import Grouping
from tickwarden.operators.series_products import Totals, compute_pairwise_totals
from tickwarden.operators.trailing import compute_log_returns
from tickwarden.sources.ticks import filter_executed_trades

# Scaled by a power of 2**16, a double splits into three integer limbs: up to 16 whole bits and 2 x 27 fractional bits.
_MAGNITUDE_BITS = 16
_LIMB_BASE = 2.0**27


def build_bars(archive: DataFrame, width_ms: int) -> DataFrame:
    """Build one OHLCV bar per code and period with trades. Spark prunes any columns the caller does not use."""
    price = col("trade_price")
    trade_order = struct("raw_timestamp", "seq")
    return (
        filter_executed_trades(archive)
        .groupBy("code", floor_to_period("raw_timestamp", width_ms).alias("start_ms"))
        .agg(
            min_by(price, trade_order).alias("open_price"),
            F.max(price).alias("high_price"),
            F.min(price).alias("low_price"),
            max_by(price, trade_order).alias("close_price"),
            count("*").alias("ticks"),
            F.sum("trade_volume").alias("volume"),
            F.sum(price * col("trade_volume")).alias("turnover"),
        )
    )


def build_deterministic_bars(archive: DataFrame, width_ms: int) -> DataFrame:
    """Compute `close_price` and `volume` as in `build_bars`, but independently of row order and partitioning.

    Floating-point sums vary in their last bits, which would give identical bars a nonzero spread. Volumes of
    similar magnitude are instead summed exactly as integers, and the few partial sums are added in ascending order.
    """
    magnitude = greatest(
        floor(log2("trade_volume") / _MAGNITUDE_BITS), lit(-1074 // _MAGNITUDE_BITS + 1)
    )
    scaled = col("trade_volume") / col("unit")
    whole, high, low = (
        F.sum(floor(limb))
        for limb in (
            scaled,
            scaled % 1 * _LIMB_BASE,
            scaled * _LIMB_BASE % 1 * _LIMB_BASE,
        )
    )
    return (
        filter_executed_trades(archive)
        .withColumn(
            "unit",
            F.pow(2, _MAGNITUDE_BITS * least(magnitude, lit(1023 // _MAGNITUDE_BITS))),
        )
        .groupBy(
            "code", floor_to_period("raw_timestamp", width_ms).alias("start_ms"), "unit"
        )
        .agg(
            F.max(struct("raw_timestamp", "seq", "trade_price")).alias("last"),
            (((whole + high / _LIMB_BASE) + low / _LIMB_BASE**2) * col("unit")).alias(
                "part"
            ),
        )
        .groupBy("code", "start_ms")
        .agg(
            F.max("last")["trade_price"].alias("close_price"),
            aggregate(
                sort_array(collect_list("part")), lit(0.0), lambda acc, x: acc + x
            ).alias("volume"),
        )
    )


def previous_bar_value(column: str, width_ms: int) -> Column:
    """Return `column` from the code's bar in the immediately preceding period, or null if it had no trades.

    The window holds one row per period, so its size depends on the time range rather than the tick count.
    """
    window = Window.partitionBy("code").orderBy("start_ms")
    return when(
        lag("start_ms").over(window) + width_ms == col("start_ms"),
        lag(column).over(window),
    )


def build_candles(
    archive: DataFrame, widths_ms: Sequence[int] = (MINUTE_MS, HOUR_MS, DAY_MS)
) -> DataFrame:
    """Build candles at the first width and roll them up to the other widths, which must be multiples of it."""
    base_width, *rollup_widths = widths_ms
    if any(width % base_width for width in rollup_widths):
        raise ValueError(f"all widths must be multiples of the first: {widths_ms}")
    base_bars = build_bars(archive, base_width).withColumn(
        "width_ms", lit(base_width).cast("long")
    )
    rolled_up = (
        base_bars.withColumn(
            "width_ms", explode(lit(rollup_widths).cast("array<bigint>"))
        )
        .withColumnRenamed("start_ms", "part_ms")
        .groupBy(
            "code",
            "width_ms",
            try_subtract("part_ms", pmod("part_ms", "width_ms")).alias("start_ms"),
        )
        .agg(
            min_by("open_price", "part_ms").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            max_by("close_price", "part_ms").alias("close_price"),
            *(F.sum(name).alias(name) for name in ("ticks", "volume", "turnover")),
        )
    )
    price_columns = ("open_price", "high_price", "low_price", "close_price")
    vwap = (col("turnover") / col("volume")).alias("vwap")
    return base_bars.unionByName(rolled_up).select(
        "code", "width_ms", "start_ms", *price_columns, "ticks", "volume", vwap
    )


def rank_daily_movers(archive: DataFrame) -> DataFrame:
    """Rank each day's codes by absolute close-to-close percent change, to show moves too slow for the price rule."""
    rank_window = Window.partitionBy("start_ms").orderBy(
        F.abs("change_pct").desc(), "code"
    )
    return (
        build_bars(archive, DAY_MS)
        .withColumn("previous_close", previous_bar_value("close_price", DAY_MS))
        .filter(col("previous_close").isNotNull())
        .withColumn("change_pct", percent_change("close_price", "previous_close"))
        .withColumns(
            {
                "trade_date": utc_date("start_ms"),
                "place": row_number().over(rank_window),
            }
        )
        .select(
            "trade_date",
            "code",
            "close_price",
            "previous_close",
            "change_pct",
            "turnover",
            "place",
        )
    )


def compute_realized_volatility(archive: DataFrame, width_ms: int) -> DataFrame:
    """Compute the root sum of squared tick log returns per code and period. Returns never cross period boundaries."""
    trades = filter_executed_trades(archive).select(
        "seq", "code", "raw_timestamp", "trade_price"
    )
    trades = trades.withColumn("period", floor_div("raw_timestamp", width_ms))
    return (
        compute_log_returns(
            trades, Grouping.measure(trades, "code", "period"), ["raw_timestamp", "seq"]
        )
        .groupBy("code", "period")
        .agg(
            try_multiply("period", lit(width_ms)).alias("start_ms"),
            count("*").alias("return_count"),
            sqrt(F.sum(col("log_return") * col("log_return"))).alias("volatility"),
            F.max(F.abs("log_return")).alias("max_abs_return"),
        )
        .drop("period")
    )


def compute_daily_volatility(archive: DataFrame) -> DataFrame:
    """Compute realized volatility per code and UTC day, to show whether one price threshold suits all codes."""
    daily = compute_realized_volatility(archive, DAY_MS)
    return daily.select(
        "code",
        utc_date("start_ms").alias("trade_date"),
        "return_count",
        "volatility",
        "max_abs_return",
    )


def compute_return_correlations(
    archive: DataFrame, min_shared_hours: int = 12
) -> DataFrame:
    """Compute the Pearson correlation of hourly returns for each pair of codes over their overlapping hours.

    The correlation is null if either code's returns are constant over those hours.
    """
    hourly_return = log(col("close_price") / previous_bar_value("close_price", HOUR_MS))
    hour = floor_div("start_ms", HOUR_MS)
    returns = (
        build_bars(archive, HOUR_MS)
        .select("code", hour.alias("slot"), hourly_return.alias("value"))
        .dropna()
    )
    pairs = compute_pairwise_totals(
        returns,
        lambda totals: totals["shared"] >= min_shared_hours,
        _accumulate_moments,
        ("correlation",),
    )
    correlation = nanvl("correlation", lit(None)).alias("correlation")
    return pairs.select(
        "code_a", "code_b", col("shared").alias("shared_hours"), correlation
    )


def _accumulate_moments(totals: Totals, left: np.ndarray, right: np.ndarray) -> Totals:
    """Update the sums, sums of products and correlation for each code pair in two tiles, over overlapping hours.

    Returns are shifted by their values in the pair's first overlapping hour. This avoids catastrophic
    cancellation under a steady drift and gives constant returns a variance of exactly zero.
    """
    names = ("origin_a", "origin_b", "n", "a", "b", "aa", "bb", "ab")
    sums = {name: totals.get(name, np.zeros((len(left), len(right)))) for name in names}
    for row in np.flatnonzero(np.isfinite(left).any(axis=1)):
        hour_mask = np.isfinite(left[row])
        left_returns = left[row, hour_mask]
        right_returns = right[:, hour_mask]
        is_shared = np.isfinite(right_returns)
        is_first_overlap = sums["n"][row] == 0
        first_shared = is_shared.argmax(axis=1)
        np.copyto(
            sums["origin_a"][row], left_returns[first_shared], where=is_first_overlap
        )
        np.copyto(
            sums["origin_b"][row],
            right_returns[np.arange(len(right_returns)), first_shared],
            where=is_first_overlap,
        )
        a = np.where(is_shared, left_returns - sums["origin_a"][row, :, None], 0)
        b = np.where(is_shared, right_returns - sums["origin_b"][row, :, None], 0)
        for name, terms in zip(names[2:], (is_shared, a, b, a * a, b * b, a * b)):
            sums[name][row] += terms.sum(axis=1)

    def compute_comoment(x: str, y: str) -> np.ndarray:
        return sums[x + y] - sums[x] * sums[y] / sums["n"]

    with np.errstate(invalid="ignore", divide="ignore"):
        correlation = compute_comoment("a", "b") / np.sqrt(
            compute_comoment("a", "a") * compute_comoment("b", "b")
        )
    return sums | {"correlation": np.clip(correlation, -1, 1)}
