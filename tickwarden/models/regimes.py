"""Volatility regime detection per code, used to adapt its price limit to calm and turbulent periods."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, log, sqrt, struct, try_divide, when

from tickwarden.analytics.market import compute_realized_volatility
from tickwarden.detector.rules import Limits
from tickwarden.functions.times import HOUR_MS


def find_regimes(
    archive: DataFrame,
    period_ms: int = HOUR_MS,
    min_volatility_ratio: float = 2.0,
    limits: Limits = Limits(),
) -> DataFrame:
    """Return the `regime` and a regime-adjusted `pct_limit` for each code and period that has returns.

    A period's `tick_volatility` is the root mean square of its tick returns. Each code's periods are split
    into two classes at the exact weighted 2-means threshold on log volatility (Otsu, 1979). The upper class
    is "turbulent" if it is the smaller one and at least `min_volatility_ratio` times as volatile as the lower;
    its price limit is scaled by the observed ratio. All other periods are "calm".
    """
    log_volatility = col("level")
    weight = col("weight")
    code_window = Window.partitionBy("code")
    cumulative_window = code_window.orderBy("level")
    periods_df = (
        compute_realized_volatility(archive, period_ms)
        .withColumn("tick_volatility", col("volatility") / sqrt("return_count"))
        .withColumn("level", log("tick_volatility"))
        .withColumn(
            "weight",
            when(log_volatility.isNotNull(), col("return_count").cast("double")),
        )
    )
    lower_weight = F.sum(weight).over(cumulative_window)
    lower_sum = F.sum(weight * log_volatility).over(cumulative_window)
    upper_weight = F.sum(weight).over(code_window) - lower_weight
    upper_sum = F.sum(weight * log_volatility).over(code_window) - lower_sum
    mean_diff = try_divide(upper_sum, upper_weight) - lower_sum / lower_weight
    separation = lower_weight * upper_weight * mean_diff * mean_diff
    candidate_split = struct(
        separation.alias("separation"),
        log_volatility.alias("level"),
        exp(mean_diff).alias("contrast"),
    )
    is_turbulent = (log_volatility > col("cut.level")) & (
        col("cut.contrast") >= min_volatility_ratio
    )
    return (
        periods_df.withColumn(
            "cut",
            when((upper_weight > 0) & (upper_weight <= lower_weight), candidate_split),
        )
        .withColumn("cut", F.max("cut").over(code_window))
        .select(
            "code",
            "start_ms",
            "return_count",
            "tick_volatility",
            when(is_turbulent, "turbulent").otherwise("calm").alias("regime"),
            (
                limits.pct_limit
                * when(is_turbulent, col("cut.contrast")).otherwise(1.0)
            ).alias("pct_limit"),
        )
    )
