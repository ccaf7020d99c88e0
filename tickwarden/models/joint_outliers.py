"""Multivariate outlier detection on return and volume, for ticks that the individual rules may miss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    least,
    log,
    sqrt,
    try_divide,
    var_pop,
)

from tickwarden.operators.grouping import Grouping
from tickwarden.operators.lookup import with_key_aggregates
from tickwarden.operators.trailing import compute_log_returns
from tickwarden.sources.ticks import filter_valid_ticks

# Beyond these bounds a covariance matrix is too close to singular to invert.
_MIN_VARIANCE = 1e-18
_MAX_CORRELATION = 0.999


def find_joint_outliers(
    archive: DataFrame, min_distance: float = 5.0, min_points: int = 50
) -> DataFrame:
    """Return ticks whose (log return, log volume) is at least `min_distance` (Mahalanobis) from their code's mean."""
    is_positive = (col("trade_price") > 0) & (col("trade_volume") > 0)
    trades_df = (
        filter_valid_ticks(archive)
        .filter(is_positive)
        .select("seq", "code", "trade_price", "trade_volume")
    )
    grouping = Grouping.measure(archive, "code")
    log_volume = log("trade_volume").alias("log_volume")
    features_df = compute_log_returns(trades_df, grouping, ["seq"]).select(
        "seq", "code", "log_return", log_volume
    )
    aggregates = {
        "points": count("*"),
        "mean_return": avg("log_return"),
        "mean_volume": avg("log_volume"),
        "variance_return": var_pop("log_return"),
        "variance_volume": var_pop("log_volume"),
        "covariance": covar_pop("log_return", "log_volume"),
    }
    z_return = try_divide(
        col("log_return") - col("mean_return"), sqrt("variance_return")
    )
    z_volume = try_divide(
        col("log_volume") - col("mean_volume"), sqrt("variance_volume")
    )
    corr = try_divide("covariance", sqrt("variance_return") * sqrt("variance_volume"))
    has_variance = least("variance_return", "variance_volume") >= _MIN_VARIANCE
    squared_distance = try_divide(
        z_return * z_return - 2 * corr * z_return * z_volume + z_volume * z_volume,
        1 - corr * corr,
    )
    return (
        with_key_aggregates(grouping.rereadable(features_df), grouping, aggregates)
        .filter(
            (col("points") >= min_points)
            & has_variance
            & (F.abs(corr) <= _MAX_CORRELATION)
        )
        .select(
            "seq",
            "code",
            "log_return",
            "log_volume",
            sqrt(squared_distance).alias("distance"),
        )
        .filter(col("distance") >= min_distance)
    )
