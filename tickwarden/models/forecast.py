"""Hourly volume forecasts per code, used as a baseline for detecting unusual activity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    exp,
    greatest,
    lit,
    log,
    max_by,
    regr_avgy,
    sqrt,
    var_pop,
    when,
)

from tickwarden.analytics.market import build_bars, previous_bar_value
from tickwarden.functions.times import HOUR_MS

_MIN_VARIANCE = 1e-9


def forecast_hourly_volume(archive: DataFrame, min_pairs: int = 10) -> DataFrame:
    """Fit a least-squares AR(1) model to each code's hourly log volume and forecast the next hour's volume.

    Only adjacent hours form a pair. Codes with fewer than `min_pairs` pairs or no predictor variance are excluded.
    """
    slope = col("covariance") / col("variance_x")
    intercept = col("mean_y") - slope * col("mean_x")
    residual_variance = greatest(
        col("variance_y") - slope * col("covariance"), lit(0.0)
    )
    return (
        build_bars(archive, HOUR_MS)
        .withColumn("y", log("volume"))
        .withColumn("x", previous_bar_value("y", HOUR_MS))
        .groupBy("code")
        .agg(
            count("x").alias("pairs"),
            avg("x").alias("mean_x"),
            regr_avgy("y", "x").alias("mean_y"),
            var_pop("x").alias("variance_x"),
            var_pop(when(col("x").isNotNull(), col("y"))).alias("variance_y"),
            covar_pop("y", "x").alias("covariance"),
            max_by("y", "start_ms").alias("latest"),
        )
        .filter((col("pairs") >= min_pairs) & (col("variance_x") > _MIN_VARIANCE))
        .select(
            "code",
            "pairs",
            slope.alias("slope"),
            intercept.alias("intercept"),
            sqrt(residual_variance).alias("rmse"),
            exp(intercept + slope * col("latest")).alias("next_volume"),
        )
    )
