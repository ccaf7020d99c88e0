"""Exact price and volume statistics over each code's full history."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from tickwarden.detector.rules import Limits
from tickwarden.functions.numbers import ROBUST_SCALE, robust_score
from tickwarden.operators.grouping import Grouping
from tickwarden.operators.lookup import join_lookup
from tickwarden.operators.order_statistics import Histogram, order_statistics
from tickwarden.sources.ticks import filter_valid_ticks

_SPREAD_FIELDS = "median_volume double, mad_volume double"


def build_code_profiles(archive: DataFrame) -> DataFrame:
    """Compute each code's tick count, price mean and range, and volume mean, median and MAD."""
    return (
        filter_valid_ticks(archive)
        .groupBy("code")
        .agg(
            count("*").alias("ticks"),
            avg("trade_price").alias("mean_price"),
            F.min("trade_price").alias("min_price"),
            F.max("trade_price").alias("max_price"),
            avg("trade_volume").alias("mean_volume"),
        )
        .join(
            _compute_volume_statistics(
                archive, Histogram.median_and_mad, _SPREAD_FIELDS
            ),
            "code",
        )
    )


def compute_full_history_scores(
    archive: DataFrame, limits: Limits = Limits()
) -> DataFrame:
    """Compute each volume's robust z-score against its code's full history, to find outliers retrospectively."""
    volume_stats = _compute_volume_statistics(
        archive, Histogram.median_and_mad, _SPREAD_FIELDS
    )
    return (
        join_lookup(filter_valid_ticks(archive), volume_stats, ["code"])
        .select(
            "seq",
            "code",
            "trade_volume",
            robust_score("trade_volume", "median_volume", "mad_volume").alias("z"),
        )
        .withColumn("is_outlier", F.abs("z") >= limits.z_limit)
    )


def compute_clipped_baselines(
    archive: DataFrame, limits: Limits = Limits()
) -> DataFrame:
    """Compute each code's volume baseline by iteratively removing robust z-score outliers until none remain.

    Returns the number of volumes `kept`, the number of `rounds` that removed any, and the median, MAD and
    maximum of the retained volumes. All iterations use one histogram to avoid rescanning the ticks.
    """

    def remove_outliers(volumes: Histogram, median: float, mad: float) -> Histogram:
        def score(values: np.ndarray) -> np.ndarray:
            return ROBUST_SCALE * (values - median) / mad

        lower_trimmed = volumes.without_lowest(
            lambda values: score(values) <= -limits.z_limit
        )
        return lower_trimmed.without_highest(
            lambda values: score(values) >= limits.z_limit
        )

    def clip(volumes: Histogram) -> tuple:
        retained, iterations = volumes, 0
        while True:
            median, mad = retained.median_and_mad()
            inliers = remove_outliers(retained, median, mad) if mad else retained
            if inliers.size in (0, retained.size):
                return (
                    volumes.size,
                    retained.size,
                    iterations,
                    median,
                    mad,
                    retained.at_rank(retained.size),
                )
            retained, iterations = inliers, iterations + 1

    return _compute_volume_statistics(
        archive,
        clip,
        f"ticks bigint, kept bigint, rounds int, {_SPREAD_FIELDS}, max_kept double",
    )


def _compute_volume_statistics(
    archive: DataFrame, stats_fn: Callable[[Histogram], Sequence], fields: str
) -> DataFrame:
    return order_statistics(
        filter_valid_ticks(archive),
        Grouping.measure(archive, "code"),
        "trade_volume",
        stats_fn,
        fields,
    )
