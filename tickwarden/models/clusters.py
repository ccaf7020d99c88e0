"""Clustering of codes by trading behaviour, so that similar markets can share detector settings."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, log, stddev_pop

from tickwarden.detector.rules import Limits
from tickwarden.sources.ticks import filter_executed_trades
from tickwarden.storage.scratch import stage
from tickwarden.storage.tables import cached

logger = logging.getLogger(__name__)

FEATURES = ("log_ticks", "mean_log_turnover", "spread_log_volume")

# k-means can converge to a poor local optimum. Restart while the unexplained variance ratio exceeds this value.
_GOOD_RESIDUAL_SHARE = 0.6
_MAX_STARTS = 12
# A feature with a standard deviation below this is constant apart from rounding error.
_MIN_SPREAD = 1e-12
_CODES_PER_PARTITION = 100_000


def cluster_markets(
    archive: DataFrame, n_clusters: int = 4, limits: Limits = Limits()
) -> DataFrame:
    """Return the `FEATURES` and k-means `cluster` of each code past warm-up, clustering on standardised features."""
    log_volume = log("trade_volume")
    stats_df = (
        filter_executed_trades(archive)
        .groupBy("code")
        .agg(
            count("*").alias("ticks"),
            avg(log("trade_price") + log_volume).alias("mean_log_turnover"),
            stddev_pop(log_volume).alias("spread_log_volume"),
        )
        .filter(col("ticks") >= limits.buffer_size)
        .withColumn("log_ticks", log("ticks"))
    )
    features_df = stage(stats_df.select("code", *FEATURES), "market-features")
    moment_exprs = [array(avg(name), stddev_pop(name)) for name in FEATURES]
    n_codes, *moments = features_df.agg(count("*"), *moment_exprs).first()
    standardised = [
        F.round((col(name) - mean) / stddev, 9)
        for name, (mean, stddev) in zip(FEATURES, moments)
        if n_codes and stddev > _MIN_SPREAD
    ]
    if not standardised:
        return features_df.withColumn("cluster", lit(0))

    # Initial centroids are sampled by row position, so fix the partitioning and sort order for reproducibility.
    partitioned_df = features_df.repartition(
        1 + n_codes // _CODES_PER_PARTITION, "code"
    ).sortWithinPartitions("code")
    with cached(
        partitioned_df.withColumn("features", array_to_vector(array(*standardised)))
    ) as vectors_df:
        model = _fit_best_kmeans(
            vectors_df, n_clusters, total_spread=n_codes * len(standardised)
        )
    return model.transform(vectors_df).select("code", *FEATURES, "cluster")


def _fit_best_kmeans(
    vectors_df: DataFrame, n_clusters: int, total_spread: float
) -> KMeansModel:
    def compute_loss(model: KMeansModel) -> tuple[int, float]:
        empty_clusters = n_clusters - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        return empty_clusters, model.summary.trainingCost / total_spread

    models = []
    for seed in range(_MAX_STARTS):
        models.append(
            KMeans(
                k=n_clusters,
                seed=seed,
                tol=0.0,
                maxIter=10_000,
                predictionCol="cluster",
            ).fit(vectors_df)
        )
        if compute_loss(models[-1]) < (0, _GOOD_RESIDUAL_SHARE):
            return models[-1]
    best = min(models, key=compute_loss)
    logger.warning(
        "after %d starts, %d clusters are empty and %.2f of the spread is left",
        _MAX_STARTS,
        *compute_loss(best),
    )
    return best
