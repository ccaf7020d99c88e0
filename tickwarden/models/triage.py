"""Alert scoring by the probability that reviewers find an alert useful, so that noisy alerts can be muted.

The model is an L2-regularised logistic regression on the absolute rate and the trade turnover for each
alert type. It has no code-specific features, so it also applies to new markets.
"""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    isnotnull,
    isnull,
    lit,
    log,
    when,
)

from tickwarden.functions.numbers import finite_or_null
from tickwarden.operators.grouping import Grouping
from tickwarden.operators.order_statistics import order_statistics
from tickwarden.sources.alerts import ALERT_TYPES, deduplicate_alerts
from tickwarden.storage.scratch import stage
from tickwarden.storage.tables import cached

TRAIN_PERCENT = 70

# Partial sums merge in nondeterministic order, so a fit is reproducible to only about 12 digits; round to far fewer.
_WEIGHT_DIGITS = 5


def score_alerts(archive: DataFrame) -> DataFrame:
    """Return each alert's `subset` and `score`, the predicted probability that it is useful.

    The earliest `TRAIN_PERCENT` percent of labelled alerts are "train", and only their labels are used
    for fitting. Later labelled alerts are "test", and unlabelled alerts are "unreviewed".
    """
    features = _build_features()
    alerts_df = deduplicate_alerts(
        archive, "alert_type", "rate", "trade_price", "trade_volume", "useful"
    )
    features_df = alerts_df.withColumns(
        {**features, "label": col("useful").cast("double")}
    )
    features_df = stage(features_df.select("alert_id", "label", *features), "triage")
    subset = (
        when(isnull("label"), "unreviewed")
        .when(_train_split_condition(features_df), "train")
        .otherwise("test")
    )
    log_odds = _fit_log_odds(features_df.filter(subset == "train"), list(features))
    return features_df.select(
        "alert_id", subset.alias("subset"), (1 / (1 + exp(-log_odds))).alias("score")
    )


def _train_split_condition(alerts_df: DataFrame) -> Column:
    """Return a predicate that selects the earliest `TRAIN_PERCENT` percent of labelled alerts."""
    labelled_df = alerts_df.withColumn("has_verdict", isnotnull("label")).filter(
        "has_verdict"
    )
    grouping = Grouping.measure(labelled_df, "has_verdict")
    n_train = grouping.total_rows * TRAIN_PERCENT // 100
    if not n_train:
        return lit(False)
    cutoff = order_statistics(
        labelled_df,
        grouping,
        "alert_id",
        lambda ids: [ids.at_rank(n_train)],
        "last_id bigint",
    ).first()
    return col("alert_id") <= cutoff["last_id"]


def _fit_log_odds(train_df: DataFrame, feature_cols: Sequence[str]) -> Column:
    """Fit the model and return its log-odds expression.

    Falls back to the smoothed base rate if the label or all features are constant.
    """
    variation_checks = [
        (F.min(name) < F.max(name)).alias(name) for name in ("label", *feature_cols)
    ]
    stats = train_df.agg(
        count("*").alias("alerts"),
        count_if(col("label") == 1).alias("useful"),
        *variation_checks,
    ).first()
    varying_cols = [name for name in feature_cols if stats[name]]
    if not (stats["label"] and varying_cols):
        return log(lit((stats["useful"] + 1) / (stats["alerts"] - stats["useful"] + 1)))
    vectors_df = VectorAssembler(
        inputCols=varying_cols, outputCol="features"
    ).transform(train_df)
    with cached(vectors_df.select("features", "label")) as vectors_df:
        model = GeneralizedLinearRegression(
            family="binomial", regParam=1 / stats["alerts"], tol=1e-4
        ).fit(vectors_df)
    weights = [
        round(float(weight), _WEIGHT_DIGITS)
        for weight in (model.intercept, *model.coefficients)
    ]
    return sum(
        (col(name) * weight for name, weight in zip(varying_cols, weights[1:])),
        lit(weights[0]),
    )


def _build_features() -> dict[str, Column]:
    """Build non-null numeric features: logs of values that span many orders of magnitude, plus presence flags."""
    log_values = {
        "rate": log(F.abs(finite_or_null("rate"))),
        "turnover": log(finite_or_null("trade_price"))
        + log(finite_or_null("trade_volume")),
    }
    features = {}
    for alert_type in ALERT_TYPES:
        matches_type = col("alert_type").rlike(f"(?i)^{alert_type}$")
        for name, log_value in log_values.items():
            features[f"{alert_type}_{name}"] = coalesce(
                when(matches_type, log_value), lit(0.0)
            )
            features[f"{alert_type}_has_{name}"] = when(
                matches_type & log_value.isNotNull(), 1.0
            ).otherwise(0.0)
    return features
