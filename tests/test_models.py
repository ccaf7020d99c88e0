"""Model accuracy on held-out or synthetic data, and reproducibility across runs."""

import random
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when

from tests import brute_force
from tests.support import collect_rows
from tickwarden.functions.times import HOUR_MS
from tickwarden.models.clusters import FEATURES, cluster_markets
from tickwarden.models.regimes import find_regimes
from tickwarden.models.triage import score_alerts
from tickwarden.sources.tables import SCHEMAS, read_table


def to_indexed_pandas(df, index_col: str) -> pd.DataFrame:
    return (
        pd.DataFrame(collect_rows(df))
        .set_index(index_col, verify_integrity=True)
        .sort_index()
    )


def test_triage_ranks_held_out_alerts_without_label_leakage(spark, sample_dir):
    alerts = read_table(spark, sample_dir, "alert_history")
    labels = pd.Series(
        {
            row["alert_id"]: row["useful"]
            for row in brute_force.table(sample_dir, "alert_history")
        }
    )
    scored = to_indexed_pandas(score_alerts(alerts), "alert_id")
    labeled_ids = labels.dropna().index
    train_size = len(labeled_ids) * 7 // 10
    assert list(scored.index) == list(labels.index)
    assert list(scored["subset"][labeled_ids]) == ["train"] * train_size + ["test"] * (
        len(labeled_ids) - train_size
    )

    scores = scored["score"][labeled_ids[train_size:]].to_numpy()
    is_useful = labels[labeled_ids[train_size:]].to_numpy(bool)
    assert np.mean(scores[is_useful, None] > scores[~is_useful]) >= 0.75

    flipped_label = when(
        col("alert_id") >= int(labeled_ids[train_size]), ~col("useful")
    ).otherwise(col("useful"))
    assert to_indexed_pandas(
        score_alerts(alerts.withColumn("useful", flipped_label).repartition(5)),
        "alert_id",
    ).equals(scored)


@pytest.mark.parametrize(
    "verdict", ["useful", "true", "boolean(NULL)", "abs(rate) > 4"]
)
def test_triage_scores_every_alert_for_any_label_distribution(
    spark, awkward_dir, verdict
):
    alerts = read_table(spark, awkward_dir, "alert_history").withColumn(
        "useful", expr(verdict)
    )
    scored = to_indexed_pandas(score_alerts(alerts), "alert_id")
    assert len(scored) == alerts.select("alert_id").distinct().count()
    assert scored["score"].between(0, 1).all()


def test_clusters_are_compact_converged_and_deterministic(spark, sample_dir):
    ticks = read_table(spark, sample_dir, "tick_history")
    markets = to_indexed_pandas(cluster_markets(ticks), "code")
    features = markets[list(FEATURES)]
    standardized = (features - features.mean()) / features.std(ddof=0)
    centroids = standardized.groupby(markets["cluster"]).mean()
    distances = np.linalg.norm(
        standardized.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert list(distances.argmin(axis=1)) == list(markets["cluster"])
    assert (distances.min(axis=1) ** 2).sum() <= 0.6 * (
        standardized**2
    ).to_numpy().sum()
    assert to_indexed_pandas(cluster_markets(ticks.repartition(3)), "code")[
        "cluster"
    ].equals(markets["cluster"])


def test_markets_with_identical_features_share_one_cluster(spark):
    ticks = [(seq, f"KRW-{seq % 3}", 10.0, 2.0, 0, None) for seq in range(150)]
    markets = collect_rows(
        cluster_markets(spark.createDataFrame(ticks, SCHEMAS["tick_history"]))
    )
    assert [market["cluster"] for market in markets] == [0, 0, 0]


def test_regimes_detect_injected_volatility_without_false_positives(spark):
    rng = random.Random(1)
    volatile_hours = {5, 6, 17}
    ticks = []
    for code, volatility in {"KRW-STORM": 6, "KRW-EVEN": 1, "KRW-PEG": 0}.items():
        times = range(0, 24 * HOUR_MS, HOUR_MS // 60)
        price_changes = (
            rng.gauss(
                0,
                volatility if time // HOUR_MS in volatile_hours else min(volatility, 1),
            )
            for time in times
        )
        ticks += [
            (time, code, 1_000 + drift, 1.0, time, None)
            for time, drift in zip(times, accumulate(price_changes))
        ]
    hours = collect_rows(
        find_regimes(spark.createDataFrame(ticks, SCHEMAS["tick_history"]))
    )
    turbulent = [hour for hour in hours if hour["regime"] == "turbulent"]
    assert len(hours) == 3 * 24
    assert {hour["code"] for hour in turbulent} == {"KRW-STORM"}
    assert {hour["start_ms"] // HOUR_MS for hour in turbulent} == volatile_hours
    assert all(
        hour["pct_limit"] == pytest.approx(6 * 1.5, rel=0.2) for hour in turbulent
    )
    assert all(hour["pct_limit"] == 1.5 for hour in hours if hour["regime"] == "calm")
