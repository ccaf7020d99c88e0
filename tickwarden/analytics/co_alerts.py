"""Find codes whose alerts co-occur, so that they can be handled as a group."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    least,
    lit,
    row_number,
    struct,
    when,
)

from tickwarden.functions.numbers import floor_div
from tickwarden.functions.times import MINUTE_MS
from tickwarden.operators.series_products import Totals, compute_pairwise_totals
from tickwarden.sources.alerts import filter_timestamped_alerts
from tickwarden.storage.scratch import stage


def find_similar_pairs(archive: DataFrame) -> DataFrame:
    """Return code pairs that share at least two alert minutes, with the Jaccard similarity of their alert minutes."""
    return _find_repeated_pairs(
        _get_alert_minutes(archive), lambda totals: totals["shared"] >= 2
    )


def find_partner_groups(archive: DataFrame) -> DataFrame:
    """Link each code to its most similar `partner` and label each connected component with its smallest code."""
    partners = stage(_find_partners(_get_alert_minutes(archive)), "partners")
    components = _with_component_roots(partners)
    groups = components.groupBy("root").agg(
        F.min("code").alias("group_code"), count("*").alias("group_size")
    )
    return components.join(groups, "root").select(
        "code", "partner", "group_code", "group_size"
    )


def _get_alert_minutes(archive: DataFrame) -> DataFrame:
    """Return one row per `code` and alert minute (`slot`), with the code's count of alert minutes in `minutes`."""
    alert_minutes = (
        filter_timestamped_alerts(archive)
        .select("code", floor_div("raw_timestamp", MINUTE_MS).alias("slot"))
        .distinct()
    )
    return alert_minutes.withColumn(
        "minutes", count("*").over(Window.partitionBy("code"))
    )


def _jaccard_similarity(
    intersection_size: Column, size_a_col: str, size_b_col: str
) -> Column:
    return intersection_size / (col(size_a_col) + col(size_b_col) - intersection_size)


def _find_repeated_pairs(
    alert_minutes: DataFrame, pair_filter: Callable[[Totals], np.ndarray]
) -> DataFrame:
    """Return the pairs selected by `pair_filter` among codes with at least two alert minutes."""
    pair_totals = compute_pairwise_totals(
        alert_minutes.filter(col("minutes") >= 2).withColumn("value", lit(1.0)),
        pair_filter,
    )
    pairs = pair_totals.toDF(
        "code_a", "code_b", "minutes_a", "minutes_b", "shared_minutes"
    )
    return pairs.withColumn(
        "similarity",
        _jaccard_similarity(col("shared_minutes"), "minutes_a", "minutes_b"),
    )


def _find_best_tile_matches(totals: Totals) -> np.ndarray:
    """Return a mask selecting each code's most similar code in the other tile, taking the first on ties."""
    similarity = totals["shared"] / (
        totals["slots_a"] + totals["slots_b"] - totals["shared"]
    )
    rows, columns = np.indices(similarity.shape, sparse=True)
    return (rows == similarity.argmax(axis=0)) | (
        columns == similarity.argmax(axis=1, keepdims=True)
    )


def _find_partners(alert_minutes: DataFrame) -> DataFrame:
    """Find each code's nearest neighbor without enumerating the many pairs that share only one minute.

    Among those pairs, a code's best match is the one with the fewest alert minutes, so each minute only
    needs its two least frequent codes as candidates. If a candidate underestimates a pair's similarity,
    the pair's exact score outranks it.
    For the remaining pairs, each product of two tiles emits only the best match per code.
    """
    frequency_window = Window.partitionBy("slot").orderBy("minutes", "code")
    candidates = (
        alert_minutes.withColumn("place", row_number().over(frequency_window))
        .filter(col("place") <= 2)
        .select(
            "slot",
            col("code").alias("partner"),
            col("minutes").alias("partner_minutes"),
        )
    )
    lower_bound_scores = alert_minutes.join(candidates, "slot").select(
        "code",
        "partner",
        _jaccard_similarity(lit(1), "minutes", "partner_minutes").alias("similarity"),
    )
    symmetric_pairs = array(
        struct(col("code_a").alias("code"), col("code_b").alias("partner")),
        struct(col("code_b").alias("code"), col("code_a").alias("partner")),
    )
    exact_scores = _find_repeated_pairs(alert_minutes, _find_best_tile_matches).select(
        inline(symmetric_pairs), "similarity"
    )
    sort_key = when(
        col("partner") != col("code"), struct(-col("similarity"), "partner")
    )
    return (
        lower_bound_scores.unionByName(exact_scores)
        .groupBy("code")
        .agg(F.min(sort_key)["partner"].alias("partner"))
    )


def _with_component_roots(partners: DataFrame) -> DataFrame:
    """Add a `root` column that identifies each code's connected component, using pointer jumping.

    Partner links lead to exactly one mutual pair per component, whose smaller code is the root. Each
    iteration replaces every pointer with its target's pointer, halving the remaining distance to the root.
    """

    def with_next_root(pointers: DataFrame) -> DataFrame:
        return pointers.join(
            pointers.select(col("code").alias("root"), col("root").alias("beyond")),
            "root",
        )

    code = col("code")
    root = col("root")
    next_root = col("beyond")
    pointers = partners.withColumn("root", coalesce("partner", code))
    updated_root = when(next_root == code, least(code, root)).otherwise(next_root)
    while True:
        pointers = with_next_root(pointers).select(
            "code",
            "partner",
            updated_root.alias("root"),
            (updated_root != root).alias("moved"),
        )
        pointers = stage(pointers, "roots")
        if pointers.filter("moved").isEmpty():
            return pointers.drop("moved")
