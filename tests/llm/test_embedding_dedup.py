import math

import numpy as np
import pytest

from tests.llm.support import (
    create_df,
    sort_nulls_last,
    find_component_ids,
    to_sorted_tuples,
)
from tickwarden.llm import embedding_dedup
from tickwarden.llm.cover_tree import CoverTree, build_cover_paths
from tickwarden.llm.embedding_dedup import find_similar_vectors

SCHEMA = "vec_id bigint, embedding array<double>"
COLUMNS = "vec_id", "n_links", "component_id", "kept"


def brute_force_dedup(rows, min_cosine=0.95):
    def normalise(vector):
        if (
            vector
            and None not in vector
            and all(map(math.isfinite, vector))
            and any(vector)
        ):
            return np.array(vector) / math.hypot(*vector)
        return np.zeros(0)

    ids = [row[0] for row in rows]
    unit_vectors = [normalise(row[1]) for row in rows]
    adjacency = [
        [
            0 < len(a) == len(b) and a is not b and a @ b >= min_cosine
            for b in unit_vectors
        ]
        for a in unit_vectors
    ]
    component_ids = find_component_ids(ids, lambda i, j: adjacency[i][j])
    return sort_nulls_last(
        (i, sum(row), component_id, i == component_id)
        for i, row, component_id in zip(ids, adjacency, component_ids)
    )


def generate_clustered_vectors(seed, n_clusters, cluster_size, dim, spread):
    rng = np.random.default_rng(seed)
    points = np.repeat(rng.normal(size=(n_clusters, dim)), cluster_size, axis=0)
    points = (
        points / np.linalg.norm(points, axis=1, keepdims=True)
        + rng.normal(size=points.shape) * spread / dim**0.5
    )
    return rng.permutation(points / np.linalg.norm(points, axis=1, keepdims=True))


def test_invalid_vectors_stay_unlinked_and_valid_vectors_link_by_cosine(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [1e300, 1e299]),
        (3, [1e-300, 0.0]),
        (4, None),
        (5, []),
        (6, [0.0, 0.0]),
        (6, [0.0, 0.0]),
        (7, [1.0, None]),
        (8, [1.0, math.nan]),
        (9, [math.inf, 0.0]),
        (10, [1.0, 0.0, 0.0]),
        (11, [-1.0, 0.0]),
        (11, [-1.0, 0.0]),
        (None, [-1.0, 0.01]),
        (None, [0.0, 1.0]),
        (12, [0.95 + 1e-12, 0.0, math.sqrt(1 - 0.95**2)]),
        (13, [0.95 - 1e-12, 0.0, -math.sqrt(1 - 0.95**2)]),
    ]
    actual = to_sorted_tuples(
        find_similar_vectors(create_df(spark, rows, SCHEMA), sample_rows=1), *COLUMNS
    )
    assert actual == brute_force_dedup(rows)
    assert {(12, 1, 10, False), (13, 0, 13, True)} <= set(actual)


@pytest.mark.parametrize("dim, min_cosine", [(3, 0.995), (16, 0.95)])
def test_links_match_brute_force_with_small_blocks(spark, dim, min_cosine):
    points = [
        *generate_clustered_vectors(1, 8, 25, dim, 0.3),
        *generate_clustered_vectors(2, 1, 120, dim, 0.01),
        *generate_clustered_vectors(3, 80, 1, dim, 0),
    ]
    rows = list(enumerate(point.tolist() for point in [*points, *[points[0]] * 30]))
    result_df = find_similar_vectors(
        create_df(spark, rows, SCHEMA), min_cosine, block_rows=64, sample_rows=100
    )
    assert to_sorted_tuples(result_df, *COLUMNS) == brute_force_dedup(rows, min_cosine)


def test_dense_near_duplicate_cluster_skips_tree_traversal(cramped, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_traverse", None)
    rows = list(enumerate(generate_clustered_vectors(4, 1, 150, 8, 0.01).tolist()))
    result_df = find_similar_vectors(create_df(cramped, rows, SCHEMA), block_rows=16)
    assert to_sorted_tuples(result_df, *COLUMNS) == [
        (i, 149, 0, i == 0) for i in range(150)
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_similar_vectors(create_df(spark, [], SCHEMA)).count() == 0


def test_cover_tree_levels_are_nested_with_halving_radii():
    points = generate_clustered_vectors(5, 20, 30, 6, 0.2)
    paths = build_cover_paths(points, reach=0.3)
    for level in range(1, len(paths)):
        assert set(paths[level - 1]) <= set(paths[level])
        assert (
            np.linalg.norm(points - points[paths[level]], axis=1).max()
            <= 2 / 2**level + 1e-4
        )


def test_traversal_finds_each_close_pair_once_and_prunes_most_others():
    left, right = np.split(generate_clustered_vectors(6, 1500, 2, 12, 0.1), 2)
    trees = [
        CoverTree(points, build_cover_paths(points, 0.15), 0.15)
        for points in (left, right)
    ]
    match_counts = np.zeros((len(left), len(right)), int)
    n_examined = 0
    for rows, columns, is_close in trees[0].close_pairs(trees[1]):
        match_counts[np.ix_(rows, columns)] += is_close
        n_examined += is_close.size
    assert match_counts.any() and np.array_equal(
        match_counts, left @ right.T >= 1 - 0.15**2 / 2
    )
    assert n_examined < match_counts.size / 10
