"""Distributed connected components, using partition-local contraction and large-star/small-star operations.

The star operations follow Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). They never
increase the edge count, and the number of iterations is logarithmic in the size of the largest component.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from tickwarden import settings
from tickwarden.operators.lookup import join_lookup
from tickwarden.storage.scratch import stage

EDGE_SCHEMA = "node bigint, other bigint"


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given (node, other) edges, map each non-root `node` to its `root`, the smallest node in its component."""
    edges_per_task = settings.max_group_rows(input_edges.sparkSession)
    oriented_edges = input_edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    edges = oriented_edges.filter("node != other")
    while True:
        edges = stage(edges, "links")
        coalesced = edges.coalesce(max(1, math.ceil(edges.count() / edges_per_task)))
        edges = stage(
            coalesced.mapInArrow(
                lambda batches: _contract_edges(batches, edges_per_task), EDGE_SCHEMA
            ),
            "stars",
        )
        if _are_disjoint_stars(edges):
            return edges.withColumnRenamed("other", "root")
        edges = _small_star(_large_star(edges)).distinct()


def with_component_roots(
    df: DataFrame, components: DataFrame, node_col: str
) -> DataFrame:
    """Add the component `root` of each row's node. Nodes missing from `components` are their own root."""
    joined = join_lookup(
        df, components.withColumnRenamed("node", node_col), [node_col], "left"
    )
    return joined.withColumn("root", coalesce("root", node_col))


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each index pair, updating `roots` in place to the smallest index in each element's set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _contract_edges(
    batches: Iterable[pa.RecordBatch], flush_threshold: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= flush_threshold:
            yield _to_star_edges(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _to_star_edges(pa.Table.from_batches(buffer))


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.concatenate([edges["node"].to_numpy(), edges["other"].to_numpy()]),
        return_inverse=True,
    )
    roots = np.arange(len(nodes))
    union_sets(roots, endpoints[: len(edges)], endpoints[len(edges) :])
    is_leaf = roots != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "other": nodes[roots[is_leaf]]})


def _are_disjoint_stars(edges: DataFrame) -> bool:
    endpoints = edges.select("node", lit(True).alias("is_leaf")).union(
        edges.select("other", lit(False))
    )
    node_stats = endpoints.groupBy("node").agg(
        bool_or("is_leaf").alias("is_leaf"), count("*").alias("degree")
    )
    return node_stats.filter("is_leaf AND degree > 1").isEmpty()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        F.min("other").alias("least"), count("*").alias("degree")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_lookup(
        edges,
        _find_min_neighbours(edges).withColumnRenamed("node", "other"),
        ["other"],
        "left",
    )
    return joined.select("node", coalesce("least", "other").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its smallest neighbour."""
    joined = join_lookup(
        edges, _find_min_neighbours(edges), ["node"], key_rows="degree"
    )
    leaf = when(col("other") == col("least"), col("node")).otherwise(col("other"))
    return joined.select(leaf.alias("node"), col("least").alias("other"))
