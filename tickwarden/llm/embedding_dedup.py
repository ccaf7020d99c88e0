"""Exact near-duplicate detection for embeddings using dual-tree traversal of cover trees.

Identical vectors are deduplicated first. The top levels of a cover tree, built on a sample, partition the vectors
into cells, and each cell's radius is computed over all its vectors. Traversing the cells against each other resolves
two kinds of cell pairs without comparing vectors: cells too far apart for any link, and cells so close that all their
vectors link, as in a large near-duplicate cluster. The remaining cells are split into bounded blocks, each with its
own cover tree, and tasks traverse pairs of blocks. A task returns counts and a spanning forest, never all the pairs.

Vectors spread uniformly over many dimensions allow little pruning. Run time is then quadratic, as for any exact method.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    size,
    unhex,
    when,
    xxhash64,
)

from tickwarden.llm.components import (
    connected_components,
    union_sets,
    with_component_roots,
)
from tickwarden.llm.cover_tree import (
    TOLERANCE,
    CoverTree,
    CoverTreePartitioner,
    build_cover_paths,
)
from tickwarden.llm.expressions import indices
from tickwarden.operators.arrow_batches import serialize_batch, deserialize_batch
from tickwarden.operators.lookup import join_lookup
from tickwarden.storage.scratch import stage

_TREE_SCHEMA = "dim bigint, cell bigint, block bigint, tree binary"
_LINK_RESULT_SCHEMA = "node bigint, other bigint, n_links bigint"
_PAIR_COLUMNS = ("dim", "cell", "n_blocks", "partner", "partner_blocks")
_RESOLVED_LINK_COLUMNS = ("dim", "cell", "other", "n_links", "links_itself")


def find_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    block_rows: int = 4096,
    sample_rows: int = 2048,
) -> DataFrame:
    """Link all (vec_id, embedding) rows whose cosine similarity, in double precision, is at least `min_cosine`.

    Returns one row per input row: `vec_id`, `n_links` to other rows, `component_id` (the smallest id in the row's
    connected component) and `kept` (true for that id). `block_rows` bounds task memory and `sample_rows` bounds
    the partitioner's size; neither changes the result.

    Null, empty and zero vectors, and vectors with a null or non-finite element, have no links. Vectors of different
    dimensions never link. Duplicate rows link with each other and get the same result. A row with a null id counts
    towards links, and is kept only if every id in its component is null. Other columns are ignored.
    """
    if not -1 <= min_cosine <= 1 or min(block_rows, sample_rows) < 1:
        raise ValueError(
            "the cosine must lie from -1 to 1, and blocks and the sample need at least one row"
        )
    embedding = col("embedding").cast("array<double>")
    is_valid = forall(embedding, lambda x: F.abs(x) < math.inf) & exists(
        embedding, lambda x: x != 0
    )
    digest = when(is_valid, unhex(sha2(embedding.cast("string"), 256)))
    rows = vectors.select(
        col("vec_id").cast("bigint"),
        digest.alias("digest"),
        embedding.alias("embedding"),
    )
    rows = stage(rows, "vectors")
    distinct = (
        rows.dropna(subset="digest")
        .groupBy("digest")
        .agg(
            first("embedding").alias("embedding"),
            count("*").alias("weight"),
            F.min("vec_id").alias("first_id"),
        )
    )
    distinct = stage(
        distinct.withColumn("node", monotonically_increasing_id()), "distinct-vectors"
    )

    links = stage(
        _find_links(distinct, min_cosine, block_rows, sample_rows), "vector-links"
    )
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes = with_component_roots(
        distinct.drop("embedding"), connected_components(links), "node"
    ).join(degrees, "node", "left")
    components = nodes.groupBy("root").agg(
        F.min("first_id").alias("component_id"), count("*").alias("n_nodes")
    )
    n_links = coalesce("n_links", lit(0)) + col("weight") - 1
    linked = join_lookup(nodes, components, ["root"], key_rows="n_nodes").filter(
        n_links > 0
    )
    linked = linked.select("digest", "weight", n_links.alias("n_links"), "component_id")

    valid_rows = join_lookup(
        rows.dropna(subset="digest"), linked, ["digest"], "left", key_rows="weight"
    )
    component_id = coalesce("component_id", "vec_id")
    return valid_rows.unionByName(
        rows.filter("digest IS NULL"), allowMissingColumns=True
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


class _PartitionersByDim(dict):
    """Partitioners keyed by vector dimension. A dimension missing from the sample gets a root-only partitioner."""

    def __missing__(self, dim: int) -> CoverTreePartitioner:
        return CoverTreePartitioner(np.eye(1, dim), reach=2, least_points=2)


def _find_links(
    distinct: DataFrame, min_cosine: float, block_rows: int, sample_rows: int
) -> DataFrame:
    """Return rows of `node`, an `other` node in its component, and `n_links`, a partial count of its linked rows."""
    reach = _cosine_to_distance(min_cosine)
    vectors = distinct.select(
        "node", "weight", size("embedding").cast("bigint").alias("dim"), "embedding"
    )
    partitioners = _fit_partitioners(vectors, reach, block_rows, sample_rows)
    assigned = stage(_assign_cells(vectors, partitioners), "cells")
    cell_aggs = (
        ceil(count("*") / block_rows).alias("n_blocks"),
        F.sum("weight").alias("weight"),
        F.max("distance").alias("radius"),
        F.min("node").alias("node"),
    )
    # The sample size bounds the number of cells, and therefore the size of these three broadcast tables.
    cells = assigned.groupBy("dim", "cell").agg(*cell_aggs).toArrow()
    tables = cells.select(["dim", "cell", "n_blocks"]), *_pair_cells(
        cells, partitioners, reach
    )
    sizes, candidate_pairs, resolved = (
        broadcast(distinct.sparkSession.createDataFrame(table)) for table in tables
    )

    block = pmod(xxhash64("node"), col("n_blocks"))
    blocks = (
        assigned.join(sizes, ["dim", "cell"])
        .withColumn("block", block)
        .groupBy("dim", "cell", "block")
    )
    trees = stage(
        blocks.applyInArrow(lambda rows: _build_block_tree(rows, reach), _TREE_SCHEMA),
        "cover-trees",
    )
    block_pairs = _replicate_for_block_pairs(trees, candidate_pairs).groupBy(
        "dim", "left", "right"
    )
    block_links = block_pairs.applyInArrow(
        lambda pair: _traverse(pair, min_cosine), _LINK_RESULT_SCHEMA
    )
    n_other_links = col("n_links") - col("links_itself") * col("weight")
    return block_links.union(
        assigned.join(resolved, ["dim", "cell"]).select("node", "other", n_other_links)
    )


def _fit_partitioners(
    vectors: DataFrame, reach: float, block_rows: int, sample_rows: int
) -> _PartitionersByDim:
    """Fit one partitioner per dimension on a sample, with an expected cell size of at least an eighth of a block."""
    sample = vectors.orderBy(xxhash64("embedding")).limit(sample_rows).toArrow()
    min_points = max(
        2, math.ceil(len(sample) * block_rows / 8 / max(1, vectors.count()))
    )
    return _PartitionersByDim(
        {
            dim: CoverTreePartitioner(
                _l2_normalise(_to_scaled_matrix(group)), reach, min_points
            )
            for dim, group in _group_by_dim(sample)
        }
    )


def _assign_cells(vectors: DataFrame, partitioners: _PartitionersByDim) -> DataFrame:
    """Add each vector's `cell` and its `distance` from that cell's centre."""
    broadcast_partitioners = vectors.sparkSession.sparkContext.broadcast(partitioners)

    def assign_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dim, group in (item for batch in batches for item in _group_by_dim(batch)):
            points = _l2_normalise(_to_scaled_matrix(group))
            partitioner = broadcast_partitioners.value[dim]
            cells = partitioner.cells_of(points)
            distances = np.linalg.norm(points - partitioner.centres[cells], axis=1)
            yield group.append_column("cell", pa.array(cells)).append_column(
                "distance", pa.array(distances)
            )

    return vectors.mapInArrow(
        assign_batches, f"{vectors.schema.toDDL()}, cell bigint, distance double"
    )


def _pair_cells(
    cells: pa.Table, partitioners: _PartitionersByDim, reach: float
) -> tuple[pa.Table, pa.Table]:
    """Return the cell pairs that need vector comparisons, and the per-cell links resolved by distance bounds alone."""
    candidate_pairs, resolved = [], []
    for dim, group in _group_by_dim(cells):
        cell, n_blocks, radius = (
            group[name].to_numpy() for name in ("cell", "n_blocks", "radius")
        )
        centres = partitioners[dim].centres[cell]
        weight = group["weight"].to_numpy()
        tree = CoverTree(centres, build_cover_paths(centres, reach), reach, radius)
        roots, (n_links, has_self_link) = np.arange(len(cell)), np.zeros(
            (2, len(cell)), np.int64
        )
        for rows, columns, is_close in tree.close_pairs(tree):
            for idx, neighbours in zip(rows, map(columns.compress, is_close)):
                max_dist = np.linalg.norm(
                    centres[neighbours] - centres[idx], axis=1
                ) + (radius[neighbours] + radius[idx])
                linked, candidates = (
                    neighbours[max_dist <= reach - TOLERANCE],
                    neighbours[max_dist > reach - TOLERANCE],
                )
                n_links[idx], has_self_link[idx] = weight[linked].sum(), idx in linked
                union_sets(roots, np.full_like(linked, idx), linked)
                candidate_pairs += [
                    (dim, cell[idx], n_blocks[idx], cell[i], n_blocks[i])
                    for i in candidates[candidates >= idx]
                ]
        root_nodes = group["node"].to_numpy()[roots]
        resolved += [
            (dim, cell[i], root_nodes[i], n_links[i], has_self_link[i])
            for i in np.flatnonzero(n_links)
        ]
    return _table(candidate_pairs, _PAIR_COLUMNS), _table(
        resolved, _RESOLVED_LINK_COLUMNS
    )


def _replicate_for_block_pairs(
    trees: DataFrame, candidate_pairs: DataFrame
) -> DataFrame:
    """Replicate each block's tree once for every (`left`, `right`) block pair that it belongs to."""
    swapped = candidate_pairs.filter("cell != partner").toDF(
        "dim", "partner", "partner_blocks", "cell", "n_blocks"
    )
    paired = trees.join(
        broadcast(candidate_pairs.unionByName(swapped)), ["dim", "cell"]
    )
    paired = paired.withColumn("partner_block", explode(indices(col("partner_blocks"))))
    block_keys = array("cell", "block"), array("partner", "partner_block")
    return paired.select(
        "dim",
        least(*block_keys).alias("left"),
        greatest(*block_keys).alias("right"),
        "tree",
    )


def _build_block_tree(block: pa.Table, reach: float) -> pa.Table:
    vectors = _to_scaled_matrix(block)
    paths = build_cover_paths(_l2_normalise(vectors), reach)
    vectors_f32 = vectors.astype(np.float32)
    matrices = {
        "vector": vectors_f32 if np.array_equal(vectors_f32, vectors) else vectors,
        "path": paths.T,
    }
    columns = {name: block[name].combine_chunks() for name in ("node", "weight")}
    columns |= {
        name: pa.FixedSizeListArray.from_arrays(rows.ravel(), rows.shape[1])
        for name, rows in matrices.items()
    }
    return block.select(["dim", "cell", "block"])[:1].append_column(
        "tree", [[serialize_batch(pa.record_batch(columns))]]
    )


def _traverse(pair: pa.Table, min_cosine: float) -> pa.Table:
    """Find the links between two blocks, or within a single block."""
    blocks = [deserialize_batch(tree) for tree in pair["tree"].to_pylist()]
    vectors = [_rows(block["vector"]).astype(np.float64) for block in blocks]
    norms = [np.linalg.norm(matrix, axis=1) for matrix in vectors]
    trees = [
        CoverTree(
            _l2_normalise(matrix),
            _rows(block["path"]).T,
            _cosine_to_distance(min_cosine),
        )
        for matrix, block in zip(vectors, blocks)
    ]
    nodes, weights = (
        np.concatenate([block[name].to_numpy() for block in blocks])
        for name in ("node", "weight")
    )
    roots = np.arange(len(nodes))
    n_links = np.zeros(len(nodes), np.int64)
    for left, right, _ in trees[0].close_pairs(trees[-1]):
        links = (
            vectors[0][left]
            @ vectors[-1][right].T
            / np.outer(norms[0][left], norms[-1][right])
            >= min_cosine
        )
        right = right + len(nodes) - len(blocks[-1])
        links &= left[:, None] < right
        n_links[left] += links @ weights[right]
        n_links[right] += weights[left] @ links
        row, column = np.nonzero(links & (roots[left, None] != roots[right]))
        union_sets(roots, left[row], right[column])
    return pa.table({"node": nodes, "other": nodes[roots], "n_links": n_links}).filter(
        n_links > 0
    )


def _cosine_to_distance(min_cosine: float) -> float:
    """Convert a cosine similarity to the Euclidean distance between unit vectors."""
    return math.sqrt(2 - 2 * min_cosine)


def _group_by_dim(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, pa.Table | pa.RecordBatch]]:
    return (
        (dim, rows.filter(pc.equal(rows["dim"], dim)))
        for dim in rows["dim"].unique().to_pylist()
    )


def _rows(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def _to_scaled_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the embeddings, each scaled losslessly by a power of two to avoid overflow and underflow when squared."""
    vectors = _rows(rows["embedding"])
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _table(rows: list, names: tuple[str, ...]) -> pa.Table:
    return pa.table(
        dict(zip(names, np.array(rows, np.int64).reshape(-1, len(names)).T))
    )
