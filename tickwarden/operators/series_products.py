"""Pairwise statistics between the codes' time series, using a tiled matrix product instead of a self-join.

A self-join on the time slot would emit a row for every pair of codes in every slot. Instead, each
task multiplies two tiles of the code-by-slot matrix, one span of slots at a time, and emits only the
final totals, so code pairs are never shuffled. Codes with similar start times share a tile, and two
tiles are paired only for the spans in which they have a slot in common.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    size,
    spark_partition_id,
    struct,
)

from tickwarden.functions.numbers import floor_div
from tickwarden.operators.arrow_batches import split_by_key
from tickwarden.storage.scratch import stage

SLOTS_PER_SPAN = 2_048
CODES_PER_TILE = 128

# Code-by-code matrices keyed by column name. `shared` counts the slots in which both codes have a value.
Totals = dict[str, np.ndarray]
# (running totals, two code-by-slot matrices with NaN for missing values) -> updated totals for the extra fields
FoldFn = Callable[[Totals, np.ndarray, np.ndarray], Totals]


def compute_pairwise_totals(
    df: DataFrame,
    pair_filter: Callable[[Totals], np.ndarray],
    fold_fn: FoldFn | None = None,
    fields: tuple[str, ...] = (),
    codes_per_tile: int = CODES_PER_TILE,
) -> DataFrame:
    """Compute pairwise totals for the series in `df`, which has one `value` per `code` and integer `slot`.

    Returns `code_a` < `code_b`, their slot counts `slots_a` and `slots_b`, `shared`, and the double columns
    named in `fields`, which `fold_fn` computes and which must be symmetric in the two codes. Only pairs
    that share a slot and pass `pair_filter` are returned; the filter sees each tile's codes in byte order.
    """

    def multiply_tiles(
        chunks: Iterator[pa.RecordBatch], low: int, high: int
    ) -> pa.RecordBatch:
        totals, members = {}, {low: {}, high: {}}
        for _, batches in groupby(chunks, key=lambda chunk: chunk["span"][0]):
            span = pa.Table.from_batches(batches)
            left, right = (
                _to_dense_matrix(span.filter(pc.field("tile") == tile), members[tile])
                for tile in (low, high)
            )
            common_slots = ~np.isnan(left).all(axis=0) & ~np.isnan(right).all(axis=0)
            left = left[:, common_slots]
            right = right[:, common_slots]
            shared_counts = (
                np.isfinite(left).astype(np.float32)
                @ np.isfinite(right).astype(np.float32).T
            )
            totals |= fold_fn(totals, left, right) if fold_fn else {}
            totals["shared"] = totals.get("shared", 0) + shared_counts.astype(np.int64)

        (codes_a, slots_a), (codes_b, slots_b) = map(
            _order_members_by_position,
            (members[low], members[high]),
            totals["shared"].shape,
        )
        if low == high:
            np.fill_diagonal(totals["shared"], 0)
        pair_mask = pair_filter(
            totals | {"slots_a": slots_a[:, None], "slots_b": slots_b}
        ) & (totals["shared"] > 0)
        a, b = np.nonzero(
            np.triu(pair_mask | pair_mask.T) if low == high else pair_mask
        )
        columns = {
            "code_a": codes_a.take(a),
            "code_b": codes_b.take(b),
            "slots_a": slots_a[a],
            "slots_b": slots_b[b],
        }
        return pa.record_batch(
            columns | {name: totals[name][a, b] for name in ("shared", *fields)}
        )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in split_by_key(batch, ["low", "high", "span"])
        )
        for tile_pair, group in groupby(
            chunks,
            key=lambda chunk: (chunk["low"][0].as_py(), chunk["high"][0].as_py()),
        ):
            yield multiply_tiles(group, *tile_pair)

    series = stage(_build_tiled_series(df, codes_per_tile), "tiled-series")
    tile_cols = {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
    paired_series = series.join(find_tile_pairs(series), ["span", "tile"]).withColumns(
        tile_cols
    )
    schema = [
        "code_a string, code_b string, slots_a bigint, slots_b bigint, shared bigint"
    ]
    pairs = paired_series.repartition(*tile_cols).sortWithinPartitions(
        *tile_cols, "span"
    )
    pairs = pairs.mapInArrow(
        process_partition, ", ".join([*schema, *(f"{name} double" for name in fields)])
    )
    structs = [
        struct(col(f"code_{side}").alias("code"), col(f"slots_{side}").alias("slots"))
        for side in "ab"
    ]
    sorted_pair = {"a": least(*structs), "b": greatest(*structs)}
    return pairs.withColumns(
        {
            f"{name}_{side}": sorted_pair[side][name]
            for side in "ab"
            for name in ("code", "slots")
        }
    )


def find_tile_pairs(series: DataFrame) -> DataFrame:
    """For each `span` and `tile`, return every `partner` tile with overlapping `offsets`, including the tile itself."""
    offsets_df = series.select("span", "tile", explode("offsets").alias("offset"))
    offsets_df = offsets_df.groupBy("span", "tile").agg(
        collect_set("offset").alias("offsets")
    )
    candidate_pairs = offsets_df.join(
        offsets_df.toDF("span", "partner", "partner_offsets"), "span"
    )
    return candidate_pairs.filter(arrays_overlap("offsets", "partner_offsets")).select(
        "span", "tile", "partner"
    )


def _build_tiled_series(df: DataFrame, codes_per_tile: int) -> DataFrame:
    """Return one row per code and span, with the code's `tile`, position (`place`), `tile_size` and total `slots`."""
    point = struct(pmod("slot", lit(SLOTS_PER_SPAN)).alias("offset"), "value")
    series = (
        df.groupBy("code", floor_div("slot", SLOTS_PER_SPAN).alias("span"))
        .agg(collect_list(point).alias("points"), F.min("slot").alias("first_slot"))
        .selectExpr(
            "code",
            "span",
            "first_slot",
            "points.offset AS offsets",
            "points.value AS values",
        )
    )
    series = stage(series, "series")
    codes = series.groupBy("code").agg(
        F.min("first_slot").alias("first_slot"), F.sum(size("offsets")).alias("slots")
    )
    partitioned_df = codes.repartitionByRange(
        max(1, math.ceil(codes.count() / codes_per_tile)), "first_slot", "code"
    )
    window = Window.partitionBy("tile")
    position_cols = {
        "place": row_number().over(window.orderBy("code")) - 1,
        "tile_size": count("*").over(window),
    }
    tiled_df = partitioned_df.withColumn("tile", spark_partition_id()).withColumns(
        position_cols
    )
    return series.drop("first_slot").join(tiled_df.drop("first_slot"), "code")


def _to_dense_matrix(
    series: pa.Table, members: dict[int, tuple[str, int]]
) -> np.ndarray:
    """Build one tile's matrix for one span, and record its codes and their slot counts in `members` by position."""
    positions, codes, slot_counts = (
        series[name].to_pylist() for name in ("place", "code", "slots")
    )
    members.update(zip(positions, zip(codes, slot_counts)))
    matrix = np.full((series["tile_size"][0].as_py(), SLOTS_PER_SPAN), np.nan)
    offsets, values = (
        pc.list_flatten(series[name]).to_numpy() for name in ("offsets", "values")
    )
    matrix[np.repeat(positions, pc.list_value_length(series["offsets"])), offsets] = (
        values
    )
    return matrix


def _order_members_by_position(
    members: dict[int, tuple[str, int]], tile_size: int
) -> tuple[pa.Array, np.ndarray]:
    codes, slot_counts = zip(
        *(members.get(position, (None, 1)) for position in range(tile_size))
    )
    return pa.array(codes, pa.string()), np.array(slot_counts)
