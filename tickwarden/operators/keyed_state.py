"""Ordered, stateful stream processing in two phases, so that a hot key does not stall a micro-batch.

Each key's state is owned by a single task. First, the micro-batch is range-partitioned evenly on its
ordering columns, regardless of gaps in the ids, and each key's rows are split into chunks. All stateless
work runs in parallel to compact those chunks. The stateful task then processes only the compacted rows.
"""

import warnings
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from tickwarden import settings
from tickwarden.operators.arrow_batches import (
    split_by_key,
    append_columns,
    serialize_batch,
    deserialize_batch,
)
from tickwarden.operators.lookup import join_lookup

# Consecutive rows of one key -> (indices of the rows to keep, extra columns for the `UpdateFn`)
CompactFn = Callable[[pa.RecordBatch], tuple[np.ndarray, Mapping[str, Sequence]]]
# (the key's state or None, its compacted rows in order) -> (new state, indices of rows to emit, their new columns)
UpdateFn = Callable[
    [tuple | None, pa.RecordBatch], tuple[tuple, np.ndarray, Mapping[str, Sequence]]
]
# Row-wise transformation of raw rows into keyed rows. It must preserve their order and must not shuffle.
DecodeFn = Callable[[DataFrame], DataFrame]

# Skip compaction for chunks below this fraction of the maximum size, where the overhead outweighs the savings.
_COMPACTION_THRESHOLD = 0.01
# Try speculative compaction when regular compaction retains more than this fraction of a chunk.
_SPECULATION_THRESHOLD = 0.25


class SpeculationError(Exception):
    """Raised by an `UpdateFn` when its state contradicts the assumption used for speculative compaction."""


def stateful_scan(
    stream: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    compact_fn: CompactFn,
    update_fn: UpdateFn,
    *,
    added_fields: str,
    state_fields: str,
    start: DataFrame | None = None,
    guess: CompactFn | None = None,
    decode: DecodeFn | None = None,
    only: DataFrame | None = None,
) -> DataFrame:
    """Return the rows emitted by `update_fn`, with `added_fields` appended. Per-key state is checkpointed.

    Micro-batches must arrive in `order_cols` order. `start` is a stream of keys and their initial
    `state_fields`, and must arrive entirely in the first micro-batch. `guess` speculatively compacts the
    chunks that `compact_fn` cannot reduce enough; their original rows are shuffled with them as a
    compressed fallback, which is deserialized only on a `SpeculationError`. See `range_partition` for
    `decode`. `only` is a table of the keys to process and must not contain duplicates.
    """
    stream = range_partition(stream, keys, order_cols, decode)
    input_cols = stream.columns
    added_schema = StructType.fromDDL(added_fields)
    added_arrow_schema = to_arrow_schema(added_schema)
    state_names = StructType.fromDDL(state_fields).names

    def process_group(
        key: tuple, pdfs: Iterator[pd.DataFrame], group_state: GroupState
    ) -> Iterator[pd.DataFrame]:
        # Spark pads the output with all-null frames, which would trigger a pandas warning in every task.
        warnings.filterwarnings(
            "ignore", "The behavior of DataFrame concatenation", FutureWarning
        )
        state = group_state.getOption
        serialized_chunks = {}
        for pdf in pdfs:
            for row_index, (chunk_id, chunk, fallback) in enumerate(
                zip(pdf["_slab"], pdf["_rows"], pdf["_spare"])
            ):
                if chunk is not None:
                    serialized_chunks[chunk_id] = chunk, fallback
                elif state is None:
                    state = tuple(
                        pdf[name].iloc[row_index].tolist() for name in state_names
                    )
        for batch, fallback in _compact_chunks(
            map(serialized_chunks.pop, sorted(serialized_chunks)),
            input_cols,
            compact_fn,
        ):
            try:
                state, emit_indices, values = update_fn(state, batch)
            except SpeculationError:
                batch = _compact_batch(deserialize_batch(fallback), compact_fn)
                state, emit_indices, values = update_fn(state, batch)
            if len(emit_indices):
                output_batch = append_columns(
                    batch.select(input_cols).take(emit_indices),
                    added_arrow_schema,
                    values,
                )
                yield output_batch.to_pandas(integer_object_nulls=True)
        group_state.update(state)

    chunks_df = build_serialized_chunks(stream, keys, order_cols, compact_fn, guess)
    if only is not None:
        chunks_df = join_lookup(chunks_df, only.select(*keys), keys)
    if start is not None:
        chunks_df = chunks_df.unionByName(
            start.selectExpr(*keys, "0L AS _slab", *state_names),
            allowMissingColumns=True,
        )
    output_schema = StructType([*stream.schema, *added_schema]).toNullable()
    grouped = chunks_df.groupBy(*keys)
    return grouped.applyInPandasWithState(
        process_group,
        output_schema,
        state_fields,
        "append",
        GroupStateTimeout.NoTimeout,
    )


def range_partition(
    stream: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    decode: DecodeFn | None = None,
) -> DataFrame:
    """Range-partition the stream evenly, so that a key's rows in one partition all precede those in the next.

    Sampling the range boundaries takes an extra scan, so an expensive `decode` is applied after repartitioning.
    """
    return (
        decode(stream.repartitionByRange(*order_cols))
        if decode
        else stream.repartitionByRange(*keys, *order_cols)
    )


def build_serialized_chunks(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    compact_fn: CompactFn,
    guess: CompactFn | None = None,
) -> DataFrame:
    """Build the input to the stateful tasks, with one row per key and chunk id (`_slab`).

    `_rows` holds the serialized rows that remain. After speculative compaction, `_spare` holds the original chunk.
    """
    max_chunk_rows = settings.max_chunk_rows(partitioned_df.sparkSession)

    def serialize_chunk(chunk: pa.RecordBatch) -> tuple[bytes, bytes | None]:
        if len(chunk) < _COMPACTION_THRESHOLD * max_chunk_rows:
            return serialize_batch(chunk), None
        compacted = _compact_batch(chunk, compact_fn)
        speculative = (
            _compact_batch(chunk, guess)
            if guess and len(compacted) > _SPECULATION_THRESHOLD * len(chunk)
            else compacted
        )
        if len(speculative) < len(compacted) / 2:
            return serialize_batch(speculative), serialize_batch(
                chunk, compression="zstd"
            )
        return serialize_batch(compacted), None

    def serialize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            batch = pa.concat_batches(batches).sort_by(
                [(name, "ascending") for name in (*keys, *order_cols)]
            )
            chunks = [
                group.slice(offset, max_chunk_rows)
                for group in split_by_key(batch, keys)
                for offset in range(0, len(group), max_chunk_rows)
            ]
            chunk_keys = batch.select(keys).take(
                np.cumsum([len(chunk) for chunk in chunks]) - 1
            )
            chunk_ids = pa.array(
                (TaskContext.get().partitionId() << 32) + np.arange(len(chunks))
            )
            payloads, fallbacks = (
                pa.array(values, pa.binary())
                for values in zip(*map(serialize_chunk, chunks))
            )
            yield chunk_keys.append_column("_slab", chunk_ids).append_column(
                "_rows", payloads
            ).append_column("_spare", fallbacks)

    fields = [
        *(partitioned_df.schema[name] for name in keys),
        *StructType.fromDDL("_slab bigint, _rows binary, _spare binary"),
    ]
    return partitioned_df.mapInArrow(
        serialize_partition, StructType(fields).toNullable()
    )


def _compact_batch(batch: pa.RecordBatch, compact_fn: CompactFn) -> pa.RecordBatch:
    keep_indices, values = compact_fn(batch)
    return pa.record_batch(
        {**dict(zip(batch.schema.names, batch.take(keep_indices).columns)), **values}
    )


def _compact_chunks(
    serialized_chunks: Iterable[tuple[bytes, bytes | None]],
    input_cols: list[str],
    compact_fn: CompactFn,
) -> Iterator[tuple[pa.RecordBatch, bytes | None]]:
    """Yield each deserialized chunk with its fallback.

    Consecutive uncompacted chunks (those with only `input_cols`) are concatenated and compacted together.
    """
    chunks = (
        (deserialize_batch(payload), fallback)
        for payload, fallback in serialized_chunks
    )
    for is_uncompacted, group in groupby(
        chunks, key=lambda chunk: chunk[0].schema.names == input_cols
    ):
        yield from (
            [
                (
                    _compact_batch(
                        pa.concat_batches([batch for batch, _ in group]), compact_fn
                    ),
                    None,
                )
            ]
            if is_uncompacted
            else group
        )


def max_preceding_times(times: np.ndarray, previous_max: int | None) -> np.ndarray:
    """Return the maximum time before each row, including `previous_max`. A key's very first row gets its own time."""
    return np.maximum.accumulate(
        np.concatenate(
            [times[:1] if previous_max is None else [previous_max], times[:-1]]
        )
    )


def exceeds_gap(times: np.ndarray, previous_times: np.ndarray, gap: int) -> np.ndarray:
    """Return a mask of the `times` that exceed `previous_times` by more than `gap`, avoiding int64 overflow."""
    return times > np.minimum(previous_times, np.iinfo(np.int64).max - gap) + gap
