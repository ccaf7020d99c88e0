"""Small helpers for the Arrow batches that tasks work on."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_by_key(
    batch: pa.RecordBatch, columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Slice a sorted batch wherever one of the columns, which hold no nulls, changes."""
    changes = np.zeros(len(batch) - 1, dtype=bool)
    for name in columns:
        changes |= pc.not_equal(batch[name][1:], batch[name][:-1]).to_numpy(
            zero_copy_only=False
        )
    for begin, end in pairwise([0, *(np.flatnonzero(changes) + 1), len(batch)]):
        yield batch.slice(begin, end - begin)


def append_columns(
    batch: pa.RecordBatch, added: pa.Schema, values: Mapping[str, Sequence]
) -> pa.RecordBatch:
    """The batch with the `added` columns; those that `values` lacks are null."""
    columns = [
        (
            pa.array(values[field.name], field.type)
            if field.name in values
            else pa.nulls(len(batch), field.type)
        )
        for field in added
    ]
    return pa.record_batch(
        [*batch.columns, *columns], names=[*batch.schema.names, *added.names]
    )


def to_numpy_arrays(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """The named columns as NumPy arrays that may be changed."""
    return [batch[name].to_numpy(zero_copy_only=False, writable=True) for name in names]


def serialize_batch(batch: pa.RecordBatch, compression: str | None = None) -> bytes:
    """The batch as a single value, in Arrow's stream format."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression=compression)
    ) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def deserialize_batch(packed: bytes) -> pa.RecordBatch:
    """The batch that `pack` was given."""
    return pa.ipc.open_stream(packed).read_next_batch()
