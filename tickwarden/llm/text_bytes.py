"""Helpers for vectorised word splitting and hashing over texts stored as flat NumPy arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays can take up to 50 times the size of the input text.
_MAX_BATCH_BYTES = 1 << 20
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = _MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices with at most `max_bytes` of `text`, not counting each slice's last row."""
    for batch in filter(len, batches):
        starts = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(starts // max_bytes)) + 1), len(batch)]
        ):
            yield batch.slice(start, end - start)
    # Python workers are reused across tasks and would otherwise retain the freed memory while idle.
    pa.default_memory_pool().release_unused()


def repair_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8, which Spark strings can contain, with U+FFFD. `texts` must not contain nulls."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [
                text.decode(errors="replace")
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        )
    return texts


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the n + 1 offsets that delimit its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(
    data: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType = pa.large_binary()
) -> pa.Array:
    """Split `data` at element offsets into a zero-copy Arrow array of type `large_binary` or `large_string`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(arrow_type, len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert n lengths to n + 1 offsets: their cumulative sum with a leading zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_first = np.ones(len(values), dtype=bool)
    is_first[1:] = values[1:] != values[:-1]
    return is_first


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Words:
    """Words (maximal runs of word bytes) in an array of texts. Text `i` contains words `offsets[i]:offsets[i + 1]`."""

    def __init__(self, texts: pa.Array, is_word_byte: np.ndarray):
        self._data, self._text_starts = flatten_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        boundaries = np.flatnonzero(np.diff(is_word_byte[self._data], prepend=False))
        self.starts = boundaries[::2]
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.offsets = np.searchsorted(self.starts, self._text_starts)
        padded = np.concatenate([self._data, np.zeros(8, np.uint8)])
        self._eight_bytes_at = np.ndarray(len(self._data), "<u8", padded, strides=(1,))

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a little-endian integer."""
        return self._load(self.starts, self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = mix64(self.heads() + self.lengths.astype(np.uint64) * _GOLDEN_RATIO)
        long_word_idx = np.flatnonzero(self.lengths > 8)
        n_extra_chunks = (self.lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
        chunks = self._load(
            self.starts[word_idx] + chunk_offsets,
            self.lengths[word_idx] - chunk_offsets,
        ) ^ mix64(chunk_offsets.astype(np.uint64))
        hashes[long_word_idx] += np.add.reduceat(
            mix64(chunks), lengths_to_offsets(n_extra_chunks)[:-1]
        )
        return hashes

    def code_points(
        self, byte_positions: np.ndarray, text_idx: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions in the flat buffer to code point offsets within their respective texts."""
        continuations = np.flatnonzero(self._data & 0xC0 == 0x80)
        text_starts = self._text_starts[text_idx]
        n_continuations = np.searchsorted(
            continuations, byte_positions
        ) - np.searchsorted(continuations, text_starts)
        return byte_positions - text_starts - n_continuations

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._eight_bytes_at[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
