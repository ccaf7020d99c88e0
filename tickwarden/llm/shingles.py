"""Build word shingle sets, with a lossless prefilter for the many documents that cannot have a near-duplicate.

A document can reach Jaccard similarity t only if at least that fraction of its shingles occurs in other documents.
Counting shared shingles takes one shuffle of 7 to 34 bytes per shingle before compression: the larger the corpus,
the fewer of a batch's shingles are packed into each bucket row. All approximations can only overcount, so there are
no false negatives.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, octet_length, xxhash64

from tickwarden.llm.corpus import DOC_KEY_TYPE, doc_key, text_or_empty
from tickwarden.llm.text_bytes import (
    Words,
    split_batches_by_size,
    split_at_offsets,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
)
from tickwarden.operators.lookup import join_lookup

_IS_WORD_BYTE = ~np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_POSITION_FACTOR = np.uint64(0xD1342543DE82EF95)
# Each bucket is counted in a single task's memory; the shingles for this much text take about 50 MB.
_TEXT_BYTES_PER_BUCKET = 8 << 20
_MIN_BUCKETS = 128
_POSTINGS_SCHEMA = "bucket bigint, owners binary, counts binary, fingerprints binary"


def build_shingle_sets(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return `doc_key` and shingle set `size` per document, plus `shingles` and `digest` for near-duplicate candidates.

    Shingles are sorted 64-bit hashes, and equal digests mean equal sets.
    """
    owner = coalesce(col("doc_id").cast("bigint"), xxhash64(text_or_empty()))
    texts = docs.select(owner.alias("owner"), doc_key(), text_or_empty().alias("text"))

    def compute_shingle_sets(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            shingles, sizes = hash_shingles(batch["text"], width)
            n_shared = batch["n_shared"].fill_null(0).to_numpy()
            is_candidate = (sizes > 0) & (
                n_shared * threshold.denominator >= sizes * threshold.numerator
            )
            shingles, offsets = shingles[np.repeat(is_candidate, sizes)].view(
                np.int64
            ), lengths_to_offsets(sizes * is_candidate)
            digests = [
                hashlib.sha256(shingles[a:b]).digest()[:16] if b > a else None
                for a, b in pairwise(offsets)
            ]
            yield pa.record_batch(
                {
                    "doc_key": batch["doc_key"],
                    "size": sizes,
                    "digest": pa.array(digests, pa.binary()),
                    "shingles": pa.ListArray.from_arrays(offsets, shingles),
                }
            )

    with_counts = join_lookup(
        texts, _count_shared_shingles(texts.drop("doc_key"), width), ["owner"], "left"
    )
    return with_counts.mapInArrow(
        compute_shingle_sets,
        f"doc_key {DOC_KEY_TYPE}, size bigint, digest binary, shingles array<bigint>",
    )


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, and the number of hashes per text.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than `width` words
    produces a single shingle containing all of them.
    """
    words = Words(pc.ascii_lower(texts), _IS_WORD_BYTE)
    n_words = np.diff(words.offsets)
    starts = words.offsets[:-1] + width * np.arange(len(texts))
    padded = np.zeros(words.offsets[-1] + width * (len(texts) + 1), np.uint64)
    padded[concat_ranges(starts, n_words)] = words.hashes()
    window_hashes = padded[:-width].copy()
    for position in range(1, width):
        window_hashes *= _POSITION_FACTOR
        window_hashes += padded[position : position - width]

    counts = np.where(n_words > 0, np.maximum(1, n_words - width + 1), 0)
    shingles = mix64(window_hashes[concat_ranges(starts, counts)])
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = mark_run_starts(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], np.diff(lengths_to_offsets(is_first)[offsets])


def _count_shared_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Return `n_shared` per `owner`: an upper bound on the number of its shingles that also occur in another row."""
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets = max(_MIN_BUCKETS, math.ceil(text_bytes / _TEXT_BYTES_PER_BUCKET))

    def emit_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            yield from _build_postings(batch, width, n_buckets)

    # Postings depend on which rows share a batch, so sort the input to keep task retries deterministic.
    buckets = (
        texts.sortWithinPartitions("owner", "text")
        .mapInArrow(emit_postings, _POSTINGS_SCHEMA)
        .groupBy("bucket")
    )
    partial_counts = buckets.applyInArrow(
        _count_shared_in_bucket, "owner bigint, n_shared bigint"
    )
    return partial_counts.groupBy("owner").agg(F.sum("n_shared").alias("n_shared"))


def _build_postings(
    batch: pa.RecordBatch, width: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per bucket with the batch's distinct shingles as 32-bit fingerprints, grouped by owner.

    A shingle repeated within the batch is emitted only once, under a sentinel owner with a negative count.
    The shared counts of its actual owners are pre-aggregated into a separate row with null fingerprints.
    """
    shingles, sizes = hash_shingles(batch["text"], width)
    owners = np.append(batch["owner"].to_numpy(), 0)
    sentinel_row = len(batch)
    order = np.argsort(shingles)
    shingles = shingles[order]
    rows = np.repeat(np.arange(len(batch)), sizes)[order]
    is_first = mark_run_starts(shingles)
    is_singleton = is_first & np.roll(is_first, -1)
    shared_counts = np.bincount(rows[~is_singleton], minlength=len(owners)).astype(
        np.int32
    )
    yield pa.record_batch(
        {
            "bucket": owners[:1] % n_buckets,
            "owners": [owners[shared_counts > 0].tobytes()],
            "counts": [shared_counts[shared_counts > 0].tobytes()],
            "fingerprints": pa.nulls(1, pa.binary()),
        }
    )

    shingles = shingles[is_first]
    rows = np.where(is_singleton, rows, sentinel_row)[is_first]
    run_keys = (shingles >> np.uint64(32)).astype(np.int64) % n_buckets * len(
        owners
    ) + rows
    order = np.argsort(run_keys)
    fingerprints = shingles[order].astype(np.uint32)
    run_starts = np.flatnonzero(mark_run_starts(run_keys[order]))
    buckets, rows = np.divmod(run_keys[order[run_starts]], len(owners))
    run_offsets = np.append(run_starts, len(fingerprints))
    counts = np.where(rows == sentinel_row, -1, 1) * np.diff(run_offsets)
    bucket_offsets = np.append(np.flatnonzero(mark_run_starts(buckets)), len(buckets))
    yield pa.record_batch(
        {
            "bucket": buckets[bucket_offsets[:-1]],
            "owners": split_at_offsets(owners[rows], bucket_offsets).cast(pa.binary()),
            "counts": split_at_offsets(counts.astype(np.int32), bucket_offsets).cast(
                pa.binary()
            ),
            "fingerprints": split_at_offsets(
                fingerprints, run_offsets[bucket_offsets]
            ).cast(pa.binary()),
        }
    )


def _count_shared_in_bucket(bucket: pa.Table) -> pa.Table:
    """Return partial `n_shared` counts per owner, from duplicate fingerprints in the bucket and pre-aggregated rows."""

    def unpack_column(table: pa.Table, name: str, dtype: type) -> np.ndarray:
        return flatten_bytes(table[name].combine_chunks())[0].view(dtype)

    preaggregated = bucket.filter(bucket["fingerprints"].is_null())
    postings = bucket.drop_null()
    fingerprints = unpack_column(postings, "fingerprints", np.uint32)
    counts = unpack_column(postings, "counts", np.int32)
    run_ids = np.repeat(np.arange(len(counts), dtype=np.uint64), np.abs(counts))
    entries = np.sort(fingerprints.astype(np.uint64) << np.uint64(32) | run_ids)
    is_first = mark_run_starts(entries >> np.uint64(32))
    shared_run_ids = entries[~(is_first & np.roll(is_first, -1))].astype(np.uint32)
    n_shared = np.bincount(shared_run_ids, minlength=len(counts)) * (counts > 0)
    owners = [
        unpack_column(postings, "owners", np.int64)[n_shared > 0],
        unpack_column(preaggregated, "owners", np.int64),
    ]
    partial_counts = [
        n_shared[n_shared > 0],
        unpack_column(preaggregated, "counts", np.int32),
    ]
    return pa.table(
        {
            "owner": np.concatenate(owners),
            "n_shared": np.concatenate(partial_counts, dtype=np.int64),
        }
    )
