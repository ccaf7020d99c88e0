"""Pack tokenized documents into fixed-capacity training sequences with few splits and little padding.

Only the length histogram is collected to the driver. The resulting plan assigns a slot to the n-th piece of each
length, so pieces only need to be ranked within their length.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    format_string,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tickwarden.llm.corpus import select_texts
from tickwarden.llm.packing_plan import PackingPattern, plan_sequences
from tickwarden.llm.text_bytes import (
    split_batches_by_size,
    split_at_offsets,
    lengths_to_offsets,
    concat_ranges,
)
from tickwarden.llm.tokenizer import ENCODING_BATCH_BYTES, broadcast_tokenizer
from tickwarden.operators.lookup import join_lookup
from tickwarden.storage.scratch import stage

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "n_pieces",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, eos_token_id: int = 0
) -> DataFrame:
    """Tokenize each document, append `eos_token_id`, and split it every `capacity` tokens if it is too long.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`, and the token `ids` as
    unsigned little-endian 32-bit integers. Null or empty text yields one piece containing only the EOS token. Each
    row is treated as a separate document, even if its ID is null or duplicated.
    """
    if capacity < 1:
        raise ValueError("a sequence needs room for at least one token")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, ENCODING_BATCH_BYTES):
            encoded = tokenizer.value.encode(batch["text"])
            offsets = encoded.offsets.to_numpy().astype(np.int64)
            ids = np.insert(
                encoded.values.to_numpy(), offsets[1:], eos_token_id
            ).astype("<u4")
            doc_lengths = np.diff(offsets) + 1
            n_pieces = -(-doc_lengths // capacity)
            row_idx = np.repeat(np.arange(len(batch)), n_pieces)
            piece_idx = concat_ranges(0, n_pieces)
            lengths = np.minimum(capacity, doc_lengths[row_idx] - piece_idx * capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": lengths,
                    "ids": split_at_offsets(ids, lengths_to_offsets(lengths)).cast(
                        pa.binary()
                    ),
                }
            )

    return select_texts(docs).mapInArrow(tokenize_partition, _PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each (doc_id, piece, length, ...) row a `sequence_id` and `offset`, starting at 0 with no gaps.

    Existing `sequence_id` and `offset` columns are replaced, and all other columns are preserved. Pieces of equal
    length are assigned in ID order within each salt bucket, and duplicate rows each get their own slot. Raises
    ValueError if a length is null or outside the range 1 to `capacity`.
    """
    spark = pieces.sparkSession
    payload = pieces.drop("sequence_id", "offset")
    numbered = payload.select(
        "length",
        monotonically_increasing_id().alias("serial"),
        struct("*").alias("row"),
    )
    staged_pieces = stage(numbered, "pieces")

    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in (
        staged_pieces.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    ):
        if length is None:
            raise ValueError(f"{count} pieces have no length from 1 to {capacity}")
        histogram[length] = count
    slots = spark.createDataFrame(_build_slot_table(plan_sequences(histogram)))

    slot_idx = col("rank") - col("first_rank")
    candidates = _with_rank_per_length(staged_pieces, histogram).join(
        broadcast(slots), "length"
    )
    return candidates.filter((slot_idx >= 0) & (slot_idx < col("n_pieces"))).select(
        "row.*",
        (
            col("first_sequence") + call_function("div", slot_idx, col("per_sequence"))
        ).alias("sequence_id"),
        (col("first_offset") + slot_idx % col("per_sequence") * col("length")).alias(
            "offset"
        ),
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an `ids_crc32` checksum column that can replace a piece's `ids` during packing."""
    return pieces.withColumn("ids_crc32", crc32("ids"))


def restore_ids(manifest: DataFrame, pieces: DataFrame) -> DataFrame:
    """Join the token `ids` back onto a manifest that was packed with `ids_crc32` in their place.

    Rows with a null `doc_id` and duplicate rows are also matched, and other manifest columns are preserved.
    Evaluating `ids` raises an error if a row's piece is missing or has changed.
    """
    join_key = struct("doc_id", "piece", "length", "ids_crc32").alias("key")
    tokens = with_checksums(pieces).select(join_key, "ids").dropDuplicates(["key"])
    keyed_manifest = manifest.drop("ids").select(join_key, struct("*").alias("row"))
    ids = coalesce(
        "ids",
        raise_error(format_string("document %s is not as it was packed", "key.doc_id")),
    )
    return join_lookup(keyed_manifest, tokens, ["key"], "left").select(
        "row.*", ids.alias("ids")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per packed sequence: `sequence_id`, the concatenated `ids`, `doc_ids` and `lengths`."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _build_slot_table(plan: list[PackingPattern]) -> pa.Table:
    """Map each length in each pattern to a range of piece ranks. The table size is bounded by the capacity."""
    slots = []
    next_rank_by_length = {}
    first_sequence = 0
    for contents, repeats in plan:
        offset = 0
        for length, count in contents:
            slots.append(
                (
                    length,
                    next_rank_by_length.get(length, 0),
                    count * repeats,
                    count,
                    first_sequence,
                    offset,
                )
            )
            next_rank_by_length[length] = (
                next_rank_by_length.get(length, 0) + count * repeats
            )
            offset += count * length
        first_sequence += repeats
    return pa.table(
        dict(
            zip(
                _SLOT_COLUMNS,
                np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T,
            )
        )
    )


def _with_rank_per_length(pieces: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add each piece's zero-based `rank` among pieces of the same length.

    To avoid skew, frequent lengths are salted into buckets (`lane`) of up to about one average partition each, which
    are ranked independently. The total bucket count is at most the number of lengths plus the number of partitions.
    """
    n_partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = np.ceil(histogram * n_partitions / max(1, histogram.sum())).astype(
        np.int64
    )
    bucket_counts = pieces.sparkSession.createDataFrame(
        pa.table({"length": np.arange(len(histogram)), "n_lanes": n_buckets})
    )
    salted = pieces.join(broadcast(bucket_counts), "length").withColumn(
        "lane", pmod(xxhash64("serial"), col("n_lanes"))
    )
    n_preceding = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    bucket_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .select("length", "lane", n_preceding.alias("lane_start"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "lane").orderBy(
            "row.doc_id", "row.piece", "serial"
        )
    )
    return salted.join(broadcast(bucket_offsets), ["length", "lane"]).withColumn(
        "rank", col("lane_start") + rank_in_bucket - 1
    )
