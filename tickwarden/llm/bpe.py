"""Byte-pair encoding and decoding of documents of any length, by tree concatenation.

Long texts are split into the leaves of a binary tree, ignoring token boundaries. Leaves are encoded in parallel and
siblings are merged level by level. Tokens next to a split may be wrong, so a window around it is re-encoded, doubling
in size until it matches both sides at boundaries no token can span. The result equals encoding the unsplit text.
"""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    format_string,
    length,
    log2,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    shiftright,
)

from tickwarden.llm.corpus import select_texts
from tickwarden.llm.text_bytes import split_batches_by_size, lengths_to_offsets
from tickwarden.llm.tokenizer import (
    ENCODING_BATCH_BYTES,
    BulkTokenizer,
    broadcast_tokenizer,
)
from tickwarden.storage.scratch import stage

_NODE_SCHEMA = "doc_id bigint, serial bigint, node int, ids array<int>"
_INITIAL_WINDOW_TOKENS = 16
_MAX_IDS_PER_BATCH = 1 << 20
# Matches boundaries where the text on each side is encoded independently: whitespace after non-whitespace, or
# punctuation after a digit or a Latin, hiragana or common Chinese character. Bytes of a truncated UTF-8
# character are decoded as lone surrogates.
_SAFE_BOUNDARY_PATTERN = re.compile(
    "(?<=[^\\s\udc80-\udcff])(?=[ \t\r\n])|(?<=[0-9A-Za-zぁ-ゖ一-龥])(?=[.,;:!?/+。、，])"
)


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    leaf_chars: int = 32_768,
    with_decoded: bool = False,
) -> DataFrame:
    """Return `doc_id` and the token `ids` of the full text for each input row, without adding special tokens.

    Texts of up to `leaf_chars` characters are encoded map-side; only longer ones are shuffled.
    `with_decoded` adds a `decoded` column matching `decode_documents`, without a second round trip to Python.

    Null and empty texts produce no tokens. `doc_id` is only passed through, so it may be null or duplicated.
    """
    if leaf_chars < 1:
        raise ValueError("a leaf needs at least one character")
    tokenizer = _broadcast_lossless_tokenizer(docs, tokenizer_path)
    schema = "doc_id bigint, ids array<int>" + ", decoded string" * with_decoded

    def build_output_batch(doc_ids: pa.Array, ids: pa.ListArray) -> pa.RecordBatch:
        extra_columns = {"decoded": tokenizer.value.decode(ids)} if with_decoded else {}
        return pa.record_batch({"doc_id": doc_ids, "ids": ids, **extra_columns})

    def encode_short_texts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, ENCODING_BATCH_BYTES):
            yield build_output_batch(
                batch["doc_id"], tokenizer.value.encode(batch["text"])
            )

    def encode_leaves(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, ENCODING_BATCH_BYTES):
            yield batch.drop_columns("text").append_column(
                "ids", tokenizer.value.encode(batch["text"])
            )

    def merge_siblings(children: pa.Table) -> pa.Table:
        first, *rest = (
            child_ids.values.to_numpy() for child_ids in children.sort_by("node")["ids"]
        )
        ids = merge_token_ids(first, rest[0], tokenizer.value) if rest else first
        parent = pa.array([children["node"][0].as_py() // 2], pa.int32())
        merged_ids = pa.array([ids], pa.list_(pa.int32()))
        return pa.table(
            {
                "doc_id": children["doc_id"][:1],
                "serial": children["serial"][:1],
                "node": parent,
                "ids": merged_ids,
            }
        )

    def merge_root(children: pa.Table) -> pa.Table:
        root = merge_siblings(children)
        return pa.table(
            build_output_batch(
                root["doc_id"].combine_chunks(), root["ids"].combine_chunks()
            )
        )

    texts = select_texts(docs)
    leaves = stage(
        _leaves(texts.filter(length("text") > leaf_chars), leaf_chars), "text-leaves"
    )
    encoded = texts.filter(length("text") <= leaf_chars).mapInArrow(
        encode_short_texts, schema
    )
    merged = None
    for depth in range(leaves.agg(F.max("depth")).first()[0] or 0, 0, -1):
        repartitioned = (
            leaves.filter(col("depth") == depth)
            .drop("depth")
            .repartition("serial", "node")
        )
        nodes = repartitioned.mapInArrow(encode_leaves, _NODE_SCHEMA)
        siblings = (nodes if merged is None else nodes.union(merged)).groupBy(
            "serial", shiftright("node", 1)
        )
        merge_fn, merged_schema = (
            (merge_siblings, _NODE_SCHEMA) if depth > 1 else (merge_root, schema)
        )
        merged = siblings.applyInArrow(merge_fn, merged_schema)
    return encoded if merged is None else encoded.union(merged)


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each (doc_id, ids) row to (doc_id, text), including special tokens.

    A null list decodes to an empty string. Null and unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    tokenizer = _broadcast_lossless_tokenizer(encoded, tokenizer_path)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            step = max(
                1,
                len(batch)
                * _MAX_IDS_PER_BATCH
                // max(_MAX_IDS_PER_BATCH, len(batch["ids"].values)),
            )
            for chunk in (
                batch.slice(start, step) for start in range(0, len(batch), step)
            ):
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "text": tokenizer.value.decode(chunk["ids"]),
                    }
                )

    typed_df = encoded.select(
        col("doc_id").cast("bigint"), col("ids").cast("array<int>")
    )
    return typed_df.mapInArrow(decode, "doc_id bigint, text string")


def merge_token_ids(
    left: np.ndarray, right: np.ndarray, tokenizer: BulkTokenizer
) -> np.ndarray:
    """Merge the token IDs of two adjacent texts into the token IDs of their concatenation."""
    width = _INITIAL_WINDOW_TOKENS
    while True:
        start = _find_safe_boundary(
            left, max(0, len(left) - width), len(left), 0, tokenizer
        )
        end = _find_safe_boundary(
            right, 0, min(width, len(right)), len(right), tokenizer
        )
        if start is not None and end is not None:
            text = b"".join(
                tokenizer.spell(np.concatenate([left[start:], right[:end]]))
            ).decode()
            window = tokenizer.encode_text(text)
            if (start == 0 or window[0] == left[start]) and (
                end == len(right) or window[-1] == right[end - 1]
            ):
                return np.concatenate(
                    [left[:start], np.array(window, np.int32), right[end:]]
                )
        width *= 2


def _find_safe_boundary(
    ids: np.ndarray, start: int, end: int, outer_edge: int, tokenizer: BulkTokenizer
) -> int | None:
    """Return `outer_edge` if the window reaches it, else the token index of the nearest safe boundary, or None."""
    if outer_edge in (start, end):
        return outer_edge
    tokens = tokenizer.spell(ids[start:end])
    text = b"".join(tokens).decode(errors="surrogateescape")
    boundaries = [match.start() for match in _SAFE_BOUNDARY_PATTERN.finditer(text)]
    if not boundaries:
        return None
    byte_offset = len(
        text[: boundaries[-1 if outer_edge else 0]].encode(errors="surrogateescape")
    )
    return start + lengths_to_offsets([len(token) for token in tokens]).tolist().index(
        byte_offset
    )


def _broadcast_lossless_tokenizer(df: DataFrame, path: str) -> Broadcast:
    tokenizer = broadcast_tokenizer(df.sparkSession, path)
    if not tokenizer.value.is_lossless or any(
        map(_SAFE_BOUNDARY_PATTERN.search, tokenizer.value.special_tokens.values())
    ):
        raise ValueError(
            f"the tokens of {path} do not spell the text that they encode piece by piece"
        )
    return tokenizer


def _leaves(texts: DataFrame, leaf_chars: int) -> DataFrame:
    """Split each text into up to 2^`depth` leaves, keyed by a unique `serial` per text and a `node` index per leaf."""
    depth = ceil(log2(length("text") / leaf_chars)).cast("int")
    numbered = texts.select(
        "doc_id",
        monotonically_increasing_id().alias("serial"),
        depth.alias("depth"),
        "text",
    )
    pattern = format_string("(?s).{1,%d}+", ceil(length("text") / F.pow(2, "depth")))
    chunks = regexp_extract_all("text", pattern, 0)
    return numbered.select(
        "doc_id", "serial", "depth", posexplode(chunks).alias("node", "text")
    )
