"""Exact deduplication using content-defined chunking, in pure Spark SQL.

Chunk boundaries depend on content, so identical passages produce identical chunks regardless of position. Each task's
distinct chunks are shuffled once to detect fingerprint collisions. After that, a document is represented by its chunk
signature (the `recipe` column): the ordered list of its chunk identifiers, about 1% of the document's size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    lit,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tickwarden.llm.corpus import doc_key, filter_kept_documents, text_or_empty
from tickwarden.llm.expressions import bind, indices
from tickwarden.operators.lookup import join_lookup
from tickwarden.storage.scratch import stage

# Matches any whitespace run except a single space, which is the most common case and needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*+|\x20[\x20\x09-\x0D]++"
# Matches a sentence, or up to 256 characters of a longer one.
_SEGMENT_PATTERN = r"[^.]{1,256}+\.?|\."


def find_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = 1024, fingerprint_bits: int = 64
) -> DataFrame:
    """Group documents whose texts are identical after collapsing each run of ASCII whitespace to a single space.

    Returns one row per input row: `doc_id`, `keep_id` (the smallest id in its group), `group_size`, `kept`,
    `text_sha256` of the normalised text, `recipe` (its chunk signature) and `doc_key`. `chunk_bytes` is the average
    chunk size. Groups are exact for any `fingerprint_bits`, because collisions are resolved by chunk content.

    Null and empty texts form one group. A row with a null id is kept only if every id in its group is null. Duplicate
    rows each count towards the group size and get the same result. If texts share an id and differ only in
    whitespace, only one is kept.
    """
    normalised = docs.select(
        doc_key(),
        regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " ").alias(
            "text"
        ),
    )
    signatures = stage(
        _build_chunk_signatures(normalised, chunk_bytes, fingerprint_bits), "recipes"
    )
    groups = signatures.groupBy("recipe").agg(
        F.min("doc_key").alias("keeper"), count("*").alias("group_size")
    )
    grouped = join_lookup(
        signatures,
        groups.filter("group_size > 1"),
        ["recipe"],
        "left",
        key_rows="group_size",
    )
    representative = coalesce("keeper", "doc_key")
    return grouped.select(
        "doc_key.doc_id",
        representative["doc_id"].alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (representative == col("doc_key")).alias("kept"),
        "text_sha256",
        "recipe",
        "doc_key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row per group found by `find_exact_duplicates`, with all columns unchanged."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def content_defined_chunks(text: Column, chunk_bytes: int) -> Column:
    """Split text into chunks at boundaries chosen by segment hash. Longer segments are more likely to end a chunk."""

    def build_chunks(segments: Column) -> Column:
        def is_boundary(i: Column) -> Column:
            is_hash_boundary = pmod(xxhash64(segments[i]), chunk_bytes) < octet_length(
                segments[i]
            )
            return is_hash_boundary | (i == size(segments) - 1)

        def concat_segments(boundaries: Column) -> Column:
            return transform(
                indices(size(boundaries) - 1),
                lambda k: concat_ws(
                    "",
                    F.slice(
                        segments, boundaries[k] + 2, boundaries[k + 1] - boundaries[k]
                    ),
                ),
            )

        return bind(
            array_prepend(F.filter(indices(size(segments)), is_boundary), -1),
            concat_segments,
        )

    return bind(regexp_extract_all(text, lit(_SEGMENT_PATTERN), 0), build_chunks)


def _build_chunk_signatures(
    texts: DataFrame, chunk_bytes: int, fingerprint_bits: int
) -> DataFrame:
    """Return each text's digest and signature: its chunk fingerprints, plus variant indices to resolve collisions."""

    def fingerprint(chunk: Column) -> Column:
        return shiftright(xxhash64(chunk), 64 - fingerprint_bits)

    chunks = content_defined_chunks(col("text"), chunk_bytes)
    doc_chunks = texts.select("doc_key", posexplode(chunks).alias("position", "chunk"))
    doc_chunks = doc_chunks.withColumn("fingerprint", fingerprint(col("chunk")))
    chunk_index = doc_chunks.groupBy("fingerprint").agg(
        sort_array(collect_set("chunk")).alias("contents")
    )
    collisions = stage(chunk_index.filter(size("contents") > 1), "chunk-collisions")

    signatures = texts.select(
        "doc_key",
        sha2("text", 256).alias("text_sha256"),
        transform(chunks, fingerprint).alias("fingerprints"),
    )
    if collisions.isEmpty():
        signatures = signatures.withColumn("variants", lit(None).cast("array<bigint>"))
    else:
        chunk_variant = struct(
            "position", array_position("contents", col("chunk")).alias("variant")
        )
        collisions_by_doc = join_lookup(
            doc_chunks, collisions, ["fingerprint"]
        ).groupBy("doc_key")
        variants = collisions_by_doc.agg(
            sort_array(collect_set(chunk_variant))["variant"].alias("variants")
        )
        signatures = join_lookup(signatures, variants, ["doc_key"], "left")
    return signatures.select(
        "doc_key", "text_sha256", struct("fingerprints", "variants").alias("recipe")
    )
