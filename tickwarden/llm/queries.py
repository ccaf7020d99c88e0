"""Queries that run the corpus operators on a data directory with production settings.

Large outputs such as token IDs are reduced to digests so that results can be compared across runs or systems.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    crc32,
    flatten,
    format_string,
    length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tickwarden.llm import bpe, chat, packing, toxicity
from tickwarden.llm.corpus import read_corpus_table
from tickwarden.llm.embedding_dedup import find_similar_vectors
from tickwarden.llm.exact_dedup import find_exact_duplicates
from tickwarden.llm.jaccard_join import find_near_duplicates
from tickwarden.llm.line_dedup import remove_repeated_lines
from tickwarden.llm.pii_patterns import PII_KINDS
from tickwarden.llm.sanitisation import find_personal_data
from tickwarden.llm.span_labels import derive_span_labels
from tickwarden.llm.tokenizer import resolve_tokenizer_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def get_reference_sql(name: str) -> str:
    """Return the DuckDB reference SQL for the named query. It expects views named after the tables."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace differences."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents")).drop(
        "recipe", "doc_key"
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbor count and connected component at cosine similarity >= 0.95."""
    return find_similar_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the three-line windows that appear earlier in the corpus."""
    deduplicated = remove_repeated_lines(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.withColumn("removed", _listed(col("removed"), "start", "end"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents")).drop(
        "kept", "doc_key"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, a digest of those spans, and all spans to mask."""

    def filter_spans_by_kind(*kind_names: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kind_names))

    kind_names = [kind.name for kind in PII_KINDS]
    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans_by_kind(name)).cast("bigint").alias(f"n_{name}")
            for name in kind_names
        ),
        sha2(
            _listed(filter_spans_by_kind(*kind_names), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _listed(col("spans"), "kind", "start", "end").alias("spans"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2048-token sequences."""
    return packing_manifest(read_corpus_table(spark, data_dir, "documents"))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the packed document pieces, with checksums in place of token IDs to avoid shuffling tokens."""
    pieces = packing.tokenize_and_split(docs, resolve_tokenizer_path(WORD_TOKENIZER))
    return packing.pack_pieces(packing.with_checksums(pieces).drop("ids"))


def training_sequences(docs: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the token IDs of each sequence in the documents' `packing_manifest`."""
    pieces = packing.tokenize_and_split(docs, resolve_tokenizer_path(WORD_TOKENIZER))
    return packing.assemble_sequences(packing.restore_ids(manifest, pieces))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction and toxic spans, and whether it is in the holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, toxicity_model(spark, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        _listed(col("spans"), "start", "end").alias("spans"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the labeled documents in `data_dir`, holding out 25% for evaluation."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return toxicity.fit_toxicity(
        derive_span_labels(docs, labels.filter(~_is_held_out()))
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token IDs and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return bpe.encode_documents(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), with_decoded=True
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def conversation_digests(events: DataFrame) -> DataFrame:
    """Format an event log, parse it back, and return digests of each conversation's turns and loss-span text.

    Partial SHA-256 digests cannot be merged, so unlike formatting, this check collects each conversation into one row.
    """
    turns = transform(
        chat.parse_turns(col("text")),
        lambda x: format_string("%s\n%s\n", x["role"], x["text"]),
    )
    parsed_parts = chat.format_conversations(events).select(
        "conv_id",
        struct(
            col("part").isNull().alias("is_last"),
            "part",
            turns.alias("turns"),
            chat.extract_loss_text(col("text"), col("loss_spans")).alias("learnt"),
        ).alias("part"),
        length("text").alias("n_chars"),
    )
    conversations = parsed_parts.groupBy("conv_id").agg(
        sort_array(collect_list("part")).alias("parts"),
        F.sum("n_chars").alias("formatted_chars"),
    )
    all_turns = flatten("parts.turns")
    loss_text = concat_ws("", "parts.learnt")
    return conversations.select(
        "conv_id",
        size(all_turns).cast("bigint").alias("n_turns"),
        sha2(concat_ws("", all_turns), 256).alias("turns_sha256"),
        length(loss_text).cast("bigint").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def _listed(spans: Column, *fields: str) -> Column:
    return concat_ws(
        ",",
        transform(
            spans, lambda span: concat_ws(":", *(span[field] for field in fields))
        ),
    )
