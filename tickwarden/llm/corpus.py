"""Corpus table schemas, readers, session configuration and document keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, xxhash64

from tickwarden.operators.lookup import join_lookup
from tickwarden.settings import build_session, get_unset_defaults
from tickwarden.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<double>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
DOC_KEY_TYPE = "struct<unnamed: boolean, doc_id: bigint, text_hash: bigint>"
# Spark makes several off-heap copies of each batch sent to Python, and batches can reach 64 MB by default.
SMALL_ARROW_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}


def build_corpus_session(app_name: str) -> SparkSession:
    """Build a session with a byte limit on Arrow batches, since texts, unlike ticks, can be arbitrarily large."""
    return build_session(app_name, SMALL_ARROW_BATCHES)


def configure_arrow_batches(spark: SparkSession) -> None:
    """Apply `SMALL_ARROW_BATCHES` for the rest of the session, unless already set. Only entry points call this."""
    for name, value in get_unset_defaults(spark, SMALL_ARROW_BATCHES).items():
        spark.conf.set(name, value)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from `data_dir` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def doc_key() -> Column:
    """Build a non-null composite key that identifies documents even when IDs are null or duplicated.

    Keys sort by ID, nulls last. Only rows with the same ID and text share a key.
    """
    doc_id = col("doc_id").cast("bigint")
    fields = (
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )
    return struct(*fields).alias("doc_key")


def filter_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the documents marked as kept in `keep_flags` (doc_key, kept), preserving all columns.

    Rows with the same ID and text are deduplicated. Other texts are not shuffled, provided the dropped and
    duplicate keys are small enough to broadcast.
    """
    kept_counts = keep_flags.groupBy("doc_key").agg(count_if("kept").alias("n_kept"))
    keyed_docs = docs.select(doc_key(), struct("*").alias("row"))
    joined = join_lookup(
        keyed_docs, kept_counts.filter("n_kept != 1"), ["doc_key"], "left"
    )
    retained_docs = joined.filter("n_kept IS NULL")
    if not kept_counts.filter("n_kept > 1").isEmpty():
        retained_docs = retained_docs.unionByName(
            joined.filter("n_kept > 1").dropDuplicates(["doc_key"])
        )
    return retained_docs.select("row.*")
