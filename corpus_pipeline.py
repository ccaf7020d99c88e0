"""Pipeline that converts raw documents into packed training sequences.

Each stage is a function of (spark, docs, sf_dir) that processes the full output of the previous stage. All stages
except the last return only the `documents` columns. Empty input produces empty output. Null and empty texts pass
the filters, form a single group of exact duplicates, and are packed as a single EOS token. Both deduplication
stages collapse rows with the same id and text into one. Nulls in other columns are preserved.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when
from pyspark.sql.types import StructType

from tickwarden.llm import corpus, queries
from tickwarden.llm.exact_dedup import drop_exact_duplicates
from tickwarden.llm.jaccard_join import drop_near_duplicates
from tickwarden.llm.sanitisation import sanitise
from tickwarden.llm.toxicity import drop_toxic
from tickwarden.settings import configured, get_unset_defaults
from tickwarden.storage.scratch import new_scratch_path, scratch_scope


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score >= 0.3, using a model trained on the labelled documents in `sf_dir`."""
    corpus.configure_arrow_batches(spark)
    return drop_toxic(_document_columns(docs), queries.toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by whitespace-normalised text, keeping the smallest id in each group."""
    return drop_exact_duplicates(_document_columns(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard threshold 0.8 on five-word shingles), keeping the smallest id in each cluster."""
    corpus.configure_arrow_batches(spark)
    return drop_near_duplicates(_document_columns(docs))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and its disclosure phrases. Keep all documents and update `n_chars` where the text length changes."""
    masked_df = sanitise(
        _document_columns(docs).withColumn("old_length", length("text"))
    )
    n_chars = when(length("text") != col("old_length"), length("text")).otherwise(
        col("n_chars")
    )
    return masked_df.withColumn("n_chars", n_chars).drop("old_length")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the packing manifest, which maps each document chunk to its position in a 2048-token sequence."""
    corpus.configure_arrow_batches(spark)
    return queries.packing_manifest(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output.

    Each stage's output is written to Parquet and read back. It is stored at `<output_dir>/<stage>`, or in the
    application's shared scratch directory if `output_dir` is not set.
    """
    docs = corpus.read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        path = (
            f"{output_dir}/{stage_name}"
            if output_dir
            else new_scratch_path(spark, stage_name)
        )
        with scratch_scope(spark), configured(
            spark, get_unset_defaults(spark, corpus.SMALL_ARROW_BATCHES)
        ):
            stage_fn(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def write_sequences(spark: SparkSession, output_dir: str) -> None:
    """Write the training sequences of a completed run to `<output_dir>/sequences` as token ids."""
    docs, manifest = (
        spark.read.parquet(f"{output_dir}/{stage_name}")
        for stage_name, _ in STAGES[-2:]
    )
    with scratch_scope(spark), configured(
        spark, get_unset_defaults(spark, corpus.SMALL_ARROW_BATCHES)
    ):
        queries.training_sequences(docs, manifest).write.parquet(
            f"{output_dir}/sequences"
        )


def _document_columns(docs: DataFrame) -> DataFrame:
    return docs.to(StructType.fromDDL(corpus.SCHEMAS["documents"]))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, sanitise and pack a corpus."
    )
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output",
        help="a new folder for the result of each stage, and for the sequences",
    )
    arguments = parser.parse_args()
    session = corpus.build_corpus_session("corpus-pipeline")
    run(session, arguments.data, arguments.output)
    write_sequences(session, arguments.output)
