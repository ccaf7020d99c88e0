"""Derive token-level training labels for a tagger from document-level labels.

A toxic feature is a word or prefix that is far more frequent in toxic documents than in clean ones. Features with a
high log-likelihood ratio (LLR) are selected first. More are then added greedily as long as each covers several toxic
documents that are still uncovered. Word occurrences are bursty, so each word counts once per document. Distinct words
that share a prefix each count towards that prefix.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    desc,
    size,
    xxhash64,
)

from tickwarden.llm.corpus import select_texts
from tickwarden.llm.text_bytes import Words, split_batches_by_size, mix64
from tickwarden.llm.token_features import (
    match_features,
    tags_to_spans,
    extract_token_features,
)
from tickwarden.storage.scratch import stage

# Minimum ratio of a feature's frequency in toxic documents to its frequency in clean ones.
_MIN_LIFT = 6
_MIN_OCCURRENCES = 3
# In nats; about one in a few hundred thousand features reaches this by chance.
_STRONG_LLR_THRESHOLD = 12.0


def derive_span_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 16_000,
    max_candidates: int = 50_000,
) -> DataFrame:
    """Return `text` and toxic `spans` for a sample of the documents listed in `labels` (doc_id, toxic).

    Up to `max_documents` are sampled by ID hash, with toxic documents capped at a quarter of that limit.
    Feature selection considers the `max_candidates` candidates that are most frequent in the toxic sample.

    Labels with a null in either column are ignored. An ID with multiple labels is toxic if any label is, and an ID
    with multiple texts uses the lexicographic maximum. Toxic documents that match no selected feature are dropped.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("is_toxic"))
    )
    toxic, clean = (
        doc_labels.filter(col("is_toxic") == label).orderBy(xxhash64("doc_id"))
        for label in (True, False)
    )
    sampled_labels = toxic.limit(max_documents // 4).union(
        clean.limit(max_documents - max_documents // 4)
    )
    grouped_docs = (
        select_texts(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "is_toxic")
    )
    sample = stage(grouped_docs.agg(F.max("text").alias("text")), "labelled-sample")
    toxic_features = _select_toxic_features(sample, max_candidates)

    def label_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            words, features = extract_token_features(batch["text"])
            yield batch.append_column(
                "spans",
                tags_to_spans(
                    words, match_features(features, toxic_features).any(axis=0)
                ),
            )

    schema = "text string, spans array<struct<start: int, end: int>>"
    toxic_spans = (
        sample.filter("is_toxic")
        .select("text")
        .mapInArrow(label_spans, schema)
        .filter(size("spans") > 0)
    )
    return stage(toxic_spans, "toxic-spans").union(
        sample.filter("NOT is_toxic").select("text", array())
    )


def _select_toxic_features(sample: DataFrame, max_candidates: int) -> np.ndarray:
    n_toxic, n_clean = sample.agg(
        count_if("is_toxic"), count_if(~col("is_toxic"))
    ).first()
    if not n_toxic or not n_clean:
        return np.zeros(0, np.int64)
    counts = sample.mapInArrow(
        _count_occurrences, "feature bigint, toxic bigint, clean bigint"
    )
    totals = counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    meets_min_lift = col("toxic") / n_toxic >= _MIN_LIFT * col("clean") / n_clean
    high_lift_features = totals.filter(
        meets_min_lift & (col("toxic") >= _MIN_OCCURRENCES)
    )
    candidates = (
        high_lift_features.orderBy(desc("toxic"), "feature")
        .limit(max_candidates)
        .toArrow()
    )

    context_stats = (
        _count_distinct_contexts(
            sample.filter("is_toxic"), candidates["feature"].to_numpy()
        )
        .toArrow()
        .sort_by("feature")
    )
    clean_counts = (
        candidates["clean"]
        .take(pc.index_in(context_stats["feature"], candidates["feature"]))
        .to_numpy()
    )
    llr = _log_likelihood_ratio(
        context_stats["uses"].to_numpy(), clean_counts, n_toxic / (n_toxic + n_clean)
    )

    feature_idx = np.repeat(
        np.arange(len(context_stats)),
        pc.list_value_length(context_stats["doc_ids"]).to_numpy(),
    )
    doc_ids = pc.list_flatten(context_stats["doc_ids"]).to_numpy()
    is_selected = llr >= _STRONG_LLR_THRESHOLD
    while len(feature_idx):
        is_uncovered = ~np.isin(doc_ids, doc_ids[is_selected[feature_idx]])
        feature_idx = feature_idx[is_uncovered]
        doc_ids = doc_ids[is_uncovered]
        gains = np.bincount(feature_idx, minlength=len(is_selected)) - clean_counts
        if gains.max() < _MIN_OCCURRENCES:
            break
        is_selected[np.lexsort((llr, gains))[-1]] = True
    return context_stats["feature"].to_numpy()[is_selected]


def _log_likelihood_ratio(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the LLR of each feature's toxic rate against the sample's `base_rate`, or 0 if the rate is not higher."""
    toxic_rate = toxic_counts / (toxic_counts + clean_counts)
    log_likelihood = toxic_counts * np.log(toxic_rate) + clean_counts * np.log(
        np.maximum(1 - toxic_rate, 1e-12)
    )
    return np.where(
        toxic_rate > base_rate,
        log_likelihood
        - toxic_counts * math.log(base_rate)
        - clean_counts * math.log(1 - base_rate),
        0,
    )


def _find_first_occurrences(
    words: Words, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token index and text index of the first occurrence of each word in each text."""
    text_idx = words.owners()
    first_tokens = np.unique(features[0] + text_idx, return_index=True)[1]
    return first_tokens, text_idx[first_tokens]


def _count_occurrences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        words, features = extract_token_features(batch["text"])
        first_tokens, rows = _find_first_occurrences(words, features)
        encoded = pa.array(features[:, first_tokens].ravel()).dictionary_encode()
        is_toxic = np.tile(
            batch["is_toxic"].to_numpy(zero_copy_only=False)[rows], len(features)
        )
        indices_by_class = (
            encoded.indices.to_numpy()[mask] for mask in (is_toxic, ~is_toxic)
        )
        toxic_counts, clean_counts = (
            np.bincount(indices, minlength=len(encoded.dictionary))
            for indices in indices_by_class
        )
        yield pa.record_batch(
            {
                "feature": encoded.dictionary,
                "toxic": toxic_counts,
                "clean": clean_counts,
            }
        )


def _count_distinct_contexts(
    toxic_docs: DataFrame, candidates: np.ndarray
) -> DataFrame:
    """Count distinct contexts (`uses`) per candidate `feature`, keeping features with at least two `doc_ids`.

    A context is the pair of neighbouring words, attributed to the lowest `doc_id` that contains it. Duplicates of a
    toxic document therefore count once, which prevents all of its rare words from being selected as toxic features.
    """

    def extract_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            words, features = extract_token_features(batch["text"])
            first_tokens, rows = _find_first_occurrences(words, features)
            template_idx, match_idx = np.nonzero(
                match_features(features[:, first_tokens], candidates)
            )
            feature = features[template_idx, first_tokens[match_idx]]
            token_idx = first_tokens[match_idx]
            row_idx = rows[match_idx]
            prev_hash = features[0, np.maximum(token_idx - 1, words.offsets[row_idx])]
            next_hash = features[
                0, np.minimum(token_idx + 1, words.offsets[row_idx + 1] - 1)
            ]
            context = mix64(prev_hash.view(np.uint64)).view(np.int64) ^ next_hash
            yield pa.record_batch(
                {
                    "feature": feature,
                    "context": context,
                    "doc_id": batch["doc_id"].take(row_idx),
                }
            )

    occurrences = toxic_docs.mapInArrow(
        extract_contexts, "feature bigint, context bigint, doc_id bigint"
    )
    distinct_contexts = occurrences.groupBy("feature", "context").agg(
        F.min("doc_id").alias("doc_id")
    )
    context_stats = distinct_contexts.groupBy("feature").agg(
        count("*").alias("uses"), collect_set("doc_id").alias("doc_ids")
    )
    return context_stats.filter(size("doc_ids") > 1)
