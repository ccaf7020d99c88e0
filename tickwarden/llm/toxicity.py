"""Toxic span detection with a conditional random field (CRF), and document scoring from its marginals.

The model is fitted on a bounded sample. Scoring processes every token of every text and requires no shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, size, xxhash64
from pyspark.sql.types import StructType

from tickwarden.llm.corpus import select_texts, text_or_empty
from tickwarden.llm.crf import LinearChainCRF, fit_crf
from tickwarden.llm.text_bytes import (
    Words,
    split_batches_by_size,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from tickwarden.llm.token_features import (
    N_FEATURE_TEMPLATES,
    match_features,
    tags_to_spans,
    extract_token_features,
)
from tickwarden.storage.scratch import stage

TOXICITY_THRESHOLD = 0.3
_WINDOW_TOKENS = 12
# Ignore marginals below this value so that noise from ordinary words does not accumulate over a long text.
_NOISE_FLOOR = 0.1
_N_AGGREGATES = 2
_WINDOW_SCHEMA = (
    "kind bigint, priority bigint, features array<bigint>, is_inside array<boolean>"
)
_PREDICTION_SCHEMA = (
    "score double, spans array<struct<start: int, end: int, probability: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF `tagger` plus the logistic `weights` and `bias` that map its aggregated marginals to a score."""

    tagger: LinearChainCRF
    weights: np.ndarray
    bias: float


def fit_toxicity(
    labelled_df: DataFrame, max_windows: int = 30_000, max_documents: int = 16_000
) -> ToxicityModel:
    """Fit a model to rows of `text` and toxic `spans` (start, end), from annotators or from `derive_span_labels`.

    The tagger is trained on a stratified sample of at most `max_windows` 12-token windows: a third with a toxic
    token, a third hard negatives (a non-toxic token shares a feature with a toxic one), and a third other negatives.
    The score is calibrated on at most `max_documents` rows. Both samples are selected by hash. Null texts and spans
    are treated as empty. If the training data has no toxic tokens, the model predicts no spans.
    """
    train_df = labelled_df.select(
        text_or_empty().alias("text"), coalesce("spans", array()).alias("spans")
    )
    tagger = _fit_tagger(train_df, max_windows // 3)

    def aggregate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            aggregates = _aggregate_marginals(*_tag_tokens(batch["text"], tagger))
            yield batch.drop_columns("text").append_column(
                "values", pa.array(list(aggregates))
            )

    doc_labels_df = train_df.select(
        "text",
        xxhash64("text").alias("priority"),
        (size("spans") > 0).alias("is_toxic"),
    )
    aggregated_df = doc_labels_df.mapInArrow(
        aggregate_batches, "priority bigint, is_toxic boolean, values array<double>"
    )
    sample = aggregated_df.orderBy("priority").limit(max_documents).toArrow()
    aggregates = pc.list_flatten(sample["values"]).to_numpy().reshape(-1, _N_AGGREGATES)
    return ToxicityModel(tagger, *_calibrate(aggregates, sample["is_toxic"].to_numpy()))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1, and the toxic `spans` for each input row.

    The score increases with the model's confidence that at least one token is toxic, and with the fraction of toxic
    tokens. A span is a run of tokens with marginals above 0.5. It has a `start` and an exclusive `end` in code
    points, and its maximum marginal as `probability`.

    Texts that are null or have no words get the minimum score. The score depends only on the text; null and
    duplicate ids are passed through.
    """
    return _with_toxicity_scores(select_texts(docs), model, ["doc_id"]).select(
        "row.doc_id", "score", "spans"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that `score_toxicity` scores below `threshold`, with all columns unchanged."""
    return (
        _with_toxicity_scores(docs, model, docs.columns)
        .filter(col("score") < threshold)
        .select("row.*")
    )


def _with_toxicity_scores(
    docs: DataFrame, model: ToxicityModel, passthrough_cols: list[str]
) -> DataFrame:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            words, marginals = _tag_tokens(
                batch["text"].fill_null(""), broadcast_model.value.tagger
            )
            scores = _sigmoid(
                _aggregate_marginals(words, marginals) @ broadcast_model.value.weights
                + broadcast_model.value.bias
            )
            spans = tags_to_spans(words, marginals > 0.5, probability=marginals)
            yield pa.record_batch(
                {
                    "row": batch.select(passthrough_cols).to_struct_array(),
                    "score": scores,
                    "spans": spans,
                }
            )

    schema = StructType().add(
        "row", StructType([docs.schema[name] for name in passthrough_cols])
    )
    return docs.mapInArrow(
        score_batches, StructType([*schema, *StructType.fromDDL(_PREDICTION_SCHEMA)])
    )


def _tag_tokens(texts: pa.Array, tagger: LinearChainCRF) -> tuple[Words, np.ndarray]:
    words, features = extract_token_features(texts)
    return words, tagger.marginals(features, np.diff(words.offsets))


def _aggregate_marginals(words: Words, marginals: np.ndarray) -> np.ndarray:
    """Return two log-scaled features per text: -log P(no toxic token) and the expected toxic tokens per hundred."""
    n_words = np.diff(words.offsets)
    candidate_indices = np.flatnonzero(marginals >= _NOISE_FLOOR)
    doc_indices = np.searchsorted(words.offsets, candidate_indices, side="right") - 1
    probs = marginals[candidate_indices]
    surprisal = np.bincount(
        doc_indices, -np.log(np.maximum(1 - probs, 1e-6)), len(n_words)
    )
    toxic_pct = (
        100 * np.bincount(doc_indices, probs, len(n_words)) / np.maximum(n_words, 100)
    )
    return np.log1p(np.column_stack([surprisal, toxic_pct]))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _calibrate(
    aggregates: np.ndarray, is_toxic: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with Newton's method and return its weights and bias.

    A weak prior keeps scores low for texts with no detections. More toxic tokens must never lower a score, so any
    aggregate with a negative weight is dropped and the model is refitted.
    """
    design_matrix = np.column_stack([aggregates, np.ones(len(aggregates))])
    prior = np.append(np.zeros(_N_AGGREGATES), -5)
    coefficients = np.zeros(len(prior))
    for _ in range(25):
        probs = _sigmoid(design_matrix @ coefficients)
        hessian = design_matrix.T * (probs * (1 - probs)) @ design_matrix + np.eye(
            len(prior)
        )
        coefficients -= np.linalg.solve(
            hessian, design_matrix.T @ (probs - is_toxic) + coefficients - prior
        )
    weights = coefficients[:-1]
    return (
        (weights, float(coefficients[-1]))
        if weights.min() >= 0
        else _calibrate(aggregates * (weights > 0), is_toxic)
    )


def _fit_tagger(train_df: DataFrame, windows_per_kind: int) -> LinearChainCRF:
    def collect_windows(
        df: DataFrame, toxic_features: np.ndarray, kinds: tuple[int, ...]
    ) -> pa.Table:
        def sample_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _sample_windows(batch, toxic_features, kinds, windows_per_kind)
                for batch in split_batches_by_size(batches)
            )

        windows_df = stage(
            df.mapInArrow(sample_batches, _WINDOW_SCHEMA), "token-windows"
        )
        samples = (
            windows_df.filter(col("kind") == kind)
            .orderBy("priority")
            .limit(windows_per_kind)
            for kind in kinds
        )
        return pa.concat_tables(sample_df.toArrow() for sample_df in samples)

    positive_windows = collect_windows(
        train_df.filter(size("spans") > 0), np.zeros(0, np.int64), kinds=(2,)
    )
    features, _, is_inside = _flatten_windows(positive_windows)
    negative_windows = collect_windows(
        train_df, np.unique(features[:, is_inside]), kinds=(0, 1)
    )
    return fit_crf(
        *_flatten_windows(pa.concat_tables([positive_windows, negative_windows]))
    )


def _sample_windows(
    batch: pa.RecordBatch,
    toxic_features: np.ndarray,
    kinds: tuple[int, ...],
    limit: int,
) -> pa.RecordBatch:
    """Return the `limit` windows of lowest `priority` per requested kind: 2 = toxic, 1 = hard negative, 0 = other."""
    words, features = extract_token_features(batch["text"])
    is_inside = _mark_tokens_in_spans(words, batch["spans"])
    window_starts = np.flatnonzero(
        concat_ranges(0, np.diff(words.offsets)) % _WINDOW_TOKENS == 0
    )
    window_kinds = np.maximum.reduceat(
        np.where(is_inside, 2, match_features(features, toxic_features).any(axis=0)),
        window_starts,
    )
    priority = mix64(np.add.reduceat(features[0].view(np.uint64), window_starts)).view(
        np.int64
    )
    order = np.argsort(priority)
    selected = np.concatenate(
        [order[window_kinds[order] == kind][:limit] for kind in kinds]
    )
    lengths = np.diff(window_starts, append=len(is_inside))[selected]
    token_indices = concat_ranges(window_starts[selected], lengths)
    offsets = lengths_to_offsets(lengths)
    return pa.record_batch(
        {
            "kind": window_kinds[selected],
            "priority": priority[selected],
            "features": pa.ListArray.from_arrays(
                offsets * N_FEATURE_TEMPLATES, features[:, token_indices].T.ravel()
            ),
            "is_inside": pa.ListArray.from_arrays(offsets, is_inside[token_indices]),
        }
    )


def _mark_tokens_in_spans(words: Words, spans: pa.ListArray) -> np.ndarray:
    """Return a boolean mask of the tokens that start inside one of their text's spans."""
    doc_indices = words.owners()
    span_doc_indices = pc.list_parent_indices(spans).to_numpy()
    positions = doc_indices << 32 | words.code_points(words.starts, doc_indices)
    starts, ends = (
        np.sort(span_doc_indices << 32 | spans.flatten().field(name).to_numpy())
        for name in ("start", "end")
    )
    return np.searchsorted(starts, positions, side="right") > np.searchsorted(
        ends, positions, side="right"
    )


def _flatten_windows(windows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token features, window lengths and token tags as NumPy arrays."""
    features = (
        pc.list_flatten(windows["features"])
        .to_numpy()
        .reshape(-1, N_FEATURE_TEMPLATES)
        .T
    )
    tags = windows["is_inside"]
    return (
        features,
        pc.list_value_length(tags).to_numpy(),
        pc.list_flatten(tags).to_numpy().astype(bool),
    )
