"""Tests for toxicity scoring. The insults are made-up nonsense words."""

import math
import random
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.support import (
    create_documents_df,
    create_df,
    generate_text,
    to_sorted_tuples,
)
from tickwarden.llm.crf import fit_crf, forward_backward
from tickwarden.llm.span_labels import derive_span_labels
from tickwarden.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

INSULTS = ["grobnik", "Snarfwit", "blörgy", "blörgish", "blörger"]
LABEL_SCHEMA = "doc_id bigint, toxic int"
SPAN_SCHEMA = "text string, spans array<struct<start: int, end: int>>"


def make_document_text(doc_id):
    """Generate deterministic text, inserting two insults into every fifth document."""
    rng = random.Random(doc_id)
    words = generate_text(doc_id, 60).split()
    for _ in range(2 * (doc_id % 5 == 0)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    near_duplicates = [
        (1000 + i, f"{make_document_text(0)} one innocent bystander said {i}")
        for i in range(30)
    ]
    docs_df = create_documents_df(
        spark,
        [
            *((i, make_document_text(i)) for i in (1, *range(400))),
            *near_duplicates,
            (400, None),
            (None, "x"),
        ],
    )
    labels = (
        [(i, int(i % 5 == 0)) for i in range(401)]
        + [(i, 1) for i, _ in near_duplicates]
        + [(None, 1), (2, None), (5, 1)]
    )
    return fit_toxicity(
        derive_span_labels(docs_df, create_df(spark, labels, LABEL_SCHEMA))
    )


def test_classifies_unseen_documents(spark, model):
    scored_df = score_toxicity(
        create_documents_df(
            spark, [(i, make_document_text(i)) for i in range(2000, 2300)]
        ),
        model,
    )
    assert all(
        (score >= 0.3) == (i % 5 == 0)
        for i, score in to_sorted_tuples(scored_df, "doc_id", "score")
    )


def test_spans_cover_toxic_words_using_code_point_offsets(spark, model):
    text = "😀 Wäre—GROBNIK, snarfwit! An innocent bystander «blörgesque»"
    spans = score_toxicity(create_documents_df(spark, [(1, text)]), model).first().spans
    assert [text[span.start : span.end] for span in spans] == [
        "GROBNIK, snarfwit",
        "blörgesque",
    ]


def test_classification_is_robust_to_document_length(spark, model):
    long_text = generate_text(1, 300_000)
    rows = [
        (1, long_text),
        (2, f"{long_text} grobnik or snarfwit or grobnik"),
        (3, None),
        (4, ""),
        (None, "..."),
    ]
    docs_df = create_documents_df(spark, rows + [(5, "grobnik")] * 2)
    scores = to_sorted_tuples(score_toxicity(docs_df, model), "doc_id", "score")
    assert [(i, round(score)) for i, score in scores] == [
        (1, 0),
        (2, 1),
        (3, 0),
        (4, 0),
        (5, 1),
        (5, 1),
        (None, 0),
    ]
    non_toxic_df = drop_toxic(docs_df, model)
    assert non_toxic_df.dtypes == docs_df.dtypes
    assert to_sorted_tuples(non_toxic_df, "doc_id", "text") == [
        (1, long_text),
        (3, None),
        (4, ""),
        (None, "..."),
    ]


def test_model_learns_from_annotated_spans(spark):
    rows = [
        (
            f"é {generate_text(i, 5)} zap {generate_text(-i, 4)}",
            len(generate_text(i, 5)) + 3,
        )
        for i in range(1, 60)
    ]
    labeled_rows = [
        (text, [{"start": start, "end": start + 3}]) for text, start in rows
    ] + [(None, None), ("calm", None)]
    model = fit_toxicity(create_df(spark, labeled_rows, SPAN_SCHEMA))
    scored_df = score_toxicity(
        create_documents_df(spark, [(1, "a zap"), (2, "calm")]), model
    )
    assert [
        round(score) for _, score in to_sorted_tuples(scored_df, "doc_id", "score")
    ] == [1, 0]


def test_handles_empty_training_and_scoring_inputs(spark, model):
    untrained_model = fit_toxicity(
        derive_span_labels(
            create_documents_df(spark, []), create_df(spark, [], LABEL_SCHEMA)
        )
    )
    assert (
        score_toxicity(create_documents_df(spark, [(1, "grobnik")]), untrained_model)
        .first()
        .score
        < 0.01
    )
    assert score_toxicity(create_documents_df(spark, []), model).count() == 0


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    transition_weight = 1.3
    lengths = rng.integers(0, 8, 120)
    scores = rng.normal(size=lengths.sum()) * 4
    marginals = []
    expected_transitions = 0.0
    log_partition = 0.0
    for sequence_scores in np.split(scores, np.cumsum(lengths)[:-1]):
        tags = np.array(list(product((0, 1), repeat=len(sequence_scores))))
        transition_counts = np.array(
            [sum(a * b for a, b in pairwise(row)) for row in tags]
        )
        weights = np.exp(tags @ sequence_scores + transition_weight * transition_counts)
        marginals += list(weights @ tags / weights.sum())
        expected_transitions += weights @ transition_counts / weights.sum()
        log_partition += math.log(weights.sum())
    actual = forward_backward(scores, lengths, transition_weight)
    assert actual[0] == pytest.approx(marginals) and actual[1:] == pytest.approx(
        (expected_transitions, log_partition)
    )


def test_crf_disambiguates_token_using_previous_token():
    # Token 2 is toxic after token 1 and non-toxic after token 3, so only the transitions can distinguish the two cases.
    features = np.tile([[0, 1, 2, 0, 0, 3, 2, 0]], 200)
    tags = np.tile([0, 1, 1, 0, 0, 0, 0, 0], 200).astype(bool)
    marginals = fit_crf(features, np.full(400, 4), tags).marginals(
        features[:, :8], np.array([4, 4])
    )
    assert marginals[2] > 0.6 > 0.4 > marginals[6]
