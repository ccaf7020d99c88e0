import math
from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from tokenizers import Tokenizer

from tests.llm.support import (
    create_documents_df,
    create_df,
    sort_nulls_last,
    generate_text,
    to_sorted_tuples,
)
from tickwarden.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    restore_ids,
    with_checksums,
)
from tickwarden.llm.packing_plan import (
    fit_repeats,
    enumerate_full_patterns,
    pack_by_best_fit,
    plan_sequences,
)
from tickwarden.llm.queries import WORD_TOKENIZER
from tickwarden.llm.tokenizer import resolve_tokenizer_path

PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"


def validate_and_count_sequences(plan, histogram):
    """Assert that the plan packs exactly the histogram's pieces within capacity, and return its sequence count."""
    packed_counts = np.zeros_like(histogram)
    for pattern, repeats in plan:
        assert repeats > 0 and 0 < sum(
            length * count for length, count in pattern
        ) < len(histogram)
        for length, count in pattern:
            packed_counts[length] += count * repeats
    assert np.array_equal(packed_counts, histogram)
    return sum(repeats for _, repeats in plan)


def assert_contiguous(packed_df, capacity):
    for _, pieces in groupby(
        to_sorted_tuples(packed_df, "sequence_id", "offset", "length"),
        key=lambda piece: piece[0],
    ):
        _, offsets, lengths = zip(*pieces)
        *expected_offsets, total_length = accumulate(lengths, initial=0)
        assert list(offsets) == expected_offsets and total_length <= capacity


@settings(deadline=None, max_examples=50)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=24))
def test_plan_is_valid_for_any_histogram(counts):
    histogram = np.array([0, *counts])
    validate_and_count_sequences(plan_sequences(histogram), histogram)


def test_fitted_patterns_use_fewer_sequences_than_greedy_best_fit():
    histogram = np.bincount([40] * 600 + [30] * 1200, minlength=101)
    assert validate_and_count_sequences(plan_sequences(histogram), histogram) == 600
    assert validate_and_count_sequences(pack_by_best_fit(histogram), histogram) == 700


def test_fit_repeats_satisfies_optimality_conditions():
    histogram = np.append(0, np.random.default_rng(1).integers(0, 1000, 32))
    patterns = enumerate_full_patterns(histogram)
    packing_matrix = np.stack(
        [(patterns == length).sum(axis=0) for length in range(1, 33)]
    )
    repeats = fit_repeats(patterns, histogram)
    negative_gradient = packing_matrix.T @ (histogram[1:] - packing_matrix @ repeats)
    assert (patterns.sum(axis=0) == 32).all() and repeats.min() >= 0
    assert (
        negative_gradient.max() < 0.01
        and np.abs(negative_gradient[repeats > 0]).max() < 0.01
    )


@pytest.mark.parametrize(
    "capacity, n_pieces", [(2048, 3000), (2048, 3_000_000), (5000, 300_000)]
)
def test_padding_is_under_one_percent_for_lognormal_lengths(capacity, n_pieces):
    lengths = (
        np.random.default_rng(2)
        .lognormal(math.log(capacity / 4), 0.9, n_pieces)
        .astype(int)
        % capacity
        + 1
    )
    histogram = np.bincount(lengths, minlength=capacity + 1)
    assert (
        validate_and_count_sequences(plan_sequences(histogram), histogram)
        < 1.01 * lengths.sum() / capacity
    )


def test_packs_every_token_once_for_edge_case_documents(cramped):
    rows = [(i, generate_text(i, 1 + i % 45)) for i in range(90)] + [
        (100 + i, "a third of the rows") for i in range(45)
    ]
    rows += [(200, None), (201, ""), (None, "no id"), rows[5]]
    rows += [(202, generate_text(1, 30_000)), (203, "a " * 63), (204, "a " * 64)]
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    packed_df = pack_pieces(
        tokenize_and_split(create_documents_df(cramped, rows), path, capacity=64),
        capacity=64,
    ).cache()

    tokenizer, expected = Tokenizer.from_file(path), []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        expected += [
            (doc_id, start // 64, start, ids[start : start + 64].tobytes())
            for start in range(0, len(ids), 64)
        ]
    assert to_sorted_tuples(
        packed_df, "doc_id", "piece", "start", "ids"
    ) == sort_nulls_last(expected)
    assert_contiguous(packed_df, 64)

    sequences = dict(
        to_sorted_tuples(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_df.collect()
    )
    assert sum(map(len, sequences.values())) == sum(len(piece[3]) for piece in expected)


def test_restore_ids_round_trips_and_rejects_checksum_mismatch(cramped):
    rows = [
        (1, 0, 1, b"aaaa"),
        (1, 0, 1, b"aaaa"),
        (1, 0, 1, b"bbbb"),
        (None, 0, 1, b"cccc"),
        (2, 0, 1, b"dddd"),
    ]
    pieces_df, modified_df, empty_df = (
        create_df(cramped, data, f"{PIECE_SCHEMA}, ids binary")
        for data in (rows, [*rows[:-1], (2, 0, 1, b"eeee")], [])
    )
    manifest_df = with_checksums(pieces_df).drop("ids")
    assert to_sorted_tuples(
        restore_ids(manifest_df, pieces_df), "doc_id", "piece", "length", "ids"
    ) == sort_nulls_last(rows)
    assert restore_ids(with_checksums(empty_df), empty_df).collect() == []
    with pytest.raises(
        SparkRuntimeException, match="document 2 is not as it was packed"
    ):
        restore_ids(manifest_df, modified_df).collect()


def test_preserves_extra_columns_and_overwrites_existing_offsets(spark):
    pieces_df = create_df(
        spark, [(i, 0, 3 + i % 5, -1) for i in range(40)], f"{PIECE_SCHEMA}, offset int"
    )
    packed_df = pack_pieces(pieces_df, capacity=10)
    assert_contiguous(packed_df, 10)
    assert to_sorted_tuples(packed_df, "serial", "row") == [("clash", "clash")] * 40


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_null_or_out_of_range_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        pack_pieces(create_df(spark, [(1, 0, length)], PIECE_SCHEMA), capacity=10)


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_pieces(
            tokenize_and_split(
                create_documents_df(spark, []), resolve_tokenizer_path(WORD_TOKENIZER)
            )
        ).count()
        == 0
    )
