import functools
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    create_documents_df,
    create_df,
    sort_nulls_last,
    generate_text,
    to_sorted_tuples,
)
from tickwarden.llm.bpe import merge_token_ids, decode_documents, encode_documents
from tickwarden.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tickwarden.llm.tokenizer import BulkTokenizer, resolve_tokenizer_path

TEXT_FRAGMENTS = [
    *"aTé ßÿ\n\t\r.,!'’/+0ИΣİ世。😀\x00\x1c\x85\xa0́ 　",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    " the",
    "ing",
    "123",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", " Überraschung", "a" * 70]
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=80
).map("".join)


@functools.cache
def tokenizers_of(name):
    path = resolve_tokenizer_path(name)
    return BulkTokenizer(Path(path).read_text(encoding="utf-8")), Tokenizer.from_file(
        path
    )


def get_reference_token_ids(text, name=BYTE_TOKENIZER):
    return tokenizers_of(name)[1].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(deadline=None, max_examples=60)
@given(st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=20))
def test_bulk_encoding_matches_reference_tokenizer(name, texts):
    assert tokenizers_of(name)[0].encode(pa.array(texts)).to_pylist() == [
        get_reference_token_ids(text, name) for text in texts
    ]


@settings(deadline=None, max_examples=400)
@given(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS)
def test_merged_token_ids_match_encoding_of_concatenated_text(left, right):
    encoded_parts = (
        np.array(get_reference_token_ids(text), np.int32) for text in (left, right)
    )
    assert merge_token_ids(
        *encoded_parts, tokenizers_of(BYTE_TOKENIZER)[0]
    ).tolist() == get_reference_token_ids(left + right)


def test_merge_reencodes_only_boundary_window(monkeypatch):
    tokenizer = tokenizers_of(BYTE_TOKENIZER)[0]
    text = generate_text(1, 4000)
    window_lengths = []
    monkeypatch.setattr(
        tokenizer,
        "encode_text",
        lambda window: window_lengths.append(len(window))
        or get_reference_token_ids(window),
    )
    merge_token_ids(
        np.array(get_reference_token_ids(text[:9001])),
        np.array(get_reference_token_ids(text[9001:])),
        tokenizer,
    )
    assert 0 < sum(window_lengths) < 200


def test_deep_merge_trees_match_reference_and_round_trip(spark):
    rng = random.Random(2)
    rows = [
        (i, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(300))))
        for i in range(12)
    ]
    rows += [
        (20, None),
        (21, ""),
        (22, "z" * 1500),
        (23, " " * 700),
        (None, generate_text(3, 300)),
        rows[1],
        (1, "世" * 999),
    ]
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    encoded_df = encode_documents(
        create_documents_df(spark, rows), path, leaf_chars=150, with_decoded=True
    ).cache()
    expected = sort_nulls_last(
        (i, text or "", get_reference_token_ids(text)) for i, text in rows
    )
    assert to_sorted_tuples(encoded_df, "doc_id", "decoded", "ids") == expected
    assert to_sorted_tuples(
        decode_documents(encoded_df, path), "doc_id", "text"
    ) == to_sorted_tuples(encoded_df, "doc_id", "decoded")


def test_encodes_long_text_with_default_leaf_size(spark):
    text = generate_text(4, 60_000)
    encoded_df = encode_documents(
        create_documents_df(spark, [(1, text)]), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    assert encoded_df.first().ids == get_reference_token_ids(text)


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark):
    rng = random.Random(5)
    id_lists = [
        [
            rng.choice([rng.randrange(256), rng.randrange(50_300), 50_256])
            for _ in range(30)
        ]
        for _ in range(50)
    ]
    ids_df = create_df(
        spark,
        [*enumerate(id_lists), (50, None), (51, [None, -1, 64])],
        "doc_id bigint, ids array<int>",
    )
    expected = tokenizers_of(BYTE_TOKENIZER)[1].decode_batch(
        [*id_lists, [], [64]], skip_special_tokens=False
    )
    assert to_sorted_tuples(
        decode_documents(ids_df, resolve_tokenizer_path(BYTE_TOKENIZER)),
        "doc_id",
        "text",
    ) == list(enumerate(expected))


def test_empty_input_returns_no_rows(spark):
    assert (
        encode_documents(
            create_documents_df(spark, []), resolve_tokenizer_path(BYTE_TOKENIZER)
        ).count()
        == 0
    )


def test_rejects_lossy_tokenizer(spark):
    with pytest.raises(ValueError, match="do not spell"):
        encode_documents(
            create_documents_df(spark, []), resolve_tokenizer_path(WORD_TOKENIZER)
        )
