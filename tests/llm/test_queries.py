import hashlib
import zlib

import pytest
from tokenizers import Tokenizer

from tests.llm.support import run_corpus_sql, to_sorted_tuples
from tests.llm.test_embedding_dedup import COLUMNS, brute_force_dedup
from tests.llm.test_packing import assert_contiguous
from tests.llm.test_sanitisation import plain_mentions
from tests.support import assert_same_rows, collect_rows
from tickwarden.llm import queries
from tickwarden.llm.tokenizer import resolve_tokenizer_path


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_dir):
    return {
        row["doc_id"]: row["text"]
        for row in run_corpus_sql(sample_dir, "FROM documents ORDER BY doc_id")
    }


def encode_texts(texts, tokenizer_name):
    encodings = Tokenizer.from_file(
        resolve_tokenizer_path(tokenizer_name)
    ).encode_batch(list(texts.values()), add_special_tokens=False)
    return {doc_id: encoding.ids for doc_id, encoding in zip(texts, encodings)}


@pytest.mark.parametrize(
    "name", ["exact_duplicates", "deduplicated_lines", "near_duplicates"]
)
def test_results_match_reference_sql(spark, sample_dir, name):
    actual = collect_rows(getattr(queries, name)(spark, sample_dir))
    assert_same_rows(
        actual, run_corpus_sql(sample_dir, queries.get_reference_sql(name))
    )


def test_similar_embeddings_match_brute_force(spark, sample_dir):
    rows = [
        tuple(row.values())
        for row in run_corpus_sql(
            sample_dir, "SELECT vec_id, embedding FROM embeddings"
        )
    ]
    assert to_sorted_tuples(
        queries.similar_embeddings(spark, sample_dir), *COLUMNS
    ) == brute_force_dedup(rows)


def test_personal_data_includes_all_regex_matches_and_flags_no_other_documents(
    spark, sample_dir, texts
):
    rows = queries.personal_data(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        base_spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in plain_mentions(texts[row.doc_id])
        ]
        assert row.base_sha256 == sha256(",".join(base_spans))
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(base_spans)
        assert set(base_spans) <= set(row.spans.split(",")) and bool(row.spans) == bool(
            base_spans
        )


def test_packed_documents_match_reference_tokenizer_with_low_padding(
    spark, sample_dir, texts
):
    pieces = [
        (doc_id, start, ids[start : start + 2048])
        for doc_id, ids_without_eos in encode_texts(
            texts, queries.WORD_TOKENIZER
        ).items()
        for ids in [[*ids_without_eos, 0]]
        for start in range(0, len(ids), 2048)
    ]
    packed_df = queries.packed_documents(spark, sample_dir)
    assert to_sorted_tuples(packed_df, "doc_id", "start", "length", "ids_crc32") == [
        (
            doc_id,
            start,
            len(ids),
            zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)),
        )
        for doc_id, start, ids in pieces
    ]
    assert_contiguous(packed_df, 2048)
    assert (
        packed_df.select("sequence_id").distinct().count()
        < 1.01 * sum(len(ids) for _, _, ids in pieces) / 2048
    )


def test_token_round_trip_matches_reference_tokenizer(spark, sample_dir, texts):
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(texts[doc_id]))
        for doc_id, ids in encode_texts(texts, queries.BYTE_TOKENIZER).items()
    ]
    assert (
        to_sorted_tuples(queries.token_round_trip(spark, sample_dir), "*") == expected
    )


def test_toxicity_is_accurate_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = {row["doc_id"]: row for row in run_corpus_sql(data_dir, "FROM labels")}
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    eval_pairs = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]

    def true_positives_per_error(quality_labels):
        outcomes = [
            (label["toxic"], predicted)
            for label, predicted in eval_pairs
            if label["quality"] in quality_labels
        ]
        return outcomes.count((1, 1)) / max(
            outcomes.count((1, 0)), outcomes.count((0, 1)), 1
        )

    # 5% of toxic labels are on low-quality texts with no toxic words left, which no classifier could detect.
    assert true_positives_per_error({1}) > 20 and true_positives_per_error({0, 1}) > 15
