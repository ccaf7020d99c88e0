import hashlib
import re

import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    assert_native_plan,
    create_documents_df,
    sort_nulls_last,
    generate_text,
    to_sorted_tuples,
)
from tickwarden.llm.exact_dedup import (
    content_defined_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)

LONG_TEXT = generate_text(1, 150_000)
ROWS = [
    (5, "one  two\tthree"),
    (3, "one two\r\n three"),
    (4, " one two three"),
    (6, "one two three"),
    (7, None),
    (8, ""),
    (9, " \n"),
    (10, "First. Second."),
    (11, " Second.First."),
    (12, "repeated row"),
    (12, "repeated row"),
    (12, "another text under the same id"),
    (None, "one two three"),
    (None, "without an id"),
    (20, LONG_TEXT),
    (21, LONG_TEXT.replace(" ", "  ")),
    (22, LONG_TEXT + "x"),
    (23, "y" * 100_000),
    *((100 + i, generate_text(i % 7, 60)) for i in range(60)),
    *((200 + i, "a third of all rows") for i in range(50)),
]
COLUMNS = "doc_id", "keep_id", "group_size", "kept", "text_sha256"


def brute_force_dedup(rows):
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for _, text in rows]
    for (doc_id, _), text in zip(rows, texts):
        group = [
            other_id
            for (other_id, _), other_text in zip(rows, texts)
            if other_text == text
        ]
        keep_id = min(
            (other_id for other_id in group if other_id is not None), default=None
        )
        yield doc_id, keep_id, len(group), doc_id == keep_id, hashlib.sha256(
            text.encode()
        ).hexdigest()


def test_duplicate_groups_match_brute_force(spark):
    result_df = find_exact_duplicates(create_documents_df(spark, ROWS))
    assert to_sorted_tuples(result_df, *COLUMNS) == sort_nulls_last(
        brute_force_dedup(ROWS)
    )
    assert_native_plan(result_df)


def test_fingerprint_collisions_do_not_merge_distinct_texts(cramped):
    rows = [row for row in ROWS if len(row[1] or "") < 1000]
    result_df = find_exact_duplicates(
        create_documents_df(cramped, rows), chunk_bytes=200, fingerprint_bits=1
    )
    assert (
        result_df.select("recipe.fingerprints").distinct().count()
        < result_df.select("text_sha256").distinct().count()
    )
    assert to_sorted_tuples(result_df, *COLUMNS) == sort_nulls_last(
        brute_force_dedup(rows)
    )


def test_chunking_is_lossless_and_stable_under_insertion(spark):
    text = generate_text(2, 5000) + "😀" * 700
    docs_df = create_documents_df(
        spark, [(1, text), (2, "An opening. " + text)]
    ).orderBy("doc_id")
    before, after = (
        row[0]
        for row in docs_df.select(content_defined_chunks(col("text"), 512)).collect()
    )
    assert "".join(before) == text
    assert len(before) > 20 and len(set(before) - set(after)) <= 1


def test_drop_exact_duplicates_keeps_one_full_row_per_group(spark):
    docs_df = create_documents_df(
        spark,
        [
            (2, "a b"),
            (1, "a  b"),
            (1, "a  b"),
            (1, "c"),
            (None, "c"),
            (3, None),
            (4, ""),
        ],
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert to_sorted_tuples(deduped_df, "doc_id", "text", "kept") == [
        (1, "a  b", "clash"),
        (1, "c", "clash"),
        (3, None, "clash"),
    ]


@pytest.mark.parametrize("operator", [find_exact_duplicates, drop_exact_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(create_documents_df(spark, [])).count() == 0
