import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.support import create_df, to_sorted_tuples
from tickwarden.llm.components import EDGE_SCHEMA, connected_components
from tickwarden.llm.expressions import (
    merge_spans,
    replace_spans,
    prefix_sums,
    extract_substrings,
)
from tickwarden.llm.text_bytes import Words, split_batches_by_size, repair_utf8


def test_prefix_sums_carry_across_blocks(spark):
    arrays = [[], [4], list(range(128)), list(range(1000))]
    df = create_df(spark, [(values,) for values in arrays], "values array<int>")
    assert [row[0] for row in df.select(prefix_sums(col("values"))).collect()] == [
        list(accumulate(values, initial=0)) for values in arrays
    ]


def test_overlapping_spans_are_merged_before_replacement(spark):
    spans = [
        {"start": start, "end": end}
        for start, end in [(0, 4), (1, 2), (3, 5), (5, 6), (8, 10)]
    ]
    df = create_df(
        spark,
        [("0123456😀89", spans)],
        "text string, cuts array<struct<start: int, end: int>>",
    )
    replaced_text, merged_spans = df.select(
        replace_spans(col("text"), col("cuts"), lambda span: lit("#")),
        merge_spans(col("cuts"), touching=True),
    ).first()
    assert replaced_text == "##6😀#"
    assert [tuple(span) for span in merged_spans] == [(0, 6), (8, 10)]


def test_extracts_substrings_across_block_boundaries(spark):
    text = "".join(random.Random(1).choices("ab\né😀", k=768))
    offsets = (0, 1, 255, 256, 257, 700, 768)
    spans = [
        {"start": start, "end": end}
        for start in offsets
        for end in offsets
        if start <= end
    ]
    df = create_df(
        spark, [(text, spans)], "text string, cuts array<struct<start: int, end: int>>"
    )
    actual = df.select(extract_substrings(col("text"), col("cuts"))).first()[0]
    assert actual == [text[span["start"] : span["end"]] for span in spans]


def test_connected_components_of_path_and_star_too_large_for_one_task(cramped):
    path = random.Random(1).sample(range(1000, 1200), 200)
    edges = [
        *zip(path, path[1:]),
        *((leaf, 500) for leaf in range(400, 500)),
        (7, 7),
        (9, 8),
        (8, 9),
    ]
    random.Random(2).shuffle(edges)
    expected = [
        (9, 8),
        *((node, 400) for node in range(401, 501)),
        *((node, 1000) for node in range(1001, 1200)),
    ]
    assert (
        to_sorted_tuples(
            connected_components(create_df(cramped, edges, EDGE_SCHEMA)), "node", "root"
        )
        == expected
    )


@given(st.lists(st.text("ab é\x00", max_size=40), max_size=6))
def test_word_hashes_match_iff_words_are_equal(texts):
    words = Words(pa.array(texts, pa.string()), np.arange(256) != ord(" "))
    expected_words = [word for text in texts for word in text.split(" ") if word]
    hashes = words.hashes().tolist()
    assert len(hashes) == len(expected_words)
    assert (
        len(set(zip(expected_words, hashes)))
        == len(set(expected_words))
        == len(set(hashes))
    )


def test_replaces_invalid_utf8_bytes():
    assert repair_utf8(
        pa.array([b"a\xffb", b"fine"]).view(pa.string())
    ).to_pylist() == ["a\ufffdb", "fine"]


def test_splits_batches_by_byte_size():
    batch = pa.record_batch({"text": ["x" * (1 << 20)] * 20 + [None]})
    row_counts = [
        len(part) for part in split_batches_by_size([batch.slice(0, 0), batch], 4 << 20)
    ]
    assert sum(row_counts) == 21 and max(row_counts) <= 4
