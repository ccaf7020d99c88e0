import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    create_documents_df,
    sort_nulls_last,
    find_component_ids,
    generate_text,
    to_sorted_tuples,
)
from tickwarden.llm import divide_skip as search
from tickwarden.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicates,
    find_similar_pairs,
)


def build_shingle_sets(rows, width):
    words = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for _, text in rows
    ]
    return [
        frozenset(
            tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1)) if w
        )
        for w in words
    ]


def brute_force_pairs(rows, width=5, threshold=Fraction(4, 5)):
    sets = build_shingle_sets(sort_nulls_last(rows), width)
    class_ids = {}
    members = [
        (i, class_ids.setdefault(shingles, i) if shingles else i)
        for (i, _), shingles in zip(sort_nulls_last(rows), sets)
    ]
    similar_pairs = [
        (a, b)
        for a, b in combinations(class_ids, 2)
        if len(a & b) >= threshold * len(a | b)
    ]
    return sort_nulls_last(
        (class_ids[a], class_ids[b], len(a & b), len(a & b) / len(a | b))
        for a, b in similar_pairs
    ), sort_nulls_last(members)


def brute_force_components(rows, width=5, threshold=Fraction(4, 5)):
    sets = build_shingle_sets(rows, width)
    ids = [doc_id for doc_id, _ in rows]
    component_ids = find_component_ids(
        ids,
        lambda i, j: sets[i]
        and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j]),
    )
    return sort_nulls_last(zip(ids, map(len, sets), component_ids))


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(4)}"
    return " ".join(words)


def make_numbered_text(start, count):
    return " ".join(f"n{i}" for i in range(start, start + count))


def odd_rows():
    long_text = generate_text(9, 120_000)
    return [
        (1, make_numbered_text(0, 14)),
        (2, make_numbered_text(0, 12)),
        (3, make_numbered_text(100, 104)),
        (4, make_numbered_text(100, 83)),
        (5, "Too\tShort"),
        (6, " too short "),
        (7, "too short indeed"),
        (8, "ÉCOLE"),
        (9, "école"),
        (10, None),
        (11, ""),
        (12, " \n "),
        (13, "same row twice"),
        (13, "same row twice"),
        (13, make_numbered_text(0, 13)),
        (None, "too short"),
        (None, "alone and without an id"),
        (20, long_text),
        (21, apply_random_edits(long_text, 500, random.Random(1))),
        (22, "la " * 5000),
        (23, "la la la la la"),
        *((50 - step, make_numbered_text(1000 + 5 * step, 60)) for step in range(12)),
    ]


def crowded_rows():
    rng = random.Random(4)
    shared_prefix = generate_text(77, 30)
    texts = [
        apply_random_edits(generate_text(0, 90), rng.randrange(5), rng)
        for _ in range(90)
    ]
    texts += [
        apply_random_edits(generate_text(1 + i % 12, 60 + i % 5), rng.randrange(3), rng)
        for i in range(60)
    ]
    texts += [
        f"{shared_prefix} {generate_text(100 + i, rng.randrange(1, 12))}"
        for i in range(50)
    ]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


def test_edge_cases_and_threshold_boundary_match_brute_force(spark):
    rows = odd_rows()
    actual = to_sorted_tuples(
        find_near_duplicates(create_documents_df(spark, rows)),
        "doc_id",
        "n_shingles",
        "component_id",
    )
    assert actual == brute_force_components(rows)
    assert {(2, 8, 1), (4, 79, 4), (50, 56, 39)} <= set(actual)


@pytest.mark.parametrize(
    "session, make_rows", [("roomy", odd_rows), ("cramped", crowded_rows)]
)
def test_returns_each_similar_class_pair_once_with_jaccard_score(
    sessions, session, make_rows
):
    rows = make_rows()
    pairs_df, members_df = find_similar_pairs(
        create_documents_df(sessions[session], rows), shard_sets=4
    )
    expected_pairs, expected_members = brute_force_pairs(rows)
    assert len(expected_pairs) > 10
    assert (
        to_sorted_tuples(pairs_df, "class_id", "other_class_id", "n_shared", "jaccard")
        == expected_pairs
    )
    assert to_sorted_tuples(members_df, "doc_id", "class_id") == expected_members


def test_dense_near_duplicates_match_brute_force_with_small_shards(cramped):
    rows = crowded_rows()
    result_df = find_near_duplicates(create_documents_df(cramped, rows), shard_sets=4)
    assert to_sorted_tuples(
        result_df, "doc_id", "n_shingles", "component_id"
    ) == brute_force_components(rows)


@pytest.mark.parametrize(
    "width, threshold", [(1, Fraction(7, 10)), (2, Fraction(1, 4))]
)
def test_dense_overlaps_with_custom_width_and_threshold(spark, width, threshold):
    rng = random.Random(width)
    rows = [
        (i, " ".join(rng.choices("abcdefghijklmnop", k=rng.randrange(3, 12))))
        for i in range(200)
    ]
    result_df = find_near_duplicates(
        create_documents_df(spark, rows), width, float(threshold), shard_sets=6
    )
    expected = brute_force_components(rows, width, threshold)
    assert (
        to_sorted_tuples(result_df, "doc_id", "n_shingles", "component_id") == expected
    )
    assert 20 < len({row[2] for row in expected}) < 190


def test_drop_near_duplicates_keeps_one_full_row_per_component(spark):
    docs_df = create_documents_df(
        spark,
        [
            (2, make_numbered_text(0, 40)),
            (1, make_numbered_text(0, 41)),
            (1, make_numbered_text(0, 41)),
            (3, None),
            (4, ""),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert to_sorted_tuples(deduped_df, "doc_id", "root") == [
        (1, "clash"),
        (3, "clash"),
        (4, "clash"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_empty_input_returns_no_pairs_or_members(spark):
    assert [
        df.count() for df in find_similar_pairs(create_documents_df(spark, []))
    ] == [0, 0]


@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 30)).map(sorted), st.integers(1, 5)),
        max_size=12,
    ),
    st.integers(1, 20),
)
def test_divide_skip_matches_brute_force_counts(posting_lists, min_weight):
    weights = Counter(
        entry for entries, weight in posting_lists for entry in entries * weight
    )
    assert list(search.divide_skip(posting_lists, min_weight)) == sorted(
        item for item in weights.items() if item[1] >= min_weight
    )


def test_query_skips_already_linked_group(monkeypatch):
    shard = search.ShardIndex(Fraction(4, 5))
    heappop_calls = []
    for _ in range(500):
        shard.add(
            search.ShingleSet(group=1, size=10, keys=list(range(10)), weights=[1] * 10)
        )
    original_heappop = search.heappop
    monkeypatch.setattr(
        search,
        "heappop",
        lambda heap: heappop_calls.append(1) or original_heappop(heap),
    )
    assert shard.link(
        search.ShingleSet(group=2, size=11, keys=list(range(10)), weights=[1] * 10)
    ) == [1]
    assert len(heappop_calls) <= 10
