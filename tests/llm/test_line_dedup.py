import random

from tests.llm.support import (
    assert_native_plan,
    create_documents_df,
    sort_nulls_last,
    to_sorted_tuples,
)
from tickwarden.llm.line_dedup import remove_repeated_lines


def brute_force_dedup(rows):
    seen, results = set(), {}
    for row in sort_nulls_last(set(rows)):
        lines, removed_indices = row[1].split("\n") if row[1] else [], set()
        non_blank_lines = [
            (index, line.strip()) for index, line in enumerate(lines) if line.strip()
        ]
        for window in zip(non_blank_lines, non_blank_lines[1:], non_blank_lines[2:]):
            indices, contents = zip(*window)
            if contents in seen:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(contents)
        text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        results[row] = row[0], text, len(lines), len(removed_indices)
    return sort_nulls_last(results[row] for row in rows)


def test_removes_later_occurrences_and_merges_overlapping_spans(spark):
    rows = [
        (2, "intro\n a\n\nb \nc\nd\nend"),
        (1, "a\nb\nc\nd"),
        (3, "a\nb"),
        (4, "x\nx\nx\nx\nx"),
        (5, "a\nb\nc\nb\nc\nd"),
    ]
    result_df = remove_repeated_lines(create_documents_df(spark, rows))
    assert to_sorted_tuples(result_df, "doc_id", "text", "removed") == [
        (1, "a\nb\nc\nd", []),
        (2, "intro\nend", [(1, 6)]),
        (3, "a\nb", []),
        (4, "x", [(1, 5)]),
        (5, "", [(0, 6)]),
    ]
    assert_native_plan(result_df)


def test_edge_cases_and_skewed_windows_match_brute_force(cramped):
    rng = random.Random(3)

    def generate_lines(count, n_variants):
        return "\n".join(
            rng.choice(["", " \r", "line {}", "é{}"]).format(rng.randrange(n_variants))
            for _ in range(count)
        )

    rows = [
        (
            i,
            generate_lines(rng.randrange(14), 3)
            + "\nfooter 1\nfooter 2\nfooter 3" * (i % 2),
        )
        for i in range(150)
    ]
    rows += [
        (200, None),
        (201, ""),
        (202, "\n\n"),
        (203, generate_lines(40_000, 20)),
        (None, rows[1][1]),
        rows[1],
        rows[3],
    ]
    result_df = remove_repeated_lines(create_documents_df(cramped, rows))
    assert to_sorted_tuples(
        result_df, "doc_id", "text", "n_lines", "n_removed"
    ) == brute_force_dedup(rows)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(create_documents_df(spark, [])).count() == 0
