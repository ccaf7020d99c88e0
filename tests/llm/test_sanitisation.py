"""All addresses, numbers and names in these tests are synthetic."""

import random
import re

import pytest

from tests.llm.support import (
    assert_native_plan,
    create_documents_df,
    generate_text,
    to_sorted_tuples,
)
from tickwarden.llm.pii_patterns import (
    PII_KINDS,
    sort_spans_by_start,
    kind_from_phrases,
    find_pii_spans,
)
from tickwarden.llm.sanitisation import SanitisationPolicy, find_personal_data, sanitise


def plain_mentions(text):
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_luhn_valid(value):
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(spark, texts):
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    rows = docs_df.select(
        "doc_id", sort_spans_by_start(find_pii_spans(docs_df["text"]))
    ).collect()
    return [
        [(span.kind, span.start, span.end) for span in spans]
        for _, spans in sorted(rows)
    ]


def test_pii_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = ["a@b.c", *"@.-+ _é😀\nx1", "25", "256", "0000255", "10.0.0.1", "1.2."]
    fragments += [
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "30569309025904",
        "+1 (555) 010-0199",
        "+30569309025904",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)]
    expected = list(map(plain_mentions, texts))
    assert collect_spans(spark, texts) == expected
    assert {kind for spans in expected for kind, _, _ in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_handles_long_character_runs_and_many_matches(spark):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + " @",
        "a@b" + ".c" * 100_000,
        "+" + "1 " * 100_000,
        "é a@b.c" * 20_000,
    ]
    expected = [
        [],
        [],
        [("email", 0, 200_003)],
        [],
        [("email", 7 * i + 2, 7 * i + 7) for i in range(20_000)],
    ]
    assert collect_spans(spark, texts) == expected


@pytest.mark.parametrize("session", ["roomy", "cramped"])
def test_quasi_identifiers_are_generalised_or_redacted(sessions, session):
    rows = [(i, f"common {generate_text(i, 20, 200)} harvest") for i in range(100)]
    rows += [
        (100 + i, f"😀 Harbourmaster Zyxel{'!' * i} common ann@x.org") for i in range(4)
    ]
    rows += [(110 + i, "copied only bob@x.org") for i in range(50)]
    rows += [(170, "harbourmaster without any entity"), (171, "unique words cyd@x.org")]
    result_df = find_personal_data(create_documents_df(sessions[session], rows))
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    assert rows_by_id[100].text == "😀 Har* [REDACTED] common [EMAIL]"
    spans = [(span.start, span.end, span.kind) for span in rows_by_id[100].spans]
    assert spans == [(2, 15, "generalised"), (16, 21, "removed"), (29, 38, "email")]
    assert (rows_by_id[110].text, rows_by_id[171].text) == (
        "copied only [EMAIL]",
        "unique words [EMAIL]",
    )
    assert all(
        rows_by_id[i].text == text and not rows_by_id[i].spans
        for i, text in rows
        if "@" not in text
    )
    assert_native_plan(result_df)


@pytest.mark.parametrize(
    "limit, expected", [(0.74, "[DIAGNOSIS] ins* 0"), (0.76, "[DIAGNOSIS] insulin 0")]
)
def test_disclosure_limit_is_fraction_of_entity_information_content(
    spark, limit, expected
):
    # The entity occurs in 4 of 64 texts (4 bits) and in half of those containing the term, leaving 1 bit undisclosed.
    texts = (
        [f"Diabetes insulin {i}" for i in range(4)] + ["insulin"] * 4 + ["inside"] * 56
    )
    policy = SanitisationPolicy(
        [*PII_KINDS, kind_from_phrases("diagnosis", ["diabetes", "hay fever"])], limit
    )
    result_df = find_personal_data(
        create_documents_df(spark, list(enumerate(texts))), policy
    )
    assert result_df.filter("doc_id = 0").first().text == expected


def test_sanitise_preserves_schema_and_row_count_for_edge_cases(spark):
    docs_df = create_documents_df(
        spark,
        [(1, None), (2, ""), (None, "at 10.0.0.1"), *[(3, "+30569309025904!")] * 2],
    )
    masked_df = sanitise(docs_df)
    assert masked_df.dtypes == docs_df.dtypes
    assert to_sorted_tuples(masked_df, "doc_id", "text") == [
        (1, None),
        (2, ""),
        (3, "[PHONE]!"),
        (3, "[PHONE]!"),
        (None, "at [IP]"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(create_documents_df(spark, [])).count() == 0
