"""The repositories, copyright holders and headers in these tests are synthetic."""

import math
import re
from collections import Counter
from itertools import chain

import pytest

from tests.llm.support import (
    assert_native_plan,
    create_df,
    sort_nulls_last,
    generate_text,
    to_sorted_tuples,
)
from tickwarden.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from tickwarden.llm.licenses import scan_licenses

SCHEMA = "doc_id bigint, repo string, path string, text string"
MIT_FILE = "MIT License\n\nCopyright (c) Someone. All rights reserved.\n\n" + TEMPLATES[
    "MIT"
][-1].replace(", ", ",\n")
GPL_HEADER = """/* A tool.
 *
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 */

int main() {}"""
BSD_FILE = "Copyright Someone\nAll rights reserved.\n\n" + TEMPLATES["BSD-2-Clause"][
    -1
].replace(". ", ".\n\n")
BSD_HEADER = (
    "# "
    + TEMPLATES["BSD-3-Clause"][-1].replace(". ", ".\n#\n# ")
    + f"\n{generate_text(2, 500)}"
)
LONG_LICENSED_TEXT = f"{generate_text(1, 100_000)}\nLicensed under CC BY-NC 4.0.\nend"
APACHE_NOTICE = "Licensed under the Apache License, Version 2.0."


@pytest.mark.parametrize("session", ["roomy", "cramped"])
def test_uses_header_license_or_inherits_from_nearest_license_file(sessions, session):
    cases = [
        ((1, "a", "LICENSE", MIT_FILE), ("MIT", "own", None)),
        ((2, "a", "src/deep/er/main.py", "print()"), ("MIT", "inherited", "LICENSE")),
        ((3, "a", "src/tool.c", GPL_HEADER), ("GPL-3.0", "own", None)),
        ((4, "a", "vendor/COPYING.txt", APACHE_NOTICE), ("Apache-2.0", "own", None)),
        (
            (5, "a", "./vendor//lib/x.c", None),
            ("Apache-2.0", "inherited", "vendor/COPYING.txt"),
        ),
        ((6, "a", "vendored/x.c", ""), ("MIT", "inherited", "LICENSE")),
        ((7, "a", "docs/LICENSE.md", "Ask us."), ("MIT", "inherited", "LICENSE")),
        ((8, "a", None, "no path"), (None, None, None)),
        ((9, "b", "src/license.py", APACHE_NOTICE), ("Apache-2.0", "own", None)),
        (
            (10, "b", "src/main.py", "I lost my driving license under the sofa."),
            (None, None, None),
        ),
        ((11, "b", "book.txt", LONG_LICENSED_TEXT), ("CC-BY-NC-4.0", "own", None)),
        (
            (12, "b", "closed.txt", "Text.\nAll rights reserved."),
            (ALL_RIGHTS_RESERVED, "own", None),
        ),
        ((15, "c", "COPYING", BSD_FILE), ("BSD-2-Clause", "own", None)),
        ((16, "c", "tool.py", BSD_HEADER), ("BSD-3-Clause", "own", None)),
        (
            (17, None, "LICENSE-MIT", "Released under the MIT License."),
            ("MIT", "own", None),
        ),
        ((18, None, "LICENSE-APACHE", APACHE_NOTICE), ("Apache-2.0", "own", None)),
        *[((None, None, "same.c", "x"), ("Apache-2.0", "inherited", "LICENSE-APACHE"))]
        * 50,
    ]
    result_df = scan_licenses(
        create_df(sessions[session], [row for row, _ in cases], SCHEMA)
    )
    expected = sort_nulls_last((row[0], *license_info) for row, license_info in cases)
    assert (
        to_sorted_tuples(result_df, "doc_id", "license", "origin", "license_path")
        == expected
    )
    assert_native_plan(result_df)


def test_cosine_similarity_matches_reference_tfidf(spark):
    headers = [
        "Licensed under the MIT license, or so",
        "licence: the the GNU Public License 2",
        "Apache license 2.0",
    ]
    texts = [*headers, "the text", "under the tree", "public version"]
    term_counts = {
        text: Counter(re.findall(r"[a-z]+|[0-9]+", text.lower()))
        for text in chain(texts, *TEMPLATES.values())
    }

    def compute_tfidf(text):
        idf = {
            term: 1 + math.log(7 / (1 + sum(term in term_counts[doc] for doc in texts)))
            for term in term_counts[text]
        }
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in term_counts[text].items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def find_best_match(header):
        return max(
            (
                sum(
                    weight * compute_tfidf(template).get(term, 0)
                    for term, weight in compute_tfidf(header).items()
                ),
                name,
            )
            for name, templates in TEMPLATES.items()
            for template in templates
        )

    files_df = create_df(
        spark, [(i, "a", f"{i}.c", text) for i, text in enumerate(texts)], SCHEMA
    )
    result_df = scan_licenses(files_df, min_cosine=0.1)
    expected = [
        (i, pytest.approx(find_best_match(header)[0]), find_best_match(header)[1])
        for i, header in enumerate(headers)
    ]
    assert (
        to_sorted_tuples(
            result_df.dropna(subset="license"), "doc_id", "cosine", "license"
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_df(spark, [], SCHEMA)).count() == 0
