"""Test strict JSON decoding against Python's parser. All payloads, including the malformed ones, are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import isnotnull

from tests import brute_force
from tests.support import collect_rows
from tickwarden.functions.json_values import (
    ANY,
    INTEGER,
    NUMBER,
    STRING,
    variant_to_json,
    to_single_line_json,
)
from tickwarden.operators.json_payloads import with_json_document, with_json_fields
from tickwarden.sources.ticks import (
    decode_narrow,
    filter_quarantine_candidates,
    rejected,
    screen_narrow,
)

JSON_VALUES = [
    *(
        '"KRW-A"',
        '""',
        '"12.5"',
        '"true"',
        '"NaN"',
        '"-Infinity"',
        '"[1]"',
        '"\\uc6d0 \\"x\\"\\n"',
        '"원화"',
    ),
    *(
        "0",
        "-0",
        "12",
        "12.0",
        "-7.25",
        "8.7E7",
        "1e999",
        "0.1234567890123456789012345678901234567890123",
    ),
    *("9223372036854775807", "9223372036854775808", "-9223372036854775808"),
    *("true", "false", "null", "[]", '[1,"a"]', '{"x":1}'),
    *(
        "NaN",
        "Infinity",
        "01",
        "1.",
        ".5",
        "+1",
        "'single'",
        '"\\x41"',
        '"raw\ttab"',
        "tru",
        "",
    ),
]
WHOLE_PAYLOADS = [
    *(
        None,
        b"",
        b" ",
        b"{}",
        b"[]",
        b"17",
        b"null",
        b'"text"',
        b'[{"x":1}]',
        b' {"x":1} ',
        b'{\n "x": 1\r\n}',
    ),
    *(
        b'{"x":1',
        b'{"x":1}}',
        b'{"x":1} trailing',
        b'{"x":1}{"x":2}',
        b'{"x":1},{"x":2}',
        b'{"x":1,}',
        b"{x:1}",
    ),
    *(
        b'{"x":1,"x":2}',
        b'{"x":"a","x":2}',
        b'{"x":1,"x":null}',
        b'{"X":1}',
        b'{"y":{"x":1}}',
        b'{"\\u0078":3}',
    ),
    *(
        b'{"x":1,"_seal":5}',
        b'{"x":1,"_fault":"none"}',
        b'{"x":"\xff"}',
        b'\xef\xbb\xbf{"x":1}',
        b"1,2",
        b"1]",
    ),
]
PAYLOADS = [*(f'{{"x":{value}}}'.encode() for value in JSON_VALUES), *WHOLE_PAYLOADS]


def records(spark, payloads):
    return spark.createDataFrame(
        [(payload,) for payload in payloads], "record_value binary"
    )


@pytest.mark.parametrize(
    ("kind", "python_type"), [(STRING, str), (NUMBER, float), (INTEGER, int)]
)
def test_fields_are_extracted_only_when_type_matches(spark, kind, python_type):
    decoded_rows = collect_rows(
        with_json_fields(records(spark, PAYLOADS), "record_value", {"x": kind})
    )
    assert len(decoded_rows) == len(PAYLOADS)
    for row in decoded_rows:
        document = brute_force.parse(row["record_value"])
        assert row["is_object"] == isinstance(document, dict), row
        assert row["x"] == brute_force.get_typed_field(document, "x", python_type), row


def test_document_must_be_exactly_one_json_value(spark):
    parsed_df = with_json_document(records(spark, PAYLOADS), "record_value").withColumn(
        "document", isnotnull("document")
    )
    for row in collect_rows(parsed_df):
        document = brute_force.parse(row["record_value"])
        assert (row["document"], row["is_object"]) == (
            document is not brute_force.INVALID_JSON,
            isinstance(document, dict),
        )


def test_variant_field_round_trips_to_json(spark):
    decoded_df = with_json_fields(
        records(spark, PAYLOADS), "record_value", {"x": ANY}
    ).dropna(subset="x")
    rows = collect_rows(
        decoded_df.select("record_value", variant_to_json("x").alias("text"))
    )
    documents = map(brute_force.parse, PAYLOADS)
    assert len(rows) == sum(
        isinstance(document, dict) and "x" in document for document in documents
    )
    for row in rows:
        assert (
            brute_force.parse(row["text"])
            == brute_force.parse(row["record_value"])["x"]
        ), row


def test_single_line_json_unescapes_only_non_ascii_characters(spark):
    message = {
        "notice": "점검 😀 " * 100,
        "quoted": 'a "b" \\u00e9 \\\\ \n\x01',
        "book": {"depth": [1, None]},
    }
    json_df = spark.createDataFrame([(json.dumps(message, indent=1),)], "text string")
    [line] = json_df.select(to_single_line_json("text")).first()
    assert json.loads(line) == message
    assert "\n" not in line and "점검 😀" in line


def test_quarantine_prefilter_has_no_false_negatives(spark):
    tick = {
        "code": "KRW-A",
        "trade_price": 10.5,
        "trade_volume": 0.25,
        "raw_timestamp": 1_000,
        "timestamp": 1,
    }
    valid_payload = json.dumps(tick).encode()
    rng = random.Random(3)
    insertions = [b"", b"0", b'"', b"\\", b".", b"e999", b"\xff", b"\n", b"}"]
    mutated_payloads = [
        valid_payload[:offset]
        + rng.choice(insertions)
        + valid_payload[offset + delete_count :]
        for offset in range(len(valid_payload) + 1)
        for delete_count in (0, 0, 1, 1, 3)
    ]
    records_df = records(spark, [valid_payload, *mutated_payloads, *PAYLOADS])

    def collect_quarantined(df, decoder=decode_narrow):
        return sorted(
            map(str, collect_rows(rejected(decoder(df), "record_value", "reason")))
        )

    assert (
        collect_quarantined(filter_quarantine_candidates(records_df))
        == collect_quarantined(records_df)
        == collect_quarantined(records_df, screen_narrow)
    )
    assert filter_quarantine_candidates(records(spark, [valid_payload])).isEmpty()
