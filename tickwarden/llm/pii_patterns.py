"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    forall,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from tickwarden.llm.expressions import bind, indices, find_match_spans, span


@dataclass(frozen=True)
class PiiKind:
    """A PII category. Its `pattern` runs only on texts that pass the much cheaper `may_hold` prefilter.

    Matches that fail `is_valid` are dropped. `identity` normalizes all mentions of an entity to the same value.
    """

    name: str
    pattern: str
    may_hold: Callable[[Column], Column] = lambda text: lit(True)
    is_valid: Callable[[Column], Column] = lambda value: lit(True)
    identity: Callable[[Column], Column] = lower


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def passes_luhn(reversed_digits: Column) -> Column:
        def weight_digit(i: Column) -> Column:
            digit = substring(reversed_digits, i + 1, 1).cast("int")
            return (
                when(i % 2 == 0, digit)
                .when(digit < 5, 2 * digit)
                .otherwise(2 * digit - 9)
            )

        checksum = aggregate(
            indices(length(reversed_digits)),
            lit(0),
            lambda acc, i: acc + weight_digit(i),
        )
        return when(
            length(reversed_digits).between(14, 19), checksum % 10 == 0
        ).otherwise(False)

    return bind(reverse(_extract_digits(value)), passes_luhn)


# The patterns anchor at the start of a run and use possessive quantifiers to avoid backtracking. This does not change
# the matches, but keeps runtime linear and stack depth constant on very long runs of letters or digits.
PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        may_hold=lambda text: text.contains("@"),
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        may_hold=lambda text: text.rlike("[0-9]"),
        is_valid=_is_ip_address,
        identity=lambda value: value,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        may_hold=lambda text: text.rlike("[0-9]"),
        is_valid=_is_card_number,
        identity=_extract_digits,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        may_hold=lambda text: text.contains("+"),
        is_valid=lambda value: length(_extract_digits(value)).between(10, 15),
        identity=_extract_digits,
    ),
)


def kind_from_phrases(name: str, phrases: Sequence[str]) -> PiiKind:
    """Build a `PiiKind` that matches the given words or phrases, such as names or diagnoses, case-insensitively."""
    if not phrases or not all(phrases):
        raise ValueError("a listed kind needs phrases, and none may be empty")
    alternation = "|".join(map(re.escape, sorted(phrases, key=len, reverse=True)))
    return PiiKind(
        name, rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{alternation})(?![\p{{L}}\p{{N}}])"
    )


def find_pii_spans(text: Column, kinds: Sequence[PiiKind] = PII_KINDS) -> Column:
    """Return all PII spans with their `kind` and `entity`, grouped by kind. Spans of different kinds may overlap."""

    def find_spans_for_kind(kind: PiiKind) -> Column:
        def label_match(match: Column) -> Column:
            entity = concat(lit(f"{kind.name}:"), kind.identity(match["value"]))
            return span(
                match["start"], match["end"], kind=lit(kind.name), entity=entity
            )

        valid_matches = F.filter(
            find_match_spans(text, kind.pattern),
            lambda match: kind.is_valid(match["value"]),
        )
        return when(
            kind.may_hold(text), transform(valid_matches, label_match)
        ).otherwise(array())

    return concat(*map(find_spans_for_kind, kinds))


def sort_spans_by_start(spans: Column) -> Column:
    """Sort spans by start offset, preserving the input order of ties."""
    keyed_spans = transform(
        spans,
        lambda x, i: struct(x["start"].alias("start"), i.alias("i"), x.alias("span")),
    )
    return sort_array(keyed_spans)["span"]
