"""Column expressions for arrays and text spans, optimised for very long documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_prepend,
    ceil,
    concat_ws,
    element_at,
    explode,
    flatten,
    floor,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

# Appending to an array copies it, so long arrays are scanned in blocks of this many elements.
_SCAN_BLOCK = 128
# `substring` scans from the start of the string, so long texts are first split into blocks of this many characters.
_TEXT_BLOCK = 256


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark otherwise re-evaluates it at each reference in a lambda."""
    return transform(F.array(value), lambda x: func(x))[0]


def indices(count: Column) -> Column:
    """Return an array of the integers in [0, count), which is empty if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count.cast("int") - 1)).otherwise(
        F.array().cast("array<int>")
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running aggregate of an integer array, with a leading zero, so one element longer than `values`.

    `combine` must be associative with zero as its identity, such as the sum or maximum of lengths.
    """

    def append_combined(acc: Column, value: Column) -> Column:
        return array_append(acc, combine(element_at(acc, -1), value))

    def scan(block: Column, start: Column) -> Column:
        return aggregate(block, F.array(start), append_combined)

    def scan_blocks(blocks: Column) -> Column:
        starts = scan(
            transform(blocks, lambda block: aggregate(block, lit(0), combine)), lit(0)
        )
        scanned = zip_with(
            blocks,
            F.slice(starts, 1, size(blocks)),
            lambda block, start: F.slice(scan(block, start), 2, _SCAN_BLOCK),
        )
        return array_prepend(flatten(scanned), 0)

    def split_into_blocks(array: Column) -> Column:
        block_indices = indices(ceil(size(array) / _SCAN_BLOCK))
        return transform(
            block_indices, lambda i: F.slice(array, i * _SCAN_BLOCK + 1, _SCAN_BLOCK)
        )

    return bind(bind(values, split_into_blocks), scan_blocks)


def prefix_sums(values: Column) -> Column:
    """Return the cumulative sums of an integer array, with a leading zero."""
    return prefix_scan(values, lambda acc, value: acc + value)


def span(start: Column, end: Column, **fields: Column) -> Column:
    """Build a struct of `start`, exclusive `end` and any additional named fields."""
    return struct(
        start.alias("start"),
        end.alias("end"),
        *(value.alias(name) for name, value in fields.items()),
    )


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as spans with code point offsets and the matched `value`."""

    def to_spans(matches: Column) -> Column:
        def compute_offset_deltas(gaps: Column) -> Column:
            return transform(
                matches, lambda match, i: F.length(gaps[i]) + F.length(match)
            )

        end_offsets = when(
            size(matches) > 0,
            prefix_sums(bind(split(text, pattern), compute_offset_deltas)),
        )
        return bind(
            end_offsets,
            lambda ends: transform(
                matches,
                lambda x, i: span(ends[i + 1] - F.length(x), ends[i + 1], value=x),
            ),
        )

    return bind(regexp_extract_all(text, lit(pattern), 0), to_spans)


def merge_spans(spans: Column, touching: bool = False) -> Column:
    """Merge overlapping spans, and also adjacent ones if `touching` is true.

    `spans` must be sorted by start. A merged span takes its other fields from the first span in it.
    """

    def merge(sorted_spans: Column, max_ends: Column) -> Column:
        def is_group_start(i: Column) -> Column:
            return (i == 0) | (sorted_spans[i]["start"] >= max_ends[i] + int(touching))

        def merge_groups(bounds: Column) -> Column:
            group_ids = indices(size(bounds) - 1)
            return transform(
                group_ids,
                lambda k: sorted_spans[bounds[k]].withField(
                    "end", max_ends[bounds[k + 1]]
                ),
            )

        return bind(
            array_append(
                F.filter(indices(size(sorted_spans)), is_group_start),
                size(sorted_spans),
            ),
            merge_groups,
        )

    def scan_and_merge(sorted_spans: Column) -> Column:
        return bind(
            prefix_scan(sorted_spans["end"], lambda a, b: greatest(a, b)),
            lambda max_ends: merge(sorted_spans, max_ends),
        )

    return bind(spans, scan_and_merge)


def gaps_between(spans: Column, length: Column) -> Column:
    """Return the gaps before, between and after sorted, disjoint spans, from 0 to `length`."""

    def build_gaps(sorted_spans: Column) -> Column:
        starts = array_prepend(sorted_spans["end"], 0)
        ends = array_append(sorted_spans["start"], length)
        return zip_with(starts, ends, lambda start, end: span(start, end))

    return bind(spans, build_gaps)


def extract_substrings(text: Column, spans: Column) -> Column:
    """Return the substring of `text` covered by each span."""

    def extract_span(blocks: Column, text_span: Column) -> Column:
        first, last = (
            floor(text_span[field] / _TEXT_BLOCK).cast("int")
            for field in ("start", "end")
        )
        block_text = concat_ws("", F.slice(blocks, first + 1, last - first + 1))
        return substring(
            block_text,
            text_span["start"] % _TEXT_BLOCK + 1,
            text_span["end"] - text_span["start"],
        )

    text_blocks = regexp_extract_all(text, lit(f"(?s).{{1,{_TEXT_BLOCK}}}+"), 0)
    return bind(
        text_blocks,
        lambda blocks: transform(
            spans, lambda text_span: extract_span(blocks, text_span)
        ),
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in `text`. Spans must be sorted by start; overlapping spans are merged and replaced once."""

    def splice(merged_spans: Column) -> Column:
        gap_texts = extract_substrings(text, gaps_between(merged_spans, F.length(text)))
        return concat_ws(
            "",
            zip_with(
                gap_texts,
                transform(merged_spans, replacement),
                lambda a, b: concat_ws("", a, b),
            ),
        )

    return when(size(spans) > 0, bind(merge_spans(spans), splice)).otherwise(text)


def document_frequencies(docs: DataFrame, terms: Column) -> DataFrame:
    """Count the documents (`n_docs`) that contain each `term`. Each `terms` array must be free of duplicates."""
    return (
        docs.select(explode(terms).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("n_docs"))
    )
