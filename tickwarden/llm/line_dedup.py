"""Deduplicate passages across a corpus using sliding windows of consecutive lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    flatten,
    inline,
    lit,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from tickwarden.llm.corpus import doc_key, text_or_empty
from tickwarden.llm.expressions import bind, gaps_between, indices, merge_spans, span
from tickwarden.operators.lookup import join_lookup
from tickwarden.storage.scratch import stage

_WHITESPACE_CHARS = " \t\x0b\x0c\r"


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Keep the first occurrence of each window of `window_lines` consecutive lines and remove later duplicates.

    Lines are split on line feeds and trimmed before comparison. Blank lines do not count toward a window and are
    removed only when a duplicate window encloses them. Occurrences are ordered by `doc_id`, then line number, so
    duplicates within a document are also removed. Windows are compared by 128-bit hash to avoid shuffling lines.

    Returns one row per input row: `doc_id`, the remaining `text`, the original `n_lines`, `n_removed`, and
    `removed`, the merged spans of removed line numbers (zero-based, end exclusive).

    Null text becomes an empty string with no lines. Texts shorter than one window are unchanged. Null IDs sort
    last. Rows with the same ID and text are treated as one document and get the same result.
    """
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    lines = when(text_or_empty() != "", split(text_or_empty(), "\n")).otherwise(array())
    windows = stage(
        docs.select(doc_key(), inline(_hash_line_windows(lines, window_lines))),
        "line-windows",
    )

    position = struct("doc_key", "start")
    window_stats = windows.groupBy("window").agg(
        F.min(position).alias("first"), count("*").alias("n_seen")
    )
    duplicates = join_lookup(
        windows, window_stats.filter("n_seen > 1"), ["window"], key_rows="n_seen"
    ).filter(position != col("first"))
    duplicate_spans = sort_array(collect_set(struct("start", "end")))
    removals = duplicates.groupBy("doc_key").agg(
        merge_spans(duplicate_spans, touching=True).alias("removed")
    )

    docs_with_removals = join_lookup(
        docs.select(doc_key(), "text"), removals, ["doc_key"], "left"
    )
    removed_spans = coalesce("removed", array())
    return docs_with_removals.select(
        "doc_key.doc_id",
        bind(
            lines, lambda all_lines: _join_remaining_lines(all_lines, removed_spans)
        ).alias("text"),
        size(lines).cast("bigint").alias("n_lines"),
        aggregate(removed_spans, lit(0), lambda acc, x: acc + x["end"] - x["start"])
        .cast("bigint")
        .alias("n_removed"),
        removed_spans.alias("removed"),
    )


def _join_remaining_lines(lines: Column, removed_spans: Column) -> Column:
    def slice_lines(gap: Column) -> Column:
        return F.slice(lines, gap["start"] + 1, gap["end"] - gap["start"])

    return array_join(
        flatten(transform(gaps_between(removed_spans, size(lines)), slice_lines)), "\n"
    )


def _hash_line_windows(lines: Column, window_lines: int) -> Column:
    """Return the line span and hash of each sliding window of non-blank lines."""

    def hash_line(line: Column, line_number: Column) -> Column:
        content = btrim(line, lit(_WHITESPACE_CHARS))
        return when(
            content != "",
            struct(
                line_number.alias("number"), unhex(sha2(content, 256)).alias("hash")
            ),
        )

    def build_windows(hashed_lines: Column) -> Column:
        def hash_window(start: Column) -> Column:
            digest = unhex(
                sha2(
                    concat(
                        *(hashed_lines[start + k]["hash"] for k in range(window_lines))
                    ),
                    256,
                )
            )
            last_line = hashed_lines[start + window_lines - 1]
            return span(
                hashed_lines[start]["number"],
                last_line["number"] + 1,
                window=substring(digest, 1, 16),
            )

        return transform(indices(size(hashed_lines) - window_lines + 1), hash_window)

    return bind(array_compact(transform(lines, hash_line)), build_windows)
