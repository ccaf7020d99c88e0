"""Reconstruct conversations from event logs and render them for training, using only Spark SQL.

An event has a `conv_id`, the `turn` and `message_id` of its message, a `seq` that orders that message's events,
a `role`, a `text` and a `kind`:

- `message`, `edit` and `regenerate` overwrite the message's text;
- `delta` appends to it;
- `delete` removes the message until a later event overwrites its text.

The log is shuffled once, by conversation and turn range, then aggregated and rendered within each partition.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    create_map,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from tickwarden.functions.numbers import floor_div
from tickwarden.llm.corpus import text_or_empty
from tickwarden.llm.expressions import (
    bind,
    indices,
    prefix_sums,
    span,
    extract_substrings,
)

# Event kinds, in the order they are applied when they share a `seq`.
EVENT_KINDS = ("message", "edit", "regenerate", "delta", "delete")

# Control tokens: the beginning-of-sequence token and each role's opening and closing turn delimiters.
BOS_TOKEN = "<s>"
TURN_DELIMITERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ASSISTANT]", "</s>"),
}
# Turns with any other role are rendered as [ROLE]name[/ROLE]text[/TURN].
OTHER_ROLE_DELIMITERS = ("[ROLE]", "[/ROLE]", "[/TURN]")
CONTROL_STRINGS = (
    BOS_TOKEN,
    *(token for pair in TURN_DELIMITERS.values() for token in pair),
    *OTHER_ROLE_DELIMITERS,
)
# Escape sequences for the first character of a control token that appears in message text.
_HTML_ENTITIES = {"<": "&lt;", "[": "&#91;"}


def format_conversations(events: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Resolve events into final messages and render one row per conversation and turn range.

    Returns `conv_id`, `part` (`turn // turns_per_part`), `n_turns`, the rendered `text`, and `loss_spans`: the
    end-exclusive code point offsets of the assistant messages. Each part is a separate training example, which
    distributes very long conversations across tasks and limits row size.

    Duplicate events are dropped. Events with a null or unknown kind are ignored, and those with a null `seq` sort
    first. Null texts and roles default to empty strings, and a message takes the last non-null role of its events.
    Messages are ordered by turn (nulls last), with ties broken by role and text. Events with a null `conv_id` form
    one conversation. Extra columns are ignored, and conversations with no remaining messages are omitted.
    """
    if turns_per_part < 1:
        raise ValueError("a part needs at least one turn")
    turn = col("turn").cast("bigint")
    part = floor_div(turn, turns_per_part)
    event = struct(
        col("seq").cast("bigint").alias("seq"),
        array_position(lit(list(EVENT_KINDS)), col("kind")).alias("precedence"),
        col("kind"),
        col("role").cast("string").alias("role"),
        text_or_empty().alias("text"),
    )
    valid_events = events.filter(col("kind").isin(*EVENT_KINDS)).select(
        "conv_id",
        part.alias("part"),
        turn.alias("turn"),
        "message_id",
        event.alias("event"),
    )
    histories = valid_events.repartition("conv_id", "part").groupBy(
        "conv_id", "part", "turn", "message_id"
    )
    messages = histories.agg(
        bind(sort_array(collect_set("event")), _resolve_message).alias("message")
    )
    turn_struct = when(
        col("message").isNotNull(), struct("turn", "message.role", "message.text")
    )
    parts = messages.groupBy("conv_id", "part").agg(
        sort_array(collect_list(turn_struct)).alias("turns")
    )
    rendered = bind(transform("turns", _render_turn), _render_part)
    return parts.filter(size("turns") > 0).select(
        "conv_id", "part", inline(array(rendered))
    )


def escape_control_tokens(text: Column) -> Column:
    """Escape all control tokens in the text. Reversible with `unescape_control_tokens`."""
    text = replace(text, lit("&"), lit("&amp;"))
    for first_char, entity in _HTML_ENTITIES.items():
        suffixes = "|".join(
            re.escape(token[1:]) for token in CONTROL_STRINGS if token[0] == first_char
        )
        text = regexp_replace(text, f"{re.escape(first_char)}(?={suffixes})", entity)
    return text


def unescape_control_tokens(text: Column) -> Column:
    """Restore text escaped by `escape_control_tokens`."""
    for first_char, entity in _HTML_ENTITIES.items():
        text = replace(text, lit(entity), lit(first_char))
    return replace(text, lit("&amp;"), lit("&"))


def parse_turns(rendered: Column) -> Column:
    """Parse a rendered part into the `role` and unescaped `text` of each turn."""
    role_open, role_close, turn_close = map(re.escape, OTHER_ROLE_DELIMITERS)
    open_pattern = "|".join(
        [
            *(re.escape(pair[0]) for pair in TURN_DELIMITERS.values()),
            f"{role_open}(.*?){role_close}",
        ]
    )
    close_pattern = "|".join(
        [*(re.escape(pair[1]) for pair in TURN_DELIMITERS.values()), turn_close]
    )
    role_by_delimiter = create_map(
        *(lit(x) for role, pair in TURN_DELIMITERS.items() for x in (pair[0], role))
    )

    def parse_turn(turn: Column) -> Column:
        delimiter, role_name, text = (
            regexp_extract(turn, f"(?s)({open_pattern})(.*+)", group)
            for group in (1, 2, 3)
        )
        role = coalesce(
            try_element_at(role_by_delimiter, delimiter),
            unescape_control_tokens(role_name),
        )
        return struct(role.alias("role"), unescape_control_tokens(text).alias("text"))

    return bind(
        split(rendered, close_pattern),
        lambda turns: transform(F.slice(turns, 1, size(turns) - 1), parse_turn),
    )


def extract_loss_text(rendered: Column, loss_spans: Column) -> Column:
    """Concatenate and unescape the text covered by a part's loss spans."""
    return unescape_control_tokens(
        concat_ws("", extract_substrings(rendered, loss_spans))
    )


def _resolve_message(history: Column) -> Column:
    """Resolve a message's sorted events into its final role and text, or null if it was deleted."""

    def replay_from(reset_index: Column) -> Column:
        role = coalesce(
            try_element_at(array_compact(history["role"]), lit(-1)), lit("")
        )
        text = concat_ws("", F.slice(history["text"], reset_index + 1, size(history)))
        return when(
            history[reset_index]["kind"] != "delete",
            struct(role.alias("role"), text.alias("text")),
        )

    reset_indices = F.filter(
        indices(size(history)), lambda i: history[i]["kind"] != "delta"
    )
    return bind(coalesce(array_max(reset_indices), lit(0)), replay_from)


def _render_turn(turn: Column) -> Column:
    def get_delimiter(side: int, default: Column) -> Column:
        delimiter_by_role = create_map(
            *(
                lit(x)
                for role, pair in TURN_DELIMITERS.items()
                for x in (role, pair[side])
            )
        )
        return coalesce(try_element_at(delimiter_by_role, turn["role"]), default)

    role_open, role_close, turn_close = map(lit, OTHER_ROLE_DELIMITERS)
    return struct(
        get_delimiter(
            0, concat(role_open, escape_control_tokens(turn["role"]), role_close)
        ).alias("opening"),
        escape_control_tokens(turn["text"]).alias("body"),
        get_delimiter(1, turn_close).alias("closing"),
        (turn["role"] == "assistant").alias("is_learnt"),
    )


def _render_part(turns: Column) -> Column:
    def compute_loss_spans(turn_offsets: Column) -> Column:
        def get_body_span(turn: Column, i: Column) -> Column:
            start = len(BOS_TOKEN) + turn_offsets[i] + length(turn["opening"])
            return when(turn["is_learnt"], span(start, start + length(turn["body"])))

        return array_compact(transform(turns, get_body_span))

    def build_part(texts: Column) -> Column:
        return struct(
            size(turns).cast("bigint").alias("n_turns"),
            concat_ws("", lit(BOS_TOKEN), texts).alias("text"),
            bind(
                prefix_sums(transform(texts, lambda text: length(text))),
                compute_loss_spans,
            ).alias("loss_spans"),
        )

    return bind(
        transform(
            turns, lambda turn: concat(turn["opening"], turn["body"], turn["closing"])
        ),
        build_part,
    )
