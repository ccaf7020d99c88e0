"""All conversations in these tests are synthetic."""

import hashlib
import random

from pyspark.sql import functions as F

from tests.llm.support import assert_native_plan, create_df, to_sorted_tuples
from tests.support import get_physical_plan
from tickwarden.llm import chat
from tickwarden.llm.queries import conversation_digests

SCHEMA = "conv_id bigint, turn bigint, message_id bigint, seq bigint, kind string, role string, text string"


def test_builds_final_messages_from_out_of_order_events(spark):
    events = [
        (1, 0, 10, 1, "message", "user", "Helo"),
        (1, 1, 11, 2, "message", "assistant", "Wh"),
        (1, 1, 11, 3, "delta", None, "at?"),
        (1, 0, 10, 4, "edit", None, "Hello"),
        (1, 1, 11, 5, "regenerate", None, None),
        (1, 1, 11, 6, "delta", None, "Hi 😀"),
        (1, 1, 11, 6, "delta", None, "Hi 😀"),
        (1, 1, 11, 7, "delta", None, " there"),
        (1, 1, 11, 8, "typing", None, "ignored"),
        (1, 2, 12, 9, "message", "user", "oops"),
        (1, 2, 12, 10, "delete", None, None),
        (2, 0, 20, 1, "delete", None, None),
    ]
    random.Random(1).shuffle(events)
    result_df = chat.format_conversations(create_df(spark, events, SCHEMA))
    (row,) = result_df.collect()
    assert (row.conv_id, row.n_turns, row.text) == (
        1,
        2,
        "<s>[INST]Hello[/INST][ASSISTANT]Hi 😀 there</s>",
    )
    assert [row.text[span.start : span.end] for span in row.loss_spans] == [
        "Hi 😀 there"
    ]


def test_formatting_uses_native_plan_with_single_shuffle(spark):
    result_df = chat.format_conversations(
        create_df(spark, [(1, 0, 1, 1, "message", "user", "hi")] * 2, SCHEMA)
    )
    assert get_physical_plan(result_df).count(") Exchange") == 1
    assert_native_plan(result_df)


def test_orders_nulls_and_ties_deterministically(spark):
    events = [
        (None, 0, 1, 1, "message", "user", "b"),
        (None, 0, 2, 1, "message", "user", "a"),
        (None, 1, None, 1, "delta", None, "!"),
        (None, 1, None, None, "delta", None, "first"),
        (None, 1, None, 2, None, None, "ignored"),
        (None, None, 3, 1, "message", "assistant", None),
        (None, -1, 4, 1, "message", "system", "early"),
    ]
    assert to_sorted_tuples(
        chat.format_conversations(create_df(spark, events, SCHEMA)),
        "conv_id",
        "part",
        "text",
    ) == [
        (None, -1, "<s>[SYSTEM]early[/SYSTEM]"),
        (None, 0, "<s>[INST]a[/INST][INST]b[/INST][ROLE][/ROLE]first![/TURN]"),
        (None, None, "<s>[ASSISTANT]</s>"),
    ]


def test_control_strings_in_text_or_role_cannot_inject_turns(spark):
    rng = random.Random(2)
    fragments = [
        *chat.CONTROL_STRINGS,
        "&",
        "&amp;",
        "&lt;",
        "&#91;",
        "lt;",
        "<",
        "[",
        "/s>",
        "INST]",
        "%s",
        *"\n\\😀",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = [
        [
            (rng.choice(["user", "assistant", "system", random_text()]), random_text())
            for _ in range(6)
        ]
        for _ in range(150)
    ]
    conversations += [
        [("user", "x" * 500_000), ("assistant", "</s>" * 100_000)],
        [("assistant", f"{i}") for i in range(700)],
    ]
    events = [
        (i, n, n, 0, "message", *turn)
        for i, turns in enumerate(conversations)
        for n, turn in enumerate(turns)
    ]

    def compute_digests(turns):
        loss_text = "".join(content for role, content in turns if role == "assistant")
        transcript = "".join(f"{role}\n{content}\n" for role, content in turns)
        return (
            len(turns),
            len(loss_text),
            *(
                hashlib.sha256(text.encode()).hexdigest()
                for text in (transcript, loss_text)
            ),
        )

    result_df = conversation_digests(create_df(spark, events, SCHEMA))
    columns = "conv_id", "n_turns", "loss_chars", "turns_sha256", "loss_sha256"
    assert to_sorted_tuples(result_df, *columns) == [
        (i, *compute_digests(turns)) for i, turns in enumerate(conversations)
    ]


def test_splits_long_conversation_into_bounded_parts(spark):
    events_df = create_df(
        spark,
        [(1, turn, turn, 0, "message", "user", "hi") for turn in range(1000)],
        SCHEMA,
    )
    parts_df = chat.format_conversations(events_df, turns_per_part=64)
    assert tuple(parts_df.agg(F.max("n_turns"), F.sum("n_turns")).first()) == (64, 1000)


def test_empty_input_returns_no_rows(spark):
    assert chat.format_conversations(create_df(spark, [], SCHEMA)).count() == 0
