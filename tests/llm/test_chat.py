"""Tests for chat formatting. All conversations are synthetic."""

import random

from pyspark.sql import functions as F

from martkit.llm.chat import format_conversations
from tests.llm.corpus import sort_rows
from tests.tables import create_df

CHAT_SCHEMA = "conv_id long, turn long, role string, text string"


def rendered(turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def build_turn_rows(conversations: dict[int, list[tuple]]) -> list[tuple]:
    return [
        (conv_id, conv_id + 2 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]


def test_drops_duplicate_and_prefix_conversations(spark, capsys):
    rng = random.Random(1)
    turn_choices = [
        (role, text) for role in ("user", "assistant") for text in ("hi", "ok")
    ]
    chats = {
        conv_id: rng.choices(turn_choices, k=rng.randint(1, 4))
        for conv_id in range(150)
    }
    expected = [
        (conv_id, len(turns), list(chats.values()).count(turns), rendered(turns))
        for conv_id, turns in chats.items()
        if not any(
            other[: len(turns)] == turns and (other != turns or other_id < conv_id)
            for other_id, other in chats.items()
        )
    ]
    result_df = format_conversations(
        create_df(spark, build_turn_rows(chats), CHAT_SCHEMA)
    )
    assert (
        sort_rows(result_df.select("conv_id", "n_turns", "copies", "text").collect())
        == expected
    )
    result_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_long_conversation_is_hashed_in_slices_and_rendered_in_parts(cramped):
    turns = [("user", f"question {i}") for i in range(300)]
    chats = {1: turns[:299], 2: turns, 3: turns[:5], 4: [turns[1], turns[0]]}
    result_df = format_conversations(
        create_df(cramped, build_turn_rows(chats), CHAT_SCHEMA), turns_per_part=128
    )
    rows = sort_rows(result_df.select("conv_id", "part", "text").collect())
    assert [row[:2] for row in rows] == [(2, 0), (2, 1), (2, 2), (4, 0)]
    assert "".join(row[2] for row in rows[:3]) == rendered(turns)


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    long_text = "é" * 100_000
    rows = [
        (1, None, "assistant", long_text),
        *[(1, 0, None, None)] * 2,
        (1, 1, "assistant", "yes"),
    ]
    rows += [(2, 0, "user", "a"), (2, 0, "user", "b"), (None, 0, "user", "lost")]
    turns_df = create_df(spark, rows, CHAT_SCHEMA).withColumns(
        {"place": F.lit(1), "position": F.lit(1)}
    )
    first, second = format_conversations(turns_df).orderBy("conv_id").collect()
    assert first.text == rendered(
        [("unknown", ""), ("assistant", "yes"), ("assistant", long_text)]
    )
    assert [first.text[start:end] for start, end in first.trained_spans] == [
        "yes",
        long_text,
    ]
    assert (second.n_turns, second.trained_spans) == (2, [])


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(create_df(spark, [], CHAT_SCHEMA)).isEmpty()
