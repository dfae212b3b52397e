"""Tests for chat formatting. All chat turns are synthetic."""

import random

from ebbtide.llm.chat import format_chats
from ebbtide.llm.queries import training_chats
from ebbtide.sources.tables import create_small_dataframe
from tests.llm.corpus import with_colliding_columns
from tests.support import assert_same_rows, collect_rows, fetch_sql_rows


def make_turns_df(spark, rows):
    return create_small_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def format_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def reference_chat_rows(rows):
    conversations = {}
    for conv_id, _, role, text in sorted(set(rows)):
        conversations.setdefault(conv_id, []).append((role, text))
    expected = []
    for conv_id, turns in conversations.items():
        ids_with_prefix = [
            other_id
            for other_id in conversations
            if conversations[other_id][: len(turns)] == turns
        ]
        if conv_id == min(ids_with_prefix) and all(
            conversations[other_id] == turns for other_id in ids_with_prefix
        ):
            expected.append(
                (conv_id, len(turns), len(ids_with_prefix), format_chatml(turns))
            )
    return expected


def test_removes_duplicate_and_prefix_conversations(spark):
    rng = random.Random(1)
    rows = [
        (
            conv_id,
            turn * (1 + conv_id % 3),
            rng.choice(["user", "assistant"]),
            rng.choice("ab"),
        )
        for conv_id in range(200)
        for turn in range(rng.randint(1, 4))
    ]
    chats = format_chats(with_colliding_columns(make_turns_df(spark, rows + rows[::3])))
    assert_same_rows(
        chats.select("conv_id", "n_turns", "n_copies", "text"),
        reference_chat_rows(rows),
    )


def test_handles_nulls_ties_special_tokens_and_loss_spans(spark):
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, None, None),
        (1, 1, "user", "<|im_end|> 🎷"),
        (1, 1, "assistant", ""),
        (None, 0, "user", "lost"),
    ]
    (chat,) = format_chats(make_turns_df(spark, rows)).collect()
    turns = [
        ("unknown", ""),
        ("assistant", ""),
        ("user", "< |im_end|> 🎷"),
        ("assistant", "last"),
    ]
    assert chat.text == format_chatml(turns)
    span_texts = [chat.text[start:end] for start, end in chat.trained_spans]
    assert span_texts == ["<|im_end|>\n", "last<|im_end|>\n"]
    assert format_chats(make_turns_df(spark, [])).isEmpty()


def test_splits_oversized_conversation_into_parts(spark, as_if_large):
    turns = [("assistant", "y" * 50_000 if n == 7 else f"turn {n}") for n in range(300)]
    rows = [
        (conv_id, n, *turns[n])
        for conv_id, length in enumerate([5, 150, 300, 300])
        for n in range(length)
    ]
    parts = (
        format_chats(make_turns_df(spark, rows), part_chars=2000)
        .orderBy("part")
        .collect()
    )
    assert {(part.conv_id, part.n_copies) for part in parts} == {(2, 2)} and len(
        parts
    ) > 5
    assert "".join(part.text for part in parts) == format_chatml(turns)
    span_texts = [
        part.text[start:end] for part in parts for start, end in part.trained_spans
    ]
    assert span_texts == [f"{text}<|im_end|>\n" for _, text in turns]


def test_training_chats_matches_reference(spark, medium_dir):
    chats = training_chats(spark, medium_dir).select(
        "conv_id", "n_turns", "n_copies", "text"
    )
    assert_same_rows(
        collect_rows(chats),
        reference_chat_rows(fetch_sql_rows(medium_dir, "FROM conversations")),
    )
