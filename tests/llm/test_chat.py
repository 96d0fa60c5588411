"""Test conversation snapshot deduplication against brute force, and chat template rendering. All turns are synthetic."""

from __future__ import annotations

from collections import Counter
from random import Random

from starmart.llm import chat
from starmart.llm.chat import (
    ChatTemplate,
    deduplicate_conversations,
    render_conversations,
)
from tests.llm.corpora import with_conflicting_columns
from tests.support import to_multiset, make_df

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_conversation_deduplication_matches_brute_force(wide_spark, monkeypatch):
    monkeypatch.setattr(chat, "_SLICE_TURNS", 3)
    random = Random(1)
    messages = [("user", "a"), ("user", "b"), ("assistant", "a")]
    conversations = [
        tuple(random.choices(messages, k=random.randint(1, 7))) for _ in range(600)
    ]
    rows = [
        (conv_id, conv_id + 2 * i, *turn)
        for conv_id, conv in enumerate(conversations)
        for i, turn in enumerate(conv)
    ]
    random.shuffle(rows)
    prefixes = {conv[:length] for conv in conversations for length in range(len(conv))}
    expected = [
        (conversations.index(conv), len(conv), count)
        for conv, count in Counter(conversations).items()
        if conv not in prefixes
    ]
    assert to_multiset(
        deduplicate_conversations(make_df(wide_spark, rows + rows[:100], TURNS_SCHEMA))
    ) == to_multiset(expected)


def test_renders_only_latest_snapshot_per_branch(spark):
    prefix = [(0, "user", "Hi \U0001f697"), (1, "assistant", "Hello")]
    conversations = {
        1: prefix[:1],
        2: prefix,
        3: [*prefix, (2, "user", "Bye"), (3, "assistant", "Ciao")],
    }
    conversations[4] = [prefix[0], (1, "assistant", "Hey")]
    turns = make_df(
        spark,
        [(conv_id, *turn) for conv_id, conv in conversations.items() for turn in conv],
        TURNS_SCHEMA,
    )
    long_conv, short_conv = (
        render_conversations(with_conflicting_columns(turns))
        .orderBy("conv_id")
        .collect()
    )
    assert (long_conv.conv_id, long_conv.n_turns, short_conv.conv_id) == (3, 4, 4)
    assert (
        short_conv.text
        == "<|im_start|>user\nHi \U0001f697<|im_end|>\n<|im_start|>assistant\nHey<|im_end|>\n"
    )
    assert [long_conv.text[start:end] for start, end in long_conv.trained_spans] == [
        "Hello<|im_end|>",
        "Ciao<|im_end|>",
    ]


def test_rendering_handles_nulls_ties_duplicates_and_injected_delimiters(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "x[/]y"),
        (1, 5, "user", "x[/]y"),
        (1, 5, "assistant", None),
    ]
    rows += [(1, 0, None, "é" * 100_000), (None, 0, "user", "lost")]
    (row,) = render_conversations(
        make_df(spark, rows, TURNS_SCHEMA), ChatTemplate("[[", ":", "[/]", "")
    ).collect()
    assert (
        row.text
        == f"[[unknown:{'é' * 100_000}[/][[assistant:[/][[user:x[ /]y[/][[user:last[/]"
    )


def test_long_conversation_is_split_into_parts_without_loss(wide_spark):
    rows = [(7, turn, "assistant", f"{turn}") for turn in range(25)]
    parts = (
        render_conversations(make_df(wide_spark, rows, TURNS_SCHEMA), turns_per_part=10)
        .orderBy("part")
        .collect()
    )
    assert [(row.part, row.n_turns, len(row.trained_spans)) for row in parts] == [
        (0, 25, 10),
        (1, 25, 10),
        (2, 25, 5),
    ]
    assert "".join(row.text for row in parts) == "".join(
        f"<|im_start|>assistant\n{n}<|im_end|>\n" for n in range(25)
    )


def test_empty_input_renders_no_rows(spark):
    assert render_conversations(make_df(spark, [], TURNS_SCHEMA)).collect() == []
