"""Tests for collapsing conversation snapshots and rendering chat templates. All chat turns are synthetic."""

from __future__ import annotations

import random
import re

from tests.support import assert_same_rows, get_final_plan, rows_of
from trackmart.llm import chat
from trackmart.llm.chat import ChatTemplate, collapse_snapshots, render_conversations
from trackmart.session import create_literal_df

COLUMNS = {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"}


def turns(spark, rows):
    return create_literal_df(spark, rows, COLUMNS).selectExpr(
        "*", "'x' AS position", "'x' AS content", "'x' AS serial"
    )


def test_collapse_drops_only_duplicate_and_prefix_conversations(spark, monkeypatch):
    monkeypatch.setattr(chat, "_SLICE_TURNS", 3)
    rng = random.Random(1)
    messages = [
        ("user", "a"),
        ("user", "b"),
        ("assistant", "a"),
        ("use", "ra"),
        (None, "a"),
    ]
    logs = [rng.choices(messages, k=rng.randint(1, 4)) for _ in range(150)] + [
        rng.choices(messages, k=40)
    ]
    logs += [logs[-1][:size] for size in range(1, 41)] + [logs[-1][::-1]]
    rows = [
        (n, position * (n % 3 + 1) - n, *turn)
        for n, log in enumerate(logs)
        for position, turn in enumerate(log)
    ]
    expected = [
        (n, position // 3, position, *turn)
        for n, log in enumerate(logs)
        if logs.index(log) == n
        and not any(other[: len(log)] == log != other for other in logs)
        for position, turn in enumerate(log)
    ]
    shuffled_df = turns(spark, rng.sample(rows * 2, 2 * len(rows))).repartition(5)
    assert_same_rows(collapse_snapshots(shuffled_df, part_turns=3).collect(), expected)


def test_renders_edge_case_turns_and_trained_spans_without_python_udfs(spark):
    long_text = "𝄞 " * 100_000
    rows = [
        (1, 0, "user", long_text),
        (1, 0, "user", long_text),
        (1, None, "assistant", "é!"),
        (1, 5, None, None),
    ]
    rows += [
        (None, 0, "user", "lost"),
        *((conv_id, 0, "user", text) for conv_id in (2, 3) for text in "ab"),
    ]
    rendered_df = render_conversations(collapse_snapshots(turns(spark, rows)))
    first, tied = rendered_df.orderBy("conv_id").collect()
    assert first.text == (
        f"<|im_start|>user\n{long_text}<|im_end|>\n<|im_start|>unknown\n<|im_end|>\n<|im_start|>assistant\né!<|im_end|>\n"
    )
    assert [first.text[start:end] for start, end in first.trained_spans] == [
        "é!<|im_end|>\n"
    ]
    assert (tied.conv_id, tied.n_turns, tied.trained_spans) == (2, 2, [])
    assert not re.search("Python|Arrow|Pandas", get_final_plan(rendered_df))


def test_splits_long_conversation_into_parts(spark):
    turns_df = turns(spark, [(1, n, "qa"[n % 2], str(n)) for n in range(5)])
    parts_df = render_conversations(
        collapse_snapshots(turns_df, part_turns=2), ChatTemplate("[", "]", ";", "a")
    )
    expected = [
        (0, "[q]0;[a]1;", [(8, 10)]),
        (1, "[q]2;[a]3;", [(8, 10)]),
        (2, "[q]4;", []),
    ]
    assert rows_of(parts_df.select("part", "text", "trained_spans")) == expected


def test_empty_input_returns_no_conversations(spark):
    assert render_conversations(collapse_snapshots(turns(spark, []))).count() == 0
