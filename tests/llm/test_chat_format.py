"""Tests for chat formatting. All chat turns are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from stagedoor.llm.chat_format import ChatTemplate, format_conversations
from tests.support import to_sorted_rows

SIMPLE_TEMPLATE = ChatTemplate(opening="[", after_role="]", closing=";")


def turns(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )


@pytest.mark.parametrize("large", [False, True])
def test_drops_duplicate_and_prefix_conversations(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(4)
    turn_choices = [(role, text) for role in ("user", "assistant") for text in "ab"]
    logs = [rng.choices(turn_choices, k=rng.randint(1, 4)) for _ in range(150)]
    logs += [[("user", str(turn)) for turn in range(length)] for length in (30, 31, 31)]
    rows = [
        (conv_id, conv_id + 3 * i, *turn)
        for conv_id, log in enumerate(logs)
        for i, turn in enumerate(log)
    ]
    rng.shuffle(rows)

    actual = defaultdict(str)
    parts_df = format_conversations(
        turns(spark, rows), SIMPLE_TEMPLATE, turns_per_row=3
    )
    for conv_id, n_copies, _, text in to_sorted_rows(
        parts_df, "conv_id", "n_copies", "part", "text"
    ):
        actual[conv_id, n_copies] += text
    assert actual == {
        (logs.index(log), logs.count(log)): "".join(
            f"[{role}]{text};" for role, text in log
        )
        for log in logs
        if not any(len(other) > len(log) and other[: len(log)] == log for other in logs)
    }


def test_trained_spans_cover_assistant_responses(spark):
    rows = [(1, 0, "user", "Hé \U0001f3b8"), (1, 1, "assistant", "Hi")]
    rows += [(1, 2, "user", "x" * 10**6), (1, 3, "assistant", "")]
    row = format_conversations(turns(spark, rows)).first()
    assert row.text.startswith(
        "<|im_start|>user\nHé \U0001f3b8<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n"
    )
    assert [row.text[start:end] for start, end in row.trained_spans] == [
        "Hi<|im_end|>\n",
        "<|im_end|>\n",
    ]


def test_handles_nulls_ties_duplicates_and_extra_columns(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        *[(1, 5, "user", "a")] * 2,
        (1, 0, None, None),
    ]
    rows += [(None, 0, "user", "no id"), (None, 1, "user", "either")]
    turns_df = turns(spark, rows).withColumns(
        {name: lit(9) for name in ("position", "part", "hash", "conversation")}
    )
    assert to_sorted_rows(
        format_conversations(turns_df, SIMPLE_TEMPLATE), "conv_id", "n_turns", "text"
    ) == [
        (None, 2, "[user]no id;[user]either;"),
        (1, 4, "[unknown];[user]a;[user]b;[user]last;"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(turns(spark, [])).collect() == []
