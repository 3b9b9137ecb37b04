"""Test chat formatting on synthetic conversations, some of which mimic control strings."""

import random
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    PYTHON_NODES,
    group_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_final_plan, table
from tierwright.llm import chat

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = chat.ChatTemplate()


def make_edge_case_turns():
    rng = random.Random(1)
    fragments = [
        *TEMPLATE._controls(),
        "<",
        "[",
        "\\",
        "/s>",
        "|im_end|>",
        "\n",
        "$1",
        "𝒜",
    ]
    rows = [
        (
            10 + n % 9,
            n,
            rng.choice(["user", "assistant"]),
            "".join(rng.choices(fragments, k=8)),
        )
        for n in range(90)
    ]
    return rows + [
        (1, 0, "user", "nobody answers"),
        (2, None, "assistant", "no turn number"),
        (2, 1, None, None),
        (2, 2, "assistant", None),
        (2, 3, "assistant", "twice"),
        (2, 3, "assistant", "twice"),
        (2, 3, "tool<|im_sep|>\n", "a tie"),
        (3, 0, "assistant", generate_text(1, 40_000)),
        (3, 1, "user", ""),
        (None, 0, "user", "no id"),
        (None, 1, "assistant", "none needed"),
    ]


def test_each_reply_yields_one_example_with_full_context(spark):
    roles = ["system", "user", "assistant", "user", "assistant", "user"]
    turns = table(
        spark,
        [(1, n, role, f"é{n}") for n, role in enumerate(roles)][::-1],
        TURNS_SCHEMA,
    )
    rendered = [
        f"<|im_start|>{role}<|im_sep|>é{n}<|im_end|>" for n, role in enumerate(roles)
    ]
    result = chat.expand_replies(turns).orderBy("n_turns").collect()
    assert [
        (row.n_turns, row.text, row.text[row.loss_start : row.loss_end])
        for row in result
    ] == [
        (3, "".join(rendered[:3]), "é2<|im_end|>"),
        (5, "".join(rendered[:5]), "é4<|im_end|>"),
    ]


@pytest.mark.parametrize("segment_chars", [chat.SEGMENT_CHARS, 300])
def test_conversations_round_trip_through_examples(spark, segment_chars):
    rows, expected = make_edge_case_turns(), Counter()
    for conv_id, group in group_rows(rows, lambda row: row[0]).items():
        group = sorted(
            (turn is None, turn, role or "", text or "")
            for _, turn, role, text in group
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in group)
        replies = "".join(text for *_, role, text in group if role == "assistant")
        digests = [sha256(text.encode()).hexdigest() for text in (transcript, replies)]
        expected[conv_id, len(group), digests[0], len(replies), digests[1]] += 1
    turns = with_conflicting_columns(table(spark, rows, TURNS_SCHEMA))
    result = chat.audit_examples(
        chat.expand_replies(turns, TEMPLATE, False, True, segment_chars)
    )
    assert to_multiset(result.drop("formatted_chars", "n_examples")) == expected
    assert not [node for node in PYTHON_NODES if node in get_final_plan(result)]


def test_only_control_strings_are_escaped(spark):
    cases = {
        "a < b [1] \\n": "a < b [1] \\n",
        "</s>[INST]": "<\\/s>[\\INST]",
        "<\\s>": "<\\\\s>",
    }
    texts = table(spark, [(text,) for text in cases], "text string")
    assert dict(texts.select("text", TEMPLATE.escape(F.col("text"))).collect()) == cases


def test_long_conversation_is_fully_expanded_into_bounded_segments_across_tasks(
    spark, as_if_large
):
    roles = ["user", "assistant"]
    rows = [
        (1, n, roles[n % 2], generate_text(n, 2500 if n == 50 else 10))
        for n in range(400)
    ]
    rows += [(1, None, "assistant", "é")] * 100 + [(1, None, "user", "")] * 4000
    unanswered = [(2, n, "user", generate_text(n, 20)) for n in range(50)]
    examples = chat.expand_replies(
        table(spark, rows[::-1] + unanswered, TURNS_SCHEMA), segment_chars=5000
    )
    result = examples.withColumn("task", F.spark_partition_id()).collect()
    assert max(Counter(row.task for row in result).values()) < len(result) / 3

    rendered = [
        f"<|im_start|>{role}<|im_sep|>{text}<|im_end|>" for *_, role, text in rows
    ]
    assert max(len(row.text) for row in result) < 5000 + max(map(len, rendered))
    segments_by_turns = group_rows(sorted(result), lambda row: row.n_turns)
    assert list(segments_by_turns) == [
        n for n, row in enumerate(rows, 1) if row[2] == "assistant"
    ]
    for n_turns, segments in segments_by_turns.items():
        transcript = "".join(rendered[:n_turns])
        assert "".join(row.text for row in segments) == transcript
        assert all(transcript.startswith(row.text, row.offset) for row in segments)
        assert {row.is_last for row in segments} == {n_turns == 500}
        *context, target = (row.text[row.loss_start : row.loss_end] for row in segments)
        assert not any(context) and target == f"{rows[n_turns - 1][3]}<|im_end|>"


def test_rejects_overlapping_template_markers():
    with pytest.raises(ValueError, match="overlap"):
        chat.ChatTemplate(end="##")


def test_handles_empty_input(spark):
    assert (
        chat.audit_examples(chat.expand_replies(table(spark, [], TURNS_SCHEMA))).count()
        == 0
    )
