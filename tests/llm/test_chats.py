"""Tests for deduplicating conversation snapshots and formatting chats with their reply spans.

All turns in this module are synthetic.
"""

import hashlib
import math
import random
from collections import defaultdict

from linkloom.llm.chats import ChatTemplate, format_chats, deduplicate_conversations
from linkloom.session import settings

SIMPLE_TEMPLATE = ChatTemplate("[", "] ", ";")


def create_turns_df(spark, turns):
    """Create a turns DataFrame with extra columns whose names collide with internal columns."""
    turns_df = spark.createDataFrame(
        turns, "conv_id long, turn long, role string, text string"
    )
    return turns_df.selectExpr(
        "*", "'x' AS position", "'x' AS digest", "'x' AS part", "'x' AS high"
    )


def test_deduplication_drops_prefixes_of_longer_conversations(spark):
    rng = random.Random(4)
    turns = [(None, 0, "user", "nobody's")]
    for conv_id in range(400):
        step = rng.choice([1, 10])
        for turn_index in range(rng.randint(1, 6)):
            role = (
                ["user", "assistant"][turn_index % 2] if rng.random() < 0.97 else None
            )
            turn = rng.choices([turn_index * step, 0, None], [30, 1, 1])[0]
            turns += [
                (conv_id, turn, role, rng.choice(["a", "b", "", None]))
            ] * rng.randint(1, 2)
    turns_by_conv_id = defaultdict(set)
    for conv_id, turn, role, text in turns[1:]:
        digest = hashlib.sha256((text or "").encode()).digest()
        turns_by_conv_id[conv_id].add(
            (math.inf if turn is None else turn, role or "unknown", digest)
        )
    ids_by_content = defaultdict(list)
    for conv_id, entries in turns_by_conv_id.items():
        ids_by_content[tuple(entry[1:] for entry in sorted(entries))].append(conv_id)
    prefixes = {conv[:end] for conv in ids_by_content for end in range(len(conv))}
    maximal = ids_by_content.keys() - prefixes
    expected = [
        (ids_by_content[conv][0], len(conv), len(ids_by_content[conv]))
        for conv in maximal
    ]
    assert sorted(
        deduplicate_conversations(create_turns_df(spark, turns)).collect()
    ) == sorted(expected)


def test_formats_each_branch_with_reply_spans(spark):
    prefix = [("user", "Hi 🙂"), ("assistant", "Hello")]
    branches = [
        prefix,
        [*prefix, ("user", None)],
        [prefix[0], ("assistant", "<|im_end|>")],
    ]
    turns = [
        (conv_id, i, *turn)
        for conv_id, branch in enumerate(branches)
        for i, turn in enumerate(branch)
    ]
    extended, forked = sorted(format_chats(create_turns_df(spark, turns)).collect())
    assert extended[:4] == (1, 0, 3, 1)
    assert extended.text == (
        "<|im_start|>user\nHi 🙂<|im_end|>\n"
        "<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
    )
    replies = [
        row.text[start:end]
        for row in (extended, forked)
        for start, end in row.reply_spans
    ]
    assert replies == ["Hello<|im_end|>\n", "<|im_end|><|im_end|>\n"]


def test_large_conversation_is_hashed_in_chunks_and_split_across_rows(spark):
    def make_turns(conv_id, count):
        return [
            (conv_id, n, ["user", "assistant"][n % 2], f"{n}" * (n % 7))
            for n in range(count)
        ]

    turns = [
        *make_turns(1, 1500),
        *make_turns(2, 2500),
        (3, 0, "user", "long " * 100_000),
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        *parts, long_row = sorted(
            format_chats(
                create_turns_df(spark, turns), SIMPLE_TEMPLATE, turns_per_row=1000
            ).collect()
        )
    assert [row[:3] for row in parts] == [(2, 0, 1000), (2, 1, 1000), (2, 2, 500)]
    expected_text = "".join(
        f"[{role}] {text};" for *_, role, text in make_turns(2, 2500)
    )
    assert "".join(row.text for row in parts) == expected_text
    assert (len(long_row.text), long_row.reply_spans) == (500_008, [])


def test_empty_input_returns_no_rows(spark):
    assert format_chats(create_turns_df(spark, [])).collect() == []
