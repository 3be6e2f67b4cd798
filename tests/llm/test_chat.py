"""Tests for chat rendering and role repair, checked by exhaustive search on synthetic chats."""

import heapq
import math
import random
import re
from functools import cache
from itertools import product
from operator import itemgetter

from larder.llm import queries
from larder.llm.chat import ChatTemplate, format_chats

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}
VALID_ROLE_PATTERN = re.compile("s?ua([ut]a)*")
SIMPLE_TEMPLATE = ChatTemplate("[{role}:", "]", "+")


def turns(spark, rows):
    schema = (
        "conv_id long, turn long, role string, text string, part string, chat string"
    )
    return spark.createDataFrame([(*row, "mine", "mine") for row in rows], schema)


@cache
def min_merge_insert_cost(roles):
    """Find the minimum merge and insertion cost to make ``roles`` valid by uniform-cost search."""
    frontier, seen = [(0, roles)], set()
    while True:
        cost, roles = heapq.heappop(frontier)
        if VALID_ROLE_PATTERN.fullmatch(roles):
            return cost
        # No edit removes a system message, so one that follows another role cannot be repaired.
        if roles in seen or "s" in roles.lstrip("s"):
            if not frontier:
                return math.inf
            continue
        seen.add(roles)
        for i in range(len(roles) + 1):
            for role in "ua":
                heapq.heappush(frontier, (cost + 2, roles[:i] + role + roles[i:]))
            if 0 < i < len(roles) and roles[i - 1] == roles[i]:
                heapq.heappush(frontier, (cost + 1, roles[:i] + roles[i + 1 :]))


def min_repair_cost(chat):
    def compute_relabel_cost(roles):
        return sum(
            0.5 if old == "?" else 3.5 * (old != new) for old, new in zip(chat, roles)
        )

    candidates = map("".join, product("suat", repeat=len(chat)))
    return min(
        compute_relabel_cost(roles) + min_merge_insert_cost(roles)
        for roles in candidates
    )


def test_all_short_chats_get_valid_minimum_cost_repair(spark):
    chats = [
        "".join(roles) for size in range(1, 5) for roles in product(ROLES, repeat=size)
    ]
    rows = [
        (n, i, ROLES[c], str(i))
        for n, chat in enumerate(chats)
        for i, c in enumerate(chat)
    ]
    formatted = format_chats(turns(spark, rows), template=SIMPLE_TEMPLATE).collect()
    assert len(formatted) == len(chats)
    for row in formatted:
        assert VALID_ROLE_PATTERN.fullmatch(
            "".join(message.role[0] for message in row.messages)
        )
        assert re.findall(r"\d", row.text) == [
            str(i) for i in range(len(chats[row.conv_id]))
        ]
        assert row.repair_cost == min_repair_cost(chats[row.conv_id])


def test_renders_text_with_message_spans(spark):
    messages = [("assistant", "Hello 😀"), (" Human", "a"), ("user", "b<|im_end|>")]
    (row,) = format_chats(
        turns(spark, [(1, i, *turn) for i, turn in enumerate(messages)])
    ).collect()
    assert row.text == (
        "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\nHello 😀<|im_end|>\n"
        "<|im_start|>user\na\n\nb<\\|im_end|><|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    )
    contents = [(row.text[m.start : m.stop], m.turns) for m in row.messages]
    assert contents == [("", 0), ("Hello 😀", 1), ("a\n\nb<\\|im_end|>", 2), ("", 0)]
    assert (row.merges, row.relabels, row.insertions, row.repair_cost) == (1, 0, 2, 5)


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    rows = [(None, None, None, "last"), (None, 5, "user", None), (1, 0, "user", "b")]
    rows += [
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, "narrator", "x" * 2_000_000),
    ]
    formatted_df = format_chats(turns(spark, rows), template=SIMPLE_TEMPLATE)
    assert {row.conv_id: row.text for row in formatted_df.collect()} == {
        None: "[user:][assistant:last]",
        1: f"[user:a+a+b][assistant:{'x' * 2_000_000}]",
    }
    assert format_chats(turns(spark, [])).isEmpty()


def test_splitting_chat_into_parts_preserves_repair_cost(spread_out):
    rng = random.Random(13)
    roles = list(ROLES.values())
    sizes = {1: 500, 2: 7, 3: 8, None: 30}
    rows = [
        (n, i * i, rng.choice(roles), str(i)) for n in sizes for i in range(sizes[n])
    ]
    full_chats, chat_parts = (
        format_chats(
            turns(spread_out, rows), template=SIMPLE_TEMPLATE, part_turns=size
        ).collect()
        for size in (1000, 7)
    )
    for chat in full_chats:
        parts = [
            part
            for part in sorted(chat_parts, key=itemgetter(1))
            if part.conv_id == chat.conv_id
        ]
        text = "".join(part.text for part in parts)
        assert sum(part.repair_cost for part in parts) == chat.repair_cost
        assert re.fullmatch(r"(\[[a-z]+:[\d+]*\])+", text)
        assert VALID_ROLE_PATTERN.fullmatch("".join(re.findall(r"\[(.)", text)))
        assert re.findall(r"\d+", text) == re.findall(r"\d+", chat.text)
        assert (
            max(sum(message.turns for message in part.messages) for part in parts) == 7
        )


def test_query_renders_every_sample_turn(spark, sample_dir):
    rendered = dict(
        queries.formatted_chats(spark, sample_dir).select("conv_id", "text").collect()
    )
    input_turns = queries.read_table(spark, sample_dir, "conversations").collect()
    assert all(turn.text in rendered[turn.conv_id] for turn in input_turns)
