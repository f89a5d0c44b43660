"""The prefix tree against one built from dictionaries."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from formwatch.llm import conversation_trie
from formwatch.llm.conversation_trie import SlotTable, prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_tree(conversations):
    """``conversations`` maps ids to lists of (role, text)."""
    members, children = defaultdict(list), defaultdict(set)
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(i)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))

    totals = {}
    for node in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children[node]]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        totals[node] = (sum(b[0] for b in below) or 1, sum(b[1] for b in below) + (len(members[node]) - 1) * words)
    return sorted((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]),
                   *totals[node], hashlib.sha256(",".join(
                       str(i) for i in sorted(ids) if len(conversations[i]) == len(node)).encode()).hexdigest())
                  for node, ids in members.items())


def found_tree(frame):
    assert frame.columns == COLUMNS
    return sorted(tuple(r) for r in frame.collect())


def made_up_conversations():
    """Invented chats: a very common opening, copies, a long one, missing roles and texts."""
    rnd = random.Random(8)
    chats = {i: [("system", "be kind and brief")] * (i % 3 > 0) + [
        (rnd.choice(["user", "assistant", ""]), rnd.choice(["hi", "yes no", "", "a  b\tc"]))
        for _ in range(rnd.randint(0, 4))] for i in range(-5, 900)}
    chats |= {i: [("user", "same words"), ("assistant", "every time")] for i in range(5000, 5900)}
    chats[7000] = [("user", f"turn {i % 7}") for i in range(600)]
    chats[7001] = chats[7000][:450] + [("user", "another end")]
    return chats


@pytest.mark.parametrize("factor", [0.01, 0.5, 1000])
def test_tree(spark, monkeypatch, factor):
    """With most prefixes shared, with some, and with none."""
    monkeypatch.setattr(conversation_trie, "SHARD_FACTOR", factor)
    chats = made_up_conversations()
    rows = [(i, d or None, role or None, text or None, "clash") for i, turns in chats.items()
            for d, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nowhere", "")], SCHEMA)
    ids = spark.createDataFrame([(i,) for i in chats], "conv_id long")
    assert found_tree(prefix_tree(turns, ids)) == plain_tree(chats)


def test_without_turns(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert found_tree(prefix_tree(nothing)) == []
    assert found_tree(prefix_tree(nothing, spark.range(2, 4).toDF("conv_id"))) == plain_tree({2: [], 3: []})


def test_slots_are_minimal_and_checked():
    rnd = np.random.default_rng(1)
    high, low = rnd.integers(0, 1 << 63, (2, 5000), dtype=np.uint64)
    high[:50] = high[0]
    table = SlotTable(high, low)
    assert sorted(table.find(high, low)) == list(range(5000))
    assert (table.find(high, low + np.uint64(1)) == -1).all()
    assert len(SlotTable(high[:0], low[:0]).find(high, low)) == 5000
