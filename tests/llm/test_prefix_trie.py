"""The trie against one built in plain Python, for one and for many shards."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from telemetra.llm.prefix_trie import gather_turns, prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(conversations: list[tuple[int, list[tuple[str, str]]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations:
        turns = [(role or "", text or "") for role, text in turns or []]
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((conv_id, len(turns) == depth))
    own = {x: (len(found) - 1) * (len(x[-1][1].split()) if x else 0) for x, found in members.items()}
    below = {x: [y for y in members if y[: len(x)] == x] for x in members}
    inner = {x[:-1] for x in members if x}
    return [(
        min(found)[0], len(x), min(members[x[:-1]])[0] if x else None, len(found), sum(len(y) == len(x) + 1 for y in below[x]),
        sum(y not in inner for y in below[x]), sum(own[y] for y in below[x]),
        hashlib.sha256(",".join(str(c) for c, end in sorted(found) if end).encode()).hexdigest(),
    ) for x, found in members.items()]


def made_up(seed: int) -> list[tuple[int, list]]:
    """Made-up chats with common starts, one that a third of them share, and odd turns."""
    pick = random.Random(seed)
    turns = [("user", "hello there you"), ("bot", "hi"), ("user", ""), (None, "a b"), ("user", None), ("ab", "c"), ("a", "bc"), ("bot", "漢 字 x")]
    out = [(k, pick.choices(turns, weights=[9, 5, 1, 1, 1, 1, 1, 1], k=pick.randrange(6))) for k in range(0, 600, 2)]
    return out + [(k, turns[:3]) for k in range(1, 300, 2)] + [(9001, None), (9002, turns * 20), (9003, turns * 20)]


@pytest.mark.parametrize("per_shard", [1_000_000, 60, 7])
def test_same_nodes_as_a_plain_trie(spark, per_shard):
    rows = made_up(per_shard)
    table = spark.createDataFrame([(k, turns, "x", b"y") for k, turns in rows], "conv_id int, turns array<struct<role string, text string>>, name string, path binary")
    found = prefix_trie(table, turns_per_shard=per_shard)
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(plain_trie(rows), key=repr)


def test_turns_are_gathered_in_order(spark):
    """Null turns, roles and ids, a repeated row and a repeated turn number."""
    rows = [(1, 2, "b", "z"), (1, None, None, "x"), (1, 2, "a", None), (2, 0, "a", "q"), (2, 0, "a", "q"), (None, 1, "a", "x")]
    found = gather_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert {x.conv_id: [tuple(t) for t in x.turns] for x in found} == {1: [("", "x"), ("a", ""), ("b", "z")], 2: [("a", "q"), ("a", "q")]}


def test_empty_table(spark):
    table = spark.createDataFrame([], "conv_id long, turns array<struct<role string, text string>>")
    assert prefix_trie(table).collect() == []
