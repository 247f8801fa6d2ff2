"""Near-duplicate groups against a brute-force pass over all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from telemetra.llm.near_duplicates import group_near_duplicates, super_minhash

LOWER = {c: c + 32 for c in range(65, 91)}


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [(i, shingle_set(t)) for i, t in rows]
    root = {i: i for i, _ in rows}

    def find(x):
        return x if root[x] == x else find(root[x])

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return sorted((i, len(s), find(i), find(i) == i) for i, s in sets)


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(400)]
    rows = [(900, None), (901, ""), (902, " \t\n"), (903, "One two"), (904, "one  TWO"), (905, "one"), (906, "É a b c d e"), (907, "é a b c d e")]
    for family in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice((6, 40, 150)))]
        for copy in range(rng.randint(1, 14)):
            words = list(base)
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((family * 20 + copy, " ".join(words)))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, component_id string, n int").repartition(5)
    got = sorted(tuple(r) for r in group_near_duplicates(docs).collect())
    assert got == brute_force(rows)


def test_repeated_and_missing_ids(spark):
    """Rows that share an id tie their texts together; rows without one stand alone."""
    rows = [(5, "a b c d e f"), (5, "u v w x y z"), (3, "u v w x y z"), (9, "a b c d e f"), (None, "a b c d e f"), (7, "a b c d e f"), (7, "a b c d e f")]
    got = group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or -1, r.component_id, r.kept) for r in got if r.doc_id) == [(3, 3, True), (5, 3, False), (5, 3, False), (7, 3, False), (7, 3, False), (9, 3, False)]
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)]


def test_empty_table(spark):
    assert group_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(3)
    found = []
    for _ in range(50):
        a = rng.integers(0, 2**63, 200).astype(np.uint64)
        b = a.copy()
        b[:20] = rng.integers(0, 2**63, 20)
        x, y = super_minhash(np.concatenate([a, b]), np.array([0, 200, 400]))
        found.append((x == y).mean())
    assert abs(np.mean(found) - 180 / 220) < 0.02
