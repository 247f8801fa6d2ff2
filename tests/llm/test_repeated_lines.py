"""Repeated lines against a plain pass over all documents."""

from __future__ import annotations

import random
from collections import defaultdict

from telemetra.llm.repeated_lines import drop_repeated_lines

LOWER = {c: c + 32 for c in range(65, 91)}


def plain(rows):
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(LOWER)
    holders = defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-(2**63) if i is None else i)
    out = []
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        out.append((i or 0, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


def test_equals_plain_pass(spark):
    rng = random.Random(4)
    pool = [f"Line number {k} of the shared pool É{'x' * (k % 9)}" for k in range(40)] + ["short", "", "x" * 19, "y" * 20, "é" * 20, "É" * 20]
    rows = [(rng.randint(0, 120), "\n".join(rng.choice([str.upper, str, lambda x: f" {x}\t\x0b"])(rng.choice(pool)) for _ in range(rng.randint(1, 9))), k) for k in range(200)]
    rows += [(None, pool[0], 0), (None, pool[1], 0), (7, None, 0), (8, "", 0), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place int").repartition(7)
    got = drop_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "place", "lines"]
    assert sorted((r.doc_id or 0, r.text, r.lines.total, r.lines.dropped) for r in got.collect()) == plain(rows)


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
