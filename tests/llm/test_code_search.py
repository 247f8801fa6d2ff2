"""Neighbours of binary codes against a brute-force pass over all rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from telemetra.llm import code_search
from telemetra.llm.code_search import nearest_codes, sign_code


def brute_force(rows, queries, k):
    out = []
    for own, code in queries:
        near = sorted(((code ^ c) & (2**64 - 1)).bit_count() << 32 | i for i, c in rows if i != own)[:k]
        out += [(own, rank, x & (2**32 - 1), x >> 32) for rank, x in enumerate(near, 1)]
    return sorted(out)


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(code_search, "ROW_BLOCK", 150)
    monkeypatch.setattr(code_search, "QUERY_BLOCK", 16)
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(9)]
    rows = [(k, rng.choice(centres) ^ (1 << rng.randrange(64)) ^ (rng.getrandbits(64) if k % 7 == 0 else 0)) for k in range(500)]
    rows += [(500 + k, centres[0]) for k in range(60)]
    rows = [(i, c - (1 << 64) if c >> 63 else c) for i, c in rows]
    table = spark.createDataFrame([(i, c, 1) for i, c in rows], "id long, code long, distance int")
    got = nearest_codes(table, table.where("id % 20 = 0"), 5).collect()
    assert sorted(tuple(r) for r in got) == brute_force(rows, [x for x in rows if x[0] % 20 == 0], 5)


def test_odd_rows(spark):
    rows = spark.createDataFrame([(1, 7), (1, 7), (2, None), (None, 7), (3, 6)], "id long, code long")
    assert sorted(tuple(r) for r in nearest_codes(rows, rows).collect()) == [(1, 1, 3, 1), (3, 1, 1, 1)]
    assert nearest_codes(rows.limit(0), rows).collect() == []
    assert nearest_codes(rows, rows.limit(0)).collect() == []


def test_sign_codes(spark):
    vectors = [[-1.0] * 63 + [0.5], [0.5] + [-1.0] * 63, [None] * 62 + [1.0, float("-inf")], [1.0], [], None]
    got = spark.createDataFrame([(k, v) for k, v in enumerate(vectors)], "k int, v array<float>").select("k", sign_code(F.col("v")).alias("code")).orderBy("k").collect()
    assert [r.code for r in got] == [1, -(2**63), 2, None, None, None]
