"""The source mix against its budgets, computed in plain Python."""

from __future__ import annotations

import random

import pytest

from telemetra.llm.mixing import mix_sources, repeat_taken


def plain_targets(sizes):
    names = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(names)}
    target, rest, open_ = {}, 1.5 * sum(sizes.values()), set(names)
    while open_:
        level = rest / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level >= 2 * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in open_}
        target |= {s: 2 * sizes[s] for s in full}
        rest -= sum(2 * sizes[s] for s in full)
        open_ -= full
    return target


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    names = ["b", "a", "Z", "é", None, "", "empty"]
    rows = [(k, " ".join("w" * rng.randint(0, 90)), rng.choice(names[:6]), k) for k in range(600)]
    rows += [(1000 + k, rng.choice([None, "", " "]), "empty", k) for k in range(5)] + [rows[3]] * 4
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int").repartition(6)
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    sizes = {s: sum(len((r[1] or "").split()) for r in rows if r[2] == s) for s in names}
    for source, target in plain_targets(sizes).items():
        mine = [r.mix for r in got if r.source == source]
        assert all(m.target == pytest.approx(target) and m.source_size == sizes[source] and 0 <= m.taken <= 2 * m.size for m in mine)
        assert abs(sum(m.taken for m in mine) - target) <= 5
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(3)).collect()))
    copies = repeat_taken(mix_sources(docs))
    assert copies.columns == docs.columns
    assert copies.count() == sum(-(-r.mix.taken // r.mix.size) for r in got if r.mix.taken)


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
