"""Both models against plain counting, and texts unlike the target."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from telemetra.llm.language_model import PRIOR, learn_models, score_documents


def plain_losses(texts, good, text):
    """Losses per word if every word and pair is frequent enough to count."""
    size = len({w for t in texts for w in t.split()}) + 2
    counts, total = [], [sum(len(t.split()) for t in x) for x in (good, texts)]
    for some, scale in ((good, 1.0), (texts, total[0] / total[1])):
        pairs = Counter(p for t in some for p in zip(["", *t.split()], t.split()))
        counts.append({k: n * scale for k, n in pairs.items()})
    out = []
    for pairs in counts:
        word, context = Counter(), Counter()
        for (a, b), n in pairs.items():
            word[b] += n
            context[a] += n
        loss = 0.0
        for a, b in zip(["", *text.split()], text.split()):
            alone = (word[b] + 1) / (total[0] + size)
            loss -= math.log((pairs.get((a, b), 0) + PRIOR * alone) / (context[a] + PRIOR))
        out.append(loss / len(text.split()))
    return out


def test_losses_equal_plain_counting(spark):
    rng = random.Random(8)
    good = [" ".join(rng.choice("abcdef") for _ in range(rng.randint(1, 60))) for _ in range(40)]
    bad = [" ".join(rng.choice("efghij") for _ in range(rng.randint(20, 60))) for _ in range(40)]
    rows = [*enumerate(good), *enumerate(bad, 100)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, score int").repartition(3)
    models = learn_models(docs, docs.where("doc_id < 100"))
    got = {r.doc_id: r for r in score_documents(docs, models).collect()}
    for i, text in rows:
        assert [got[i].target_loss, got[i].background_loss] == pytest.approx(plain_losses(good + bad, good, text))
    assert min(got[i].score for i in range(40)) > max(got[i].score for i in range(100, 140))


def test_rare_words_and_pairs_count(spark):
    """Beside a large made-up source of one word, a small one is scored on its own pairs."""
    good, bad = ["red fox runs home"] * 3, ["home runs fox red"] * 3 + ["the " * 150_000] * 3
    docs = spark.createDataFrame([*enumerate(good), *enumerate(bad, 100)], "doc_id long, text string")
    got = {r.doc_id: r for r in score_documents(docs, learn_models(docs, docs.where("doc_id < 100"))).collect()}
    for i, text in ((0, good[0]), (100, bad[0])):
        assert [got[i].target_loss, got[i].background_loss] == pytest.approx(plain_losses(good + bad, good, text))
    assert got[0].score > got[100].score


def test_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (None, "a b"), (4, "a b"), (4, "a b"), (5, "é " * 30000)], "doc_id long, text string")
    got = score_documents(docs, learn_models(docs, docs.where("doc_id = 4"))).collect()
    assert sorted((r.doc_id or 0, r.n_words) for r in got) == [(0, 2), (1, 0), (2, 0), (3, 0), (4, 2), (4, 2), (5, 30000)]
    assert all(r.score == r.target_loss == 0 for r in got if not r.n_words)
    empty = docs.limit(0)
    assert score_documents(empty, learn_models(empty, empty)).collect() == []
    assert all(math.isfinite(r.score) for r in score_documents(docs, learn_models(docs, empty)).collect())
