"""Text statistics against a plain count, and outliers planted in made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from telemetra.llm.quality_rules import judge_quality, text_statistics


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    covered = {i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_statistics(spark):
    rng = random.Random(6)
    texts = [None, "", " \n\t", "\x0b", "a b c d e", "a b c d e a b c d e", "x " * 400]
    texts += ["".join(rng.choice(["a", "b ", "c\n", " é", "#", "|", "\n\n", "dd\t", "\x1c"]) for _ in range(rng.randint(1, 120))) for _ in range(300)]
    rows = text_statistics(spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, runs int"))
    assert rows.columns == ["doc_id", "text", "runs", "stats"]
    for row in rows.collect():
        assert tuple(row.stats) == plain(row.text), row.text


def test_outliers(spark):
    rng = random.Random(7)
    usual = lambda: " ".join("abcdefghij"[: rng.randint(2, 9)] + str(rng.randint(0, 10**4)) for _ in range(rng.randint(12, 300)))
    rows = [(k, usual(), rng.choice(["en", None]), "s") for k in range(400)]
    rows += [(1000 + k, " ".join(w + "###" for w in usual().split()), "en", "s") for k in range(20)]
    rows += [(2000, "too short", "en", "s"), (2001, None, "xx", None), (2002, "the same five words again " * 9, "en", "s")]
    got = judge_quality(text_statistics(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))).collect()
    kept = {r.doc_id: r.quality.kept for r in got}
    assert sum(kept[k] for k in range(400)) >= 398
    assert not any(kept[k] for k in kept if k >= 1000)
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert judge_quality(text_statistics(empty)).collect() == []


def test_small_sources_and_languages_are_judged_too(spark):
    """Made-up texts: 400 of one source, and junk in small ones and in a small language."""
    rng = random.Random(9)
    usual = lambda: " ".join("abcdefghij"[: rng.randint(2, 9)] + str(rng.randint(0, 10**4)) for _ in range(rng.randint(12, 300)))
    junk = lambda: " ".join(w + "###" for w in usual().split())
    rows = [(k, usual(), "en", "big") for k in range(400)]
    rows += [(1000 + k, usual(), lang, f"small{k % 3}") for k, lang in enumerate(["en", "xx", None] * 6)]
    rows += [(2000 + k, junk(), lang, f"small{k % 3}") for k, lang in enumerate(["en", "xx", None])]
    got = judge_quality(text_statistics(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))).collect()
    kept = {r.doc_id: r.quality.kept for r in got}
    assert len(got) == len(rows)
    assert sum(kept[k] for k in kept if k < 2000) >= 416
    assert not any(kept[k] for k in kept if k >= 2000)
