"""Runs of words against a search that tries every period at every place."""

from __future__ import annotations

import hashlib
import random
import re

from telemetra.llm.word_runs import find_runs, periodic_runs, run_digest


def plain_runs(words: list, least: int = 2, repeats: int = 2) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop - start >= period:
                found.setdefault((start, stop - start + period), period)
            start = stop + 1
    return sorted((s, n, p) for (s, n), p in found.items() if n >= max(least, repeats * p))


def test_all_runs_of_short_sequences():
    pick = random.Random(1)
    for _ in range(3000):
        words = pick.choices(range(pick.randint(1, 3)), k=pick.randrange(40))
        assert periodic_runs(words) == plain_runs(words)


def test_runs_of_fibonacci_words():
    a, b = [0], [0, 1]
    while len(b) < 1000:
        a, b = b, b + a
    assert periodic_runs(b) == plain_runs(b)


def test_one_word_repeated_throughout():
    assert periodic_runs([7] * 50_000) == [(0, 50_000, 1)]


def made_up() -> list[str | None]:
    """Made-up texts with phrases that come up to ten times in a row."""
    pick, texts = random.Random(4), [None, "", " \n", "a", "\ta a a a a a", "b b b b b b ", "ä ö\tä\nö ä ö ä  ö x" * 3]
    for _ in range(400):
        words = []
        while len(words) < pick.randrange(1, 60):
            words += pick.choices(["a", "b", "A", "ß", "cc"], k=pick.randrange(1, 5)) * pick.choice([1, 1, 3, 4, 10])
        texts.append("".join(x + pick.choice([" ", "\n", " \t", " "]) for x in words)[pick.randrange(2) :])
    return texts


def test_texts_against_the_plain_search(spark):
    """Also repeated and null ids, and columns named like the result's."""
    texts = made_up()
    docs = spark.createDataFrame([(k // 2 or None, x, 1, "c") for k, x in enumerate(texts)], "doc_id int, text string, runs int, collapsed string")
    found = find_runs(docs.coalesce(1)).collect()
    assert len(found) == len(texts)
    for k, (row, text) in enumerate(zip(found, texts, strict=True)):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words, 6, 4)
        dropped = {i for start, size, period in runs for i in range(start + period, start + size)}
        assert (row.doc_id, [tuple(x) for x in row.runs]) == (k // 2 or None, runs)
        assert row.collapsed == " ".join(x for i, x in enumerate(words) if i not in dropped)


def test_digest(spark):
    docs = spark.createDataFrame([(1, "x a a a a a a y b b b b b b"), (2, "a")], "doc_id long, text string")
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    assert [tuple(x) for x in run_digest(find_runs(docs)).orderBy("doc_id").collect()] == [
        (1, 2, 1, 6, 1, 6000, sha("1,6,1\n8,6,1\n"), sha("x a y b")), (2, 0, None, None, None, None, sha(""), sha("a")),
    ]
    assert find_runs(docs.limit(0)).collect() == []
