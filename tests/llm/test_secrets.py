"""Secret spans against Python's regular expressions. All credentials here are made up."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

from telemetra.llm.secrets import best_window_entropy, find_secrets

PATTERNS = {
    "assign": re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
}


def plain(text):
    out = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in pattern.finditer(text or ""):
            if (len(m[1]) >= 6) if kind == "assign" else len(m[0]) >= {"access": 20, "hex": 24}[kind]:
                out.append((m.start(), order, kind, m.end()))
    return sorted(out)


def test_known_formats(spark):
    rng = random.Random(8)
    pieces = ["password: ", "Token=", "api_key='", "APIKEY = ", "secret", "= abc", "abcdef012345", "AKIA", "ABCDEFGH12345678", "😀é", " ", "\n", "deadbeef" * 4, "x", '"', "=token:abcdefg", "ſecret=abcdefgh"]
    texts = [None, "", *("".join(rng.choice(pieces) for _ in range(rng.randint(1, 14))) for _ in range(800))]
    docs = spark.createDataFrame([(k, t, "s") for k, t in enumerate(texts)], "doc_id long, text string, secrets2 string")
    got = find_secrets(docs)
    assert got.columns == ["doc_id", "text", "secrets2", "secrets"]
    for row in got.collect():
        assert sorted(map(tuple, row.secrets.known)) == plain(row.text), row.text
    assert find_secrets(docs.limit(0)).collect() == []


def test_entropy_spans(spark):
    key = "q7Rk2ZpX9vLm4TnB8sWd"
    texts = [f"use {key} here", f"token: {key}", "id 123e4567-e89b-42d3-a456-426614174000", "aaaaaaaaaaaaaaaaaaaaaaa1", f"é {key}EXAMPLE"]
    rows = find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [[(s.start, s.end) for s in r.secrets.entropy] for r in sorted(rows)] == [[(4, 24)], [], [], [], []]


def test_window_entropy(spark):
    rng = random.Random(1)
    values = ["".join(rng.choice("abcdXYZ019+/"[: rng.randint(1, 12)]) for _ in range(rng.randint(1, 60))) for _ in range(80)]

    def entropy(s):
        return -sum(n / len(s) * math.log2(n / len(s)) for n in Counter(s).values())

    for value, got in spark.createDataFrame([(v,) for v in values], "v string").select("v", best_window_entropy("v")).collect():
        assert math.isclose(got, max([0, *(entropy(value[i : i + 20]) for i in range(len(value) - 19))]), abs_tol=1e-9)


def test_random_keys_of_each_class_are_found(spark):
    """Random made-up keys without a telling name before them, and long words."""
    rng = random.Random(4)
    lower, upper, digits = string.ascii_lowercase, string.ascii_uppercase, string.digits
    classes = {"hex": "0123456789abcdef", "lower": lower + digits, "upper": upper + digits, "base32": upper + "234567", "letters": lower, "mixed letters": lower + upper, "mixed": lower + upper + digits}
    rows = [(name, "use " + "".join(rng.choices(chars, k=size)) + " here") for name, chars in classes.items() for size in (20, 32) for _ in range(300)]
    rows += [("words", x) for x in ("internationalization of counterrevolutionaries", "Geschwindigkeitsbegrenzungen", "getElementsByAttributeName")]
    found = Counter(r.name for r in find_secrets(spark.createDataFrame(rows, "name string, text string")).collect() if r.secrets.known or r.secrets.entropy)
    assert {name: found[name] >= 0.9 * 600 for name in classes} == dict.fromkeys(classes, True), found
    assert not found["words"]


def test_names_of_many_parts_are_allowed(spark):
    """A made-up name of very many parts, and the same with a random part."""
    name = "ab-" * 20_000
    rows = find_secrets(spark.createDataFrame([(1, name), (2, name + "12/" * 9), (3, name[:30] + "q7Rk2ZpX9vLm4TnB8sWd")], "doc_id int, text string")).collect()
    assert [len(x.secrets.entropy) for x in sorted(rows)] == [0, 0, 1]
