"""Stated and mined address rules on made-up addresses."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from telemetra.llm.url_rules import judge_urls, labelled_urls, mine_rules

CASES = [
    (None, "", "", None, "allow"),
    ("no scheme.org/", "", "", None, "allow"),
    ("HTTP://A.ORG", "a.org", "", None, "allow"),
    ("x://b.org/es/?q=1#u", "b.org", "/es/", "org/", "allow"),
    ("x://www.Example.org/es/a", "www.example.org", "/es/a", "example.org/es/", "block"),
    ("x://example.org/en/12?x", "example.org", "/en/12", "example.org/en/1", "block"),
    ("x://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("x://com/de/", "com", "/de/", "com/de/", "block"),
    ("x://xcom/de/", "xcom", "/de/", None, "allow"),
    ("x://a.net?casino=1", "a.net", "", None, "block"),
    ("x://a.net/fun?y", "a.net", "/fun", None, "allow"),
    ("x://b.net/fun/z", "b.net", "/fun/z", None, "block"),
]


def test_verdicts(spark):
    pages = spark.createDataFrame([(k, c[0], "x") for k, c in enumerate(CASES)] + [(0, None, "x")], "page_id int, url string, rule string")
    judged = judge_urls(pages, [["query:casino"], ["host:b", "path:fun"]])
    assert judged.columns == ["page_id", "url", "rule", "judged"]
    got = sorted(((r.page_id, *r.judged) for r in judged.collect()), key=lambda x: x[0])
    assert [x[1:] for x in got] == [CASES[0][1:], *(c[1:] for c in CASES)]
    assert judge_urls(pages.limit(0), []).collect() == []


def test_mining_finds_the_planted_combination(spark):
    rng = random.Random(3)
    pages, labels = [], []
    for k in range(2000):
        host, word = rng.choice(["aa", "bb", "cc"]), rng.choice(["win", "news", "tips"])
        pages.append((f"http://{host}.net/{word}/{k}.html",))
        labels.append((k, 0 if host == "bb" and word == "win" else 1, 0))
    pages += [(None,), ("http://aa.net/99999999999999999999",)]
    pages, labels = spark.createDataFrame(pages, "url string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    assert mine_rules(labelled_urls(pages, labels)) == [["host:bb", "path:win"]]
    assert mine_rules(labelled_urls(pages, labels.where("quality = 1"))) == []
    assert mine_rules(labelled_urls(pages, labels.limit(0))) == []


def test_mining_keeps_the_label_shares_of_a_large_table(spark):
    """Repeated made-up addresses: a quarter is bad under each host, and all under one."""
    rows = spark.range(200_000).select(F.concat(F.lit("host:h"), F.col("id") % 20).alias("host"), (F.col("id") / 20).cast("long").alias("k"))
    labelled = rows.select(F.array("host").alias("tokens"), ((F.col("k") % 4 == 0) | (F.col("host") == "host:h7")).alias("bad"))
    assert mine_rules(labelled) == [["host:h7"]]
