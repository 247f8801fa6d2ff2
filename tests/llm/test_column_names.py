"""Tables with columns named like those that the operators add or use on the way."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from telemetra.llm import byte_pairs, mixing, near_duplicates, quality_rules, repeated_lines, secrets, word_runs

NAMES = ["secrets", "lines", "dropped", "parts", "others", "mix", "stats", "quality", "row", "level", "group", "key", "id", "place", "size", "part", "ids", "runs", "kept", "a.b"]


def judge(docs):
    return quality_rules.judge_quality(quality_rules.text_statistics(docs))


@pytest.mark.parametrize("operator, added", [
    (secrets.find_secrets, ["secrets"]), (repeated_lines.drop_repeated_lines, ["lines"]), (mixing.mix_sources, ["mix"]),
    (quality_rules.text_statistics, ["stats"]), (judge, ["stats", "quality"]), (near_duplicates.keep_representatives, []),
])
def test_other_columns_stay(spark, operator, added):
    texts = ["a line that three documents of this test share\nown words " + str(k) * 3 for k in range(4)] + ["", None]
    docs = spark.createDataFrame([(k, t, "en", "s") for k, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    named = docs.select("*", *(F.concat(F.lit(n), F.col("doc_id").cast("string")).alias(n) for n in NAMES))
    result = operator(named)
    rest = [n for n in NAMES if n not in added]
    assert sorted(result.columns) == sorted([*docs.columns, *rest, *added])
    rows = {r["doc_id"]: r for r in result.collect()}
    plain = {r["doc_id"]: r for r in operator(docs).collect()}
    assert rows.keys() == plain.keys()
    for k, row in rows.items():
        assert [row[n] for n in rest] == [f"{n}{k}" for n in rest]
        assert [row[n] for n in ["text", *added]] == [plain[k][n] for n in ["text", *added]]


def test_operators_that_return_their_own_columns_ignore_others(spark):
    docs = spark.createDataFrame([(1, "some words of a text"), (2, None)], "doc_id long, text string")
    named = docs.select("*", *(F.lit(n).alias(n) for n in NAMES))
    pairs = byte_pairs.BytePairs.load(byte_pairs.default_vocabulary())
    for operator in (near_duplicates.group_near_duplicates, word_runs.find_runs, lambda x: byte_pairs.encode_documents(x, pairs)):
        assert sorted(map(repr, operator(named).collect())) == sorted(map(repr, operator(docs).collect()))
