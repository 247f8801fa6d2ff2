"""Stages of the corpus pipeline, alone on made-up texts and in a row."""

from __future__ import annotations

from pathlib import Path

from corpus_pipeline import STAGES, drop_near_copies, run
from telemetra.llm.near_duplicates import banding
from telemetra.session import shared_root


def test_near_copies_from_80_percent_on_go(spark):
    """Of 100 shingles each, the second text shares 90 with the first (82 % of the union)
    and the third 85 with the fourth (74 %)."""
    words = lambda name, shared, own: " ".join([f"{name[0]}{k}" for k in range(shared)] + [f"{name}-{k}" for k in range(own)])
    texts = [words("a1", 94, 10), words("a2", 94, 10), words("b1", 89, 15), words("b2", 89, 15)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.doc_id for r in drop_near_copies(spark, docs, "").collect()) == [0, 2, 3]


def test_bands_suit_the_similarity():
    assert [banding(80), banding(85)] == [(25, 5), (21, 6)]


def test_all_stages_over_stored_documents(spark, sf001):
    """Each stage leaves its own result and nothing else, and every document that is left
    can be read back from its tokens."""
    folder = Path(shared_root(spark).removeprefix("file:")) / "telemetra"
    before = set(folder.glob("*"))
    tokens = run(spark, sf001)
    assert {r.exact for r in tokens.select("exact").distinct().collect()} == {True}
    left = {x.name.removeprefix("stage-").rpartition("-")[0]: x for x in set(folder.glob("*")) - before}
    names = [name.replace(" ", "-") for name, _ in STAGES]
    assert sorted(left) == sorted(names)
    columns = spark.read.parquet(f"{sf001}/documents.parquet").columns
    stages = [spark.read.parquet(str(left[name])) for name in names]
    assert all(x.columns == columns for x in stages[:-1])
    clean, unshared, distinct = ({r.doc_id for r in x.select("doc_id").collect()} for x in stages[:3])
    assert clean == unshared >= distinct
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("toxic is not null").collect()
    gone = [(r.toxic, r.doc_id not in clean) for r in labels]
    assert gone.count((1, True)) >= 8 * gone.count((1, False)) and gone.count((0, True)) <= 0.03 * gone.count((0, False))
