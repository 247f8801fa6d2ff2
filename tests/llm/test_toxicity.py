"""The clause grammar on made-up sentences, and held-out accuracy on made-up labels."""

from __future__ import annotations

import math
import random

from telemetra.llm.toxicity import MEANINGS, Tags, learn_grammar, read_clauses, score_toxicity


def meaning(text):
    sums = read_clauses(text, Tags({"idiot": (9.0, 2.0)}))
    return {k for k, x in zip(MEANINGS, sums, strict=False) if x and k != "strongest"}, round(math.expm1(sums[-1]))


def test_meanings_of_an_insult():
    assert meaning("What an idiot.") == ({"plain"}, 3)
    assert meaning("Idiots like you") == ({"aimed"}, 3)
    assert meaning("This is not an idiot") == ({"negated"}, 5)
    assert meaning("Somebody wrote idiot on it") == ({"reported"}, 5)
    assert meaning("He is fine. An idiot; nobody wrote") == ({"plain"}, 7)
    assert meaning("we kill you") == ({"threats"}, 3)
    assert meaning("we kill time") == (set(), 3)
    assert meaning("") == (set(), 0)


def test_held_out_accuracy(spark):
    rng = random.Random(4)
    vocabulary = [a + b for a in "lmnprst" for b in ("ona", "emi", "iro", "uta", "ake", "osu")]

    def text(toxic):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(5, 200))]
        for _ in range(toxic * rng.randint(1, 4)):
            words.insert(rng.randrange(len(words)), "grimbo" + rng.choice(["", "s", "nes"]))
        return " ".join(words)

    rows = [(k, text(k % 5 == 0), int(k % 5 == 0), "x") for k in range(1500)]
    docs = spark.createDataFrame([*rows, (2000, None, 0, "x"), (2000, "", 0, "x")], "doc_id long, text string, toxic int, toxicity string")
    grammar = learn_grammar(docs.select("doc_id", "text"), docs.where("doc_id < 1000").select("doc_id", "toxic"))
    got = score_toxicity(docs, grammar).where("doc_id >= 1000").collect()
    assert len(got) == 502
    assert sum((r.toxicity >= 0.7) == (r.toxic == 1) for r in got) >= 492


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    grammar = learn_grammar(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.toxicity for r in score_toxicity(docs, grammar).collect()] == [0.0]
    assert score_toxicity(docs.limit(0), grammar).collect() == []
