"""Toxicity of whole texts, by a weighted finite-state grammar over their clauses.

Five small transducers read a clause's words side by side: one weighs insults, the
others follow threats, targets, negation and reported speech. Their composition says
how each insult is meant, and the document is judged by the sums per meaning.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.session import stage
from telemetra.sources.tables import table_path

OTHER, INSULT, THREAT, TARGET, NEGATION, SPEECH, END = range(7)
# Words that set a transducer in motion, in English, German, French and Spanish.
WORDS = {
    THREAT: "kill hurt shoot burn stab töten umbringen verletzen erschießen tuer blesser frapper brûler matar herir golpear quemar",
    TARGET: "you your yourself he she him they them du dich dir ihr euch ihn tu toi vous lui elles usted ustedes tú ella ellos",
    NEGATION: "not never no t nicht kein keine nie pas jamais aucun nunca jamás tampoco",
    SPEECH: "said says called wrote quoted sagte sagten nannte schrieb disait écrit appelé dijo dicen escribió llamó",
}
TOKEN = re.compile(r"[^\W\d_]+|[.!?;:\n]")
SCOPE = 3

# The labelled rows to learn from are bounded; these many fix every weight well.
TRAINING_ROWS = 40_000
STEM_CHARS = (3, 12)
MIN_TOXIC, MIN_RATIO, MIN_EVIDENCE = 5, 4.0, 20.0
MEANINGS = ("plain", "aimed", "negated", "reported", "threats", "strongest")
TOXIC_FROM = 0.7


def _mark(symbol: int) -> Callable[[int, int], int]:
    """Remembers until the clause ends that the symbol was read."""
    return lambda state, read: 0 if read == END else 1 if read == symbol else state


def _negation(state: int, read: int) -> int:
    """Counts down the words that a negation still reaches."""
    return 0 if read == END else SCOPE if read == NEGATION else max(state - 1, 0)


def _threat(state: int, read: int) -> int:
    """Waits for a target soon after a threatening verb; -1 says that it came."""
    if read == TARGET and state > 0:
        return -1
    return 0 if read == END else SCOPE if read == THREAT else max(state - 1, 0)


def compose(*machines: Callable[[int, int], int]) -> tuple[list[tuple[int, ...]], list[list[int]]]:
    """The product of transducers: its reachable states, each a tuple of theirs, and
    for each state the number of the next one by symbol."""
    states, table = [(0,) * len(machines)], []
    for state in states:
        row = []
        for read in range(END + 1):
            after = tuple(step(x, read) for step, x in zip(machines, state, strict=True))
            if after not in states:
                states.append(after)
            row.append(states.index(after))
        table.append(row)
    return states, table


STATES, TABLE = compose(_mark(TARGET), _mark(SPEECH), _negation, _threat)


class Tags(dict):
    """The symbol and weight of each word, worked out when it is first met."""

    def __init__(self, stems: dict[str, tuple[float, float]]) -> None:
        super().__init__({word: (kind, 0.0) for kind, words in WORDS.items() for word in words.split()})
        self.update({mark: (END, 0.0) for mark in ".!?;:\n"})
        self.stems = stems

    def __missing__(self, word: str) -> tuple[int, float]:
        known = [(*self.stems[word[:k]], k) for k in range(STEM_CHARS[0], min(len(word), STEM_CHARS[1]) + 1) if word[:k] in self.stems]
        found = (INSULT, max(known, key=lambda x: (x[0], x[2]))[1]) if known else (OTHER, 0.0)
        if len(self) < 1_000_000:
            self[word] = found
        return found


def read_clauses(text: str, tags: Tags) -> list[float]:
    """What a text's clauses weigh: the logarithm of the sum for each meaning, the
    strongest clause, and the logarithm of the number of words."""
    read = [tags[x] for x in TOKEN.findall(text.lower())]
    sums = dict.fromkeys(MEANINGS, 0.0)
    words = sum(x[0] != END for x in read)
    if any(x[0] in (INSULT, THREAT) for x in read):
        state, meant, negated = 0, 0.0, 0.0
        for symbol, weight in (*read, (END, 0.0)):
            aimed, reported, denied, _ = STATES[state]
            if symbol == INSULT:
                meant, negated = (meant, negated + weight) if denied else (meant + weight, negated)
            elif symbol == END:
                sums["reported" if reported else "aimed" if aimed else "plain"] += meant
                sums["strongest"] = max(sums["strongest"], meant + negated / 2)
                sums["negated"] += negated
                meant = negated = 0.0
            state = TABLE[state][symbol]
            if STATES[state][3] < 0:
                sums["threats"] += 1.0
    return [*(math.log1p(x) if k != "strongest" else x for k, x in sums.items()), math.log1p(words)]


@dataclass
class Grammar:
    """Insulting stems with their evidence and weight, and what each meaning counts."""

    stems: dict[str, tuple[float, float]]
    weights: list[float]
    bias: float

    def score(self, sums: list[float]) -> float:
        total = self.bias + sum(w * x for w, x in zip(self.weights, sums, strict=True))
        return 1 / (1 + math.exp(-total)) if total > -500 else 0.0


def _clause_sums(docs: DataFrame, stems: dict[str, tuple[float, float]]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tags = Tags(stems)
        for batch in batches:
            sums = [read_clauses(x.as_py() or "", tags) for x in batch.column("text")]
            yield pa.RecordBatch.from_pydict({"toxic": batch.column("toxic"), "sums": pa.array(sums, pa.list_(pa.float64()))})

    return docs.select("toxic", "text").mapInArrow(run, "toxic int, sums array<double>")


def insulting_stems(docs: DataFrame) -> dict[str, tuple[float, float]]:
    """Beginnings of words that are much more frequent in toxic texts (``text``,
    ``toxic`` 0 or 1), with their log likelihood ratio and log ratio of rates. A text
    counts each of its words once."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    counted = docs.select("toxic", F.explode(words).alias("word")).groupBy("word").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
    counted = stage(counted, "words")
    toxic, clean = (x or 0 for x in counted.agg(F.sum("a"), F.sum("b")).first())
    if not toxic or not clean:
        return {}
    first, last = STEM_CHARS
    ends = F.sequence(F.lit(first), F.least(F.length("word"), F.lit(last)))
    stems = counted.where((F.length("word") >= first)).select(F.explode(F.transform(ends, lambda k: F.substring("word", F.lit(1), k))).alias("stem"), "a", "b")
    stems = stems.groupBy("stem").agg(F.sum("a").alias("a"), F.sum("b").alias("b")).where(F.col("a") >= MIN_TOXIC)
    share = toxic / (toxic + clean)
    part = lambda n, expected: F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)
    total = F.col("a") + F.col("b")
    evidence = 2 * (part(F.col("a"), total * share) + part(F.col("b"), total * (1 - share)))
    ratio = ((F.col("a") + 0.5) / toxic) / ((F.col("b") + 0.5) / clean)
    found = stems.select("stem", evidence.alias("evidence"), ratio.alias("ratio")).where((F.col("ratio") >= MIN_RATIO) & (F.col("evidence") >= MIN_EVIDENCE))
    return {r.stem: (r.evidence, math.log(r.ratio)) for r in found.collect()}


def learn_grammar(docs: DataFrame, labels: DataFrame, usable: Column | None = None, rows: int = TRAINING_ROWS) -> Grammar:
    """Learns from at most ``rows`` labelled documents, picked by a hash of their id.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1; others are left
    out); ``usable`` can exclude labels. Three in four of the rows give the stems, the
    others the weight of each meaning. Without both kinds of label nothing counts as
    toxic.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).where(F.lit(True) if usable is None else usable)
    order = F.xxhash64("doc_id")
    known = known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")).withColumn("place", order).orderBy("place", "doc_id").limit(rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("toxic", "place", "text")
    texts = stage(texts.where("text is not null"), "labelled")
    stems = insulting_stems(texts.where("pmod(place, 4) > 0"))
    sums = stage(_clause_sums(texts.where("pmod(place, 4) = 0"), stems), "sums")
    if not stems or sums.select("toxic").distinct().count() < 2:
        return Grammar({}, [0.0] * (len(MEANINGS) + 1), -math.inf)
    least = Matrices.dense(1, len(MEANINGS) + 1, [0.0] * len(MEANINGS) + [-math.inf])
    model = LogisticRegression(labelCol="toxic", regParam=1e-4, maxIter=200, lowerBoundsOnCoefficients=least).fit(sums.select(F.col("toxic").cast("double"), array_to_vector("sums").alias("features")))
    return Grammar(stems, [float(x) for x in model.coefficients], float(model.intercept))


def score_toxicity(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """``docs`` (text and any others) with ``toxicity``, from 0 to 1. A null text is
    empty; rows are independent, so repeated ones get equal scores."""

    @F.pandas_udf("double")
    def score(texts):
        tags = Tags(grammar.stems)
        return texts.map(lambda x: grammar.score(read_clauses(x or "", tags)))

    return docs.select(*(F.col(f"`{c}`") for c in docs.columns if c != "toxicity"), score("text").alias("toxicity"))


def held_out() -> Column:
    """Documents whose labels are kept for measuring, a third by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_report(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of each stored document, learned from the labels that aren't held out."""
    docs = spark.read.parquet(table_path(base, "documents")).select("doc_id", "text")
    grammar = learn_grammar(docs, spark.read.parquet(table_path(base, "labels")), ~held_out())
    scored = score_toxicity(docs, grammar)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))
