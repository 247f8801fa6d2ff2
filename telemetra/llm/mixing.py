"""Mixing sources to target weights by hash-ordered cuts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.llm.words import WORD
from telemetra.session import stage
from telemetra.sources.tables import table_path

WEIGHTS = (3, 1, 2)
SHARE = 1.5
EPOCHS = 2


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _targets(sized: DataFrame, weights: tuple[int, ...], share: float, epochs: int) -> DataFrame:
    """One row per source with its size and target. Sources fill up in the order in
    which they reach their limit; the first that doesn't shows the common level."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ordered = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (ordered % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * epochs
    after = Window.orderBy(F.col("limit") / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    rest = after.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = after.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    return (
        sources.withColumn("weight", weight)
        .withColumn("limit", limit)
        .withColumn("level", (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum("weight").over(rest))
        .withColumn("full", F.col("limit") <= F.col("level") * F.col("weight"))
        .withColumn("common", F.min(F.when(~F.col("full"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)["level"])
        .select("source", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(F.least(F.col("common") * F.col("weight"), "limit")).cast("double").alias("target"))
    )


def plan_mix(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, epochs: int = EPOCHS) -> DataFrame:
    """Where each source's budget ends. ``sized`` has source, size and key, a random
    long of 0 or more; the result has one row per source.

    A source is taken whole ``rounds`` times and then once more in the order of its
    keys up to ``cut``, of whose rows ``left`` words are taken. The keys are dealt
    into about as many ranges as each range has rows. Prefix sums over the ranges'
    totals name the range in which the budget ends, and only that one is sorted.
    """
    bits = max(1, math.ceil(math.log2(max(2, sized.count())) / 2))
    sized = sized.withColumn("slot", F.shiftrightunsigned("key", 63 - bits))
    targets = stage(_targets(sized, weights, share, epochs), "targets")
    budget = F.round("target").cast("long")
    rounds = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("rounds", rounds).withColumn("rest", budget - F.col("rounds") * F.col("source_size"))
    slots = sized.groupBy("source", "slot").agg(F.sum("size").alias("size"))
    up_to = F.sum("size").over(Window.partitionBy("source").orderBy("slot"))
    slots = slots.withColumn("start", up_to - F.col("size"))
    ends = slots.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
    ends = ends.where("start < rest and rest <= start + size").select("t.source", "slot", "start", "rest")
    last = sized.alias("r").join(ends.alias("e"), F.col("r.source").eqNullSafe(F.col("e.source")) & (F.col("r.slot") == F.col("e.slot")))
    last = last.groupBy("e.source", "key").agg(F.sum("r.size").alias("size"), F.first("start").alias("start"), F.first("rest").alias("rest"))
    up_to = F.col("start") + F.sum("size").over(Window.partitionBy("source").orderBy("key"))
    last = last.withColumn("left", F.col("rest") - up_to + F.col("size")).where("left > 0 and left <= size")
    cuts = last.select("source", F.col("key").alias("cut"), "left", F.col("size").alias("cut_size"))
    return targets.alias("t").join(cuts.alias("c"), F.col("t.source").eqNullSafe(F.col("c.source")), "left").select("t.*", "cut", "left", "cut_size")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, epochs: int = EPOCHS) -> DataFrame:
    """``docs`` (doc_id, text, source and any others) with ``mix``, a struct of size,
    source_size, target and taken: how many words the mix takes of the row.

    A row's size is its number of words (null text: 0). The sources in code-point
    order, null last, weigh ``weights`` in turn and share ``share`` times all words;
    none gets more than ``epochs`` times its own. Rows are taken in an order fixed by
    a hash of doc_id and text, so reruns agree. Repeated rows have the same key and
    split what is left of the budget there. Sources without words take nothing. An older
    column named ``mix`` is replaced.
    """
    docs = docs.drop("mix")
    key = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)
    sized = stage(docs.select("source", word_count(F.col("text")).alias("size"), key.alias("key")), "sizes")
    plan = stage(plan_mix(sized, weights, share, epochs), "mix")
    return _with_taken(docs.select(*(F.col(f"`{c}`") for c in docs.columns), F.struct(word_count(F.col("text")).alias("size"), key.alias("key")).alias("mix")), plan)


def _with_taken(docs: DataFrame, plan: DataFrame) -> DataFrame:
    part = F.when(F.col("d.mix.key") < F.col("p.cut"), F.col("d.mix.size")).when(F.col("d.mix.key") == F.col("p.cut"), F.floor(F.col("p.left") * F.col("d.mix.size") / F.greatest("p.cut_size", F.lit(1)))).otherwise(0)
    taken = (F.col("p.rounds") * F.col("d.mix.size") + part).cast("long")
    mix = F.struct(F.col("d.mix.size").alias("size"), F.col("p.source_size").alias("source_size"), F.col("p.target").alias("target"), taken.alias("taken"))
    rows = docs.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
    return rows.select(*(F.col(f"d.`{c}`") for c in docs.columns if c != "mix"), mix.alias("mix"))


def repeat_taken(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row as often as it is taken, in part or whole. A row
    without words is not taken."""
    times = F.when(F.col("mix.taken") > 0, F.ceil(F.col("mix.taken") / F.col("mix.size"))).otherwise(0).cast("int")
    return mixed.withColumn("mix", F.explode(F.array_repeat(F.lit(True), times))).drop("mix")


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each stored document a mix of all sources takes."""
    docs = spark.read.parquet(table_path(base, "documents")).select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "mix.*")
