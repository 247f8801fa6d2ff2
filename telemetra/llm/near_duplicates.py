"""Near-duplicate documents: SuperMinHash signatures, banding, verification on
full shingle sets and union-find grouping."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.llm.components import connected
from telemetra.llm.words import mix, slice_hashes, text_chunks, word_bounds
from telemetra.session import stage
from telemetra.sources.tables import table_path

SHINGLE_WORDS = 5
REGISTERS = 128
# The chance with which the bands may miss a pair that is just similar enough.
MISSED = 1e-4
PARITY_WORDS = 4
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingles(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles of each row as 64-bit hashes, row after row,
    with the row offsets. A row of fewer words has its whole sequence as its only
    shingle; a row without words has none."""
    starts, ends, first = word_bounds(data, offsets)
    words = slice_hashes(data, starts, ends, fold_case=True)
    counts = np.diff(first)

    def fold(at: np.ndarray, length: int) -> np.ndarray:
        out = np.full(len(at), length, np.uint64)
        for k in range(length):
            out = mix(out + words[at + k])
        return out

    rows = np.repeat(np.arange(len(counts)), counts)
    whole = fold(at := np.flatnonzero(np.arange(len(words)) + size <= first[1:][rows]), size)
    found = [(rows[at], whole)]
    for length in range(1, size):
        short = np.flatnonzero(counts == length)
        found.append((short, fold(first[short], length)))
    rows, values = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((values, rows))
    rows, values = rows[order], values[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (values[1:] != values[:-1])
    return values[new], np.searchsorted(rows[new], np.arange(len(counts) + 1))


def super_minhash(values: np.ndarray, offsets: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """SuperMinHash signatures, one row of ``registers`` ranks per set.

    Each element visits all registers in its own random order and leaves the rank
    ``visit number + random fraction`` there; a register keeps the lowest. All
    elements make their j-th visit together. A set whose registers are all taken
    after it needs no further visit, as later ranks are higher.
    """
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    out = np.full((len(offsets) - 1) * registers, EMPTY)
    order = None
    for visit in range(registers):
        if not len(values):
            break
        random = mix(values + np.uint64(0x632BE59BD9B4E019 * (visit + 1) % 2**64))
        pick = visit + ((random & np.uint64(0xFFFFFFFF)) * np.uint64(registers - visit) >> np.uint64(32)).astype(np.intp)
        each = np.arange(len(values))
        target = pick if order is None else order[each, pick].astype(np.intp)
        np.minimum.at(out, rows * registers + target, (random >> np.uint64(8)) | np.uint64(visit << 56))
        going = (out.reshape(-1, registers) == EMPTY).any(axis=1)[rows]
        if order is None:
            order = np.tile(np.arange(registers, dtype=np.uint8), (int(going.sum()), 1))
            pick, each = pick[going], np.arange(len(order))
            order[each, pick], order[each, 0] = 0, pick
        else:
            order[each, pick] = order[each, visit]
            order = order[going]
        values, rows = values[going], rows[going]
    return out.reshape(-1, registers)


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.view(np.int64)))


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def banding(percent: int) -> tuple[int, int]:
    """Bands and rows a band: as many rows as miss few enough pairs at ``percent`` %."""
    fits = [r for r in range(1, REGISTERS + 1) if (1 - (percent / 100) ** r) ** (REGISTERS // r) <= MISSED]
    rows = max(fits, default=1)
    return REGISTERS // rows, rows


def _describe(batches: Iterator[pa.RecordBatch], count: int, rows: int) -> Iterator[pa.RecordBatch]:
    """Size, 128-bit fingerprint and ``count`` band keys of each document's shingle set."""
    for batch in batches:
        for start, stop, data, offsets in text_chunks(batch.column("text")):
            values, bounds = shingles(data, offsets)
            ranks = super_minhash(values, bounds)
            bands = np.zeros((len(ranks), count), np.uint64)
            for k in range(rows):
                bands = mix(bands + ranks[:, k : count * rows : rows])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id")[start:stop],
                "n_shingles": np.diff(bounds),
                "set_a": _sums(mix(values), bounds).view(np.int64),
                "set_b": _sums(mix(values ^ np.uint64(0x5555555555555555)), bounds).view(np.int64),
                "bands": _lists(bands.ravel(), np.arange(len(bands) + 1) * count),
            })


def _parities(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """256 bits per set, dealt out to the shingles by hash: is the number of its own
    shingles odd? Each bit that two sets differ in takes a shingle that only one has."""
    out = np.zeros((len(offsets) - 1, PARITY_WORDS), np.uint64)
    filled = np.diff(offsets) > 0
    place = mix(values ^ np.uint64(0x3333333333333333))
    bit = np.uint64(1) << (place & np.uint64(63))
    for k in range(PARITY_WORDS if filled.any() else 0):
        own = np.where((place >> np.uint64(6)) % np.uint64(PARITY_WORDS) == k, bit, np.uint64(0))
        out[filled, k] = np.bitwise_xor.reduceat(own, offsets[:-1][filled])
    return out


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, data, offsets in text_chunks(batch.column("text")):
            values, bounds = shingles(data, offsets)
            parity = _parities(values, bounds)
            yield pa.RecordBatch.from_pydict({
                "set_a": _sums(mix(values), bounds).view(np.int64),
                "parity": _lists(parity.ravel(), np.arange(len(parity) + 1) * PARITY_WORDS),
                "shingles": _lists(values, bounds),
            })


DESCRIBED = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
PIVOT_ROUNDS = 3


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set classes whose full shingle sets are similar enough."""
    a, b = (sets.select(F.col("set_a").alias(x), F.col("shingles").alias(f"{x}_set")) for x in "ab")
    shared = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - shared
    return pairs.join(b, "b").join(a, "a").where(100 * shared >= percent * union).select("a", "b")


def _rare_meetings(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of ``members`` (id, n, root) with different roots that can be similar
    enough, found by their rarest shingles.

    Sets of n and m shingles that share ``percent`` % of their union have at least
    ``k = percent (n + m) / (100 + percent)`` in common, so they must meet among the
    rarest ``n - k + 1`` of one and the rarest ``m - k + 1`` of the other, ranked by
    how many members have them. Near copies with many changes of their own have nothing else there, so
    they meet nobody. Of each shingle's owners, those under the most common root
    are not compared with each other, and neither are sets whose parity bits already
    differ in more places than such a pair has shingles apart.
    """
    owned = sets.join(members.withColumnRenamed("id", "set_a"), "set_a").select(F.col("set_a").alias("id"), "n", "root", "parity", F.explode("shingles").alias("shingle"))
    owners = owned.groupBy("shingle").agg(F.count("*").alias("owners")).where("owners > 1")
    met = owned.join(owners, "shingle")
    own = F.col("n") - F.count("*").over(Window.partitionBy("id"))
    rank = own + F.row_number().over(Window.partitionBy("id").orderBy("owners", "shingle"))
    reach = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    met = stage(met.withColumn("rank", rank).where(F.col("rank") <= reach).select("shingle", "id", "n", "root", "rank", *(F.get("parity", k).alias(f"parity{k}") for k in range(PARITY_WORDS))), "rarest")
    common = met.groupBy("shingle", "root").agg(F.count("*").alias("size")).groupBy("shingle").agg(F.max_by("root", F.struct("size", "root")).alias("common"), F.count("*").alias("roots")).where("roots > 1")
    few, many = (x.select("shingle", *(F.col(c).alias(f"{side}_{c}") for c in met.columns if c != "shingle")) for side, x in (("a", met.join(common, "shingle").where("root <> common")), ("b", met)))
    least = F.ceil(percent * (F.col("a_n") + F.col("b_n")) / (100 + percent))
    fits = (F.col("a_root") != F.col("b_root")) & (F.col("a_rank") <= F.col("a_n") - least + 1) & (F.col("b_rank") <= F.col("b_n") - least + 1)
    apart = reduce(add, (F.bit_count(F.col(f"a_parity{k}").bitwiseXOR(F.col(f"b_parity{k}"))) for k in range(PARITY_WORDS)))
    fits &= apart <= F.col("a_n") + F.col("b_n") - 2 * least
    return few.join(many, (few.shingle == many.shingle) & fits).select(F.col("a_id").alias("a"), F.col("b_id").alias("b"))


def group_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One row per row of ``docs`` (doc_id long, text string; other columns are
    ignored): doc_id, n_shingles, component_id and kept.

    Texts link if at least ``percent`` % of the union of their sets of distinct
    5-word shingles is shared; A-Z count as a-z. ``component_id`` is the smallest
    doc_id reachable over links and ``kept`` marks the document that bears it.

    Texts with equal sets are one class and never paired. Classes meet in the
    buckets of their SuperMinHash bands. In each bucket all members are first
    compared with one pivot, chosen anew in each round, and then only with those
    that the links found so far do not already reach, so a large group of near
    copies costs about one comparison per member. Every link is confirmed on the
    full sets. The bands miss a pair at exactly 80 or 85 % with a chance of 5 in 100,000.

    Null and empty texts have no shingles and link with nothing. Rows that share a
    doc_id are one document with several texts. Rows without a doc_id are kept,
    link with nothing and have no component.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    bands, rows = banding(percent)
    found = stage(docs.mapInArrow(lambda x: _describe(x, bands, rows), DESCRIBED), "signatures")
    usable = found.where("doc_id is not null and n_shingles > 0")
    key = ["set_a", "set_b"]
    classes = stage(usable.groupBy(*key).agg(F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("n"), F.first("bands").alias("bands")), "classes")

    member = classes.select(F.col("set_a").alias("id"), "n", F.posexplode("bands").alias("band", "bucket"))
    shared = member.groupBy("band", "bucket").agg(F.count("*").alias("members")).where("members > 1").drop("members")
    member = stage(member.join(shared, ["band", "bucket"]), "buckets")
    wanted = member.select(F.col("id").alias("set_a")).distinct().join(classes.select("set_a", "first_id"), "set_a")
    texts = docs.join(wanted.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    sets = stage(texts.select("text").mapInArrow(_sets, "set_a long, parity array<long>, shingles array<long>").dropDuplicates(["set_a"]), "sets")

    links, ids = None, member.select("id", "n").distinct()
    roots = ids.withColumn("root", F.col("id"))
    for turn in range(PIVOT_ROUNDS + 1):
        now = member.select("id", "band", "bucket").join(roots, "id")
        mixed = now.groupBy("band", "bucket").agg(F.min_by(F.struct("id", "n", "root"), F.xxhash64("id", F.lit(turn))).alias("pivot"), F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
        now = now.join(mixed.select("band", "bucket", "pivot"), ["band", "bucket"])
        if turn < PIVOT_ROUNDS:
            fits = (F.col("root") != F.col("pivot.root")) & (100 * F.least("n", "pivot.n") >= percent * F.greatest("n", "pivot.n"))
            pairs = now.where(fits).select(F.col("id").alias("a"), F.col("pivot.id").alias("b"))
        else:
            pairs = _rare_meetings(now.select("id", "n", "root").distinct(), sets, percent)
        pairs = stage(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
        new = _linked(pairs, sets, percent)
        links = stage(new if links is None else links.union(new), "links")
        roots = stage(ids.join(connected(links).withColumnRenamed("node", "id"), "id", "left").select("id", "n", F.coalesce("root", "id").alias("root")), "roots")

    # Set classes tied by links, or by a document with several texts, make a group.
    tied = usable.groupBy("doc_id").agg(F.min("set_a").alias("a"), F.collect_set("set_a").alias("b")).where(F.size("b") > 1).select("a", F.explode("b").alias("b")).where("a <> b")
    groups = connected(links.union(tied)).withColumnRenamed("node", "set_a")
    of_class = stage(classes.select("set_a", "set_b", "first_id").join(groups, "set_a", "left").withColumn("root", F.coalesce("root", "set_a")), "classes")
    least = of_class.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_class = stage(of_class.join(least, "root").select(*key, "component_id"), "components")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.join(of_class, key, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def keep_representatives(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``docs`` (doc_id, text and any others) with one document of each group of near
    copies. Of rows that share a doc_id, the one whose text has the smallest hash
    stays. Rows without a doc_id all stay."""
    kept = stage(group_near_duplicates(docs, percent).where("kept and doc_id is not null").select("doc_id").distinct(), "kept")
    named = docs.where("doc_id is not null").join(kept, "doc_id", "left_semi")
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.xxhash64("text")))
    named = named.select(row.alias("row"), place.alias("place")).where("place = 1").select("row.*")
    return named.union(docs.where("doc_id is null"))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near copies among all documents stored below ``base``."""
    return group_near_duplicates(spark.read.parquet(table_path(base, "documents")))
