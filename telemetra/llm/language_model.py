"""Cross-entropy difference: how much better a target model than a background model
predicts each document, per word.

Both models count all words and pairs of words in the same table, which is distributed by
key range. A block of texts sends each range its keys once, with their counts. The task
that adds up a range answers the same rows at once, so only counts travel back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.distinct_word_bpe import free_memory, pack, unpack
from telemetra.llm.words import mix, slice_hashes, text_chunks, word_bounds
from telemetra.session import stage
from telemetra.sources.tables import table_path

# The last bit of a key tells words from pairs of a word and the one before it.
WORD, PAIR = np.uint64(0), np.uint64(1)
# Weight of the single-word model beside the words seen after a context.
PRIOR = 200.0
# Text in a block, and text for each key range.
BLOCK_BYTES = 8 << 20
RANGE_BYTES = 16 << 20
# Target documents that are looked up in every task; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000


@dataclass
class Grams:
    """The words of some texts, A-Z as a-z: how many each text has, the keys of each word,
    of the one before it and of the pair, and which are a text's first and last."""

    counts: np.ndarray
    words: np.ndarray
    before: np.ndarray
    pairs: np.ndarray
    first: np.ndarray
    last: np.ndarray

    @classmethod
    def read(cls, data: np.ndarray, offsets: np.ndarray) -> Grams:
        begin, end, start = word_bounds(data, offsets)
        words, counts = slice_hashes(data, begin, end, fold_case=True) & ~PAIR, np.diff(start)
        first, last = np.zeros((2, len(words)), bool)
        first[start[:-1][counts > 0]] = last[start[1:][counts > 0] - 1] = True
        before = np.roll(words, 1)
        before[first] = 0
        return cls(counts, words, before, mix(mix(before) + words) | PAIR, first, last)

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted distinct keys of words and pairs, with their counts."""
        return np.unique(np.concatenate([self.words, self.pairs]), return_counts=True)


def _named_blocks(batch: pa.RecordBatch, number: int) -> Iterator[tuple[int, slice, np.ndarray, np.ndarray]]:
    """Blocks of texts, named after their content and place."""
    for start, stop, data, offsets in text_chunks(batch.column("text"), BLOCK_BYTES):
        place = b"%d %d %d" % (TaskContext.get().partitionId(), number, start)
        name = hashlib.blake2b(data.tobytes(), digest_size=8, key=place).digest()
        yield int.from_bytes(name, "little", signed=True), slice(start, stop), data, offsets


def _texts(docs: DataFrame) -> DataFrame:
    """What both readings take. With other columns, Spark might deal rows out otherwise."""
    return docs.selectExpr("cast(doc_id as long) doc_id", "text")


def _tallies(docs: DataFrame, ranges: int, counted: bool = True, target: bool = False, asked: bool = False) -> DataFrame:
    """For each block and key range the block's keys, with how often they occur and end a
    text if they are ``counted``. Blocks that have ``asked`` give their name."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            for name, _, data, offsets in _named_blocks(batch, number):
                free_memory()
                grams = Grams.read(data, offsets)
                keys, counts = grams.keys()
                ends = np.zeros(len(keys), np.int64)
                np.add.at(ends, np.searchsorted(keys, grams.words[grams.last]), 1)
                part = (keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
                cuts = np.flatnonzero(np.diff(part, prepend=part[:1] - 1 if len(part) else 0, append=part[-1:] + 1 if len(part) else 0))
                for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                    # Byte by byte, as the high bytes of the steps between keys are 0.
                    packed = {"steps": np.diff(keys[a:b], prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.ravel()}
                    if counted:
                        packed |= {"counts": counts[a:b], "ends": ends[a:b]}
                    yield pa.record_batch({"part": [int(part[a])], "block": pa.array([name if asked else None], pa.int64()), "target": [target], "keys": pa.array([pack(**packed)], pa.binary())})

    return _texts(docs).mapInArrow(run, "part long, block long, target boolean, keys binary")


def _add_up(rows: pa.Table) -> pa.Table:
    """Adds up one key range and answers each block that asked, in the order of its keys.
    One more row has the range's own sums."""
    free_memory()
    found = [unpack(x) for x in rows["keys"].to_pylist()]
    keys = [np.cumsum(np.ascontiguousarray(x["steps"].reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64) for x in found]
    every = np.unique(np.concatenate(keys))
    sums = np.zeros((4, len(every)), np.int64)  # counts in target and background, then ends
    for x, own, target in zip(found, keys, rows["target"].to_pylist(), strict=True):
        if "counts" in x:  # a block has a key once
            at = np.searchsorted(every, own)
            sums[0 if target else 1, at] += x["counts"]
            sums[2 if target else 3, at] += x["ends"]
    words = sums[:, every & PAIR == WORD]
    out = {"part": [None], "block": [None], "counts": [None], "sums": [[int((words[1] > 0).sum()), *words.sum(axis=1).tolist()]]}
    for part, block, own in zip(rows["part"].to_pylist(), rows["block"].to_pylist(), keys, strict=True):
        if block is not None:
            target, background, target_ends, ends = sums[:, np.searchsorted(every, own)]
            answer = pack(target=target, background=background, target_ends=target_ends, ends=ends)
            for k, value in zip(out, (part, block, answer, None), strict=True):
                out[k].append(value)
    kinds = {"part": pa.int64(), "block": pa.int64(), "counts": pa.binary(), "sums": pa.list_(pa.int64())}
    return pa.table({k: pa.array(x, kinds[k]) for k, x in out.items()})


@dataclass
class ModelPair:
    """A model of the ``target`` documents and one of all ``docs``."""

    docs: DataFrame
    target: DataFrame


def learn_models(docs: DataFrame, target: DataFrame) -> ModelPair:
    """Two models of word pairs, one of the documents whose doc_id is in ``target``, one
    of all ``docs`` (doc_id, text). Every word and pair counts, however rare. They are
    counted when documents are scored, for the counts these need."""
    ids = stage(target.select("doc_id").distinct(), "target-ids")
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)  # else all texts would be shuffled for few of them
    return ModelPair(docs, docs.join(ids, "doc_id", "left_semi"))


def score_documents(docs: DataFrame, models: ModelPair) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text; others are ignored): n_words, the mean
    loss (negative log probability) of each model per word, and ``score``, background
    less target loss. Higher scores are more like the target. Texts without words, null
    ones too, have 0 everywhere. Repeated rows get equal scores.

    Background counts are brought to the target's total, so that the prior weighs the
    same in both models. The texts are read twice, first for their keys, then for their
    scores. If the second reading doesn't give the blocks of the first, the job fails.
    """
    size = lambda x: x.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    known = docs is models.docs  # then each block counts and asks at once
    ranges = 1 + (size(docs) + (0 if known else size(models.docs))) // RANGE_BYTES
    tallies = _tallies(models.docs, ranges, asked=known).union(_tallies(models.target, ranges, target=True))
    if not known:
        tallies = tallies.union(_tallies(docs, ranges, counted=False, asked=True))
    answers = stage(tallies.groupBy("part").applyInArrow(_add_up, "part long, block long, counts binary, sums array<long>"), "gram-counts")
    found = answers.select(*(F.sum(F.get("sums", F.lit(k))) for k in range(5))).first()
    different, *totals = (x or 0 for x in found)
    texts, totals = np.array(totals[2:], float), np.maximum(np.array(totals[:2], float), 1)
    scale, size_of_all = totals[0] / totals, different + 2  # with the start and an unseen word

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            for block, rows, _, _ in _named_blocks(batch, number):
                part = batch.slice(rows.start, rows.stop - rows.start)
                yield pa.RecordBatch.from_arrays([pa.array([block] * len(part), pa.int64()), *part.columns], ["block", *batch.schema.names])

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        free_memory()
        if not len(rows):
            raise RuntimeError("The texts changed between two readings: store them first")
        text = pa.concat_arrays([x.cast(pa.large_string()) for x in rows["text"].chunks])
        (_, _, data, offsets), = text_chunks(text, text.nbytes + 1)
        grams = Grams.read(data, offsets)
        keys, _ = grams.keys()
        parts = [unpack(x) for x in answers.sort_by("part")["counts"].to_pylist()]
        counts, ends = (np.stack([np.concatenate([np.zeros(0, np.int64), *(x[k] for x in parts)]) for k in names], axis=1) for names in (("target", "background"), ("target_ends", "ends")))
        if len(counts) != len(keys):
            raise RuntimeError("The texts changed between two readings: store them first")
        word, pair = (counts[np.searchsorted(keys, x)] * scale for x in (grams.words, grams.pairs))
        at = np.searchsorted(keys, np.where(grams.first, grams.words, grams.before))
        context = np.where(grams.first[:, None], texts, (counts - ends)[at]) * scale
        losses = np.log(context + PRIOR) - np.log(pair + PRIOR * (word + 1) / (totals[0] + size_of_all))
        owner = np.repeat(np.arange(len(grams.counts)), grams.counts)
        target, background = (np.bincount(owner, x, len(grams.counts)) / np.maximum(grams.counts, 1) for x in losses.T)
        return pa.table({"doc_id": rows["doc_id"], "n_words": grams.counts.astype(np.int64), "target_loss": target, "background_loss": background, "score": background - target})

    named = _texts(docs).mapInArrow(name, "block long, doc_id long, text string")
    return named.groupBy("block").cogroup(answers.where("block is not null").groupBy("block")).applyInArrow(score, "doc_id long, n_words long, target_loss double, background_loss double, score double")


def quality_by_language_model(spark: SparkSession, base: str) -> DataFrame:
    """Scores every stored document by its likeness to those labelled as good."""
    docs = spark.read.parquet(table_path(base, "documents")).select("doc_id", "text")
    good = spark.read.parquet(table_path(base, "labels")).where("quality = 1")
    return score_documents(docs, learn_models(docs, good))
