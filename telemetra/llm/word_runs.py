"""Periodic runs of words, such as a phrase that a broken page repeats again and again.

A suffix automaton holds all word sequences of a text; those that end together are a
node of its tree. As the text is read once more, word by word, the path from the root to
each new end is recoloured with that end. The colours found there tell where each ending
was last seen. If that is no further away than the ending is long, both form a square,
and squares with the same start and distance are one run. Colours lie in few segments
of a path, so the time grows with n log n even for one word repeated throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.words import mix, text_chunks, word_bounds

MIN_WORDS = 6
MIN_REPEATS = 4
# In a run of that size, every three neighbouring words occur three times or more.
WINDOW, OCCURRENCES = 3, 3


def _automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton's tree: parent and greatest length of each node, and the
    node of each start of the text."""
    steps, parent, length, ends = [{}], [-1], [0], []
    last = 0
    for word in words:
        node = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        parent.append(0)
        at = last
        while at >= 0 and word not in steps[at]:
            steps[at][word] = node
            at = parent[at]
        if at >= 0:
            found = steps[at][word]
            if length[found] > length[at] + 1:  # only its shorter endings occur here too
                copy = len(steps)
                steps.append(steps[found].copy())
                length.append(length[at] + 1)
                parent.append(parent[found])
                parent[found] = copy
                while at >= 0 and steps[at].get(word) == found:
                    steps[at][word] = copy
                    at = parent[at]
                found = copy
            parent[node] = found
        last = node
        ends.append(node)
    return parent, length, ends


def _chains(parent: list[int], length: list[int]) -> list[int]:
    """Cuts the tree into downward chains, so that few lie between the root and any node:
    the uppermost node of each node's chain."""
    order = sorted(range(len(parent)), key=length.__getitem__)
    size, heavy = [1] * len(parent), [-1] * len(parent)
    for node in reversed(order[1:]):
        up = parent[node]
        size[up] += size[node]
        if heavy[up] < 0 or size[node] > size[heavy[up]]:
            heavy[up] = node
    top = [*range(len(parent))]
    for node in order[1:]:
        if heavy[parent[node]] == node:
            top[node] = top[parent[node]]
    return top


def periodic_runs(words: list[int]) -> list[tuple[int, int, int]]:
    """All runs of at least two periods, as start, length and smallest period."""
    parent, length, ends = _automaton(words)
    top = _chains(parent, length)
    # For each chain its coloured segments, the uppermost last: greatest length, last end.
    colours: dict[int, list[tuple[int, int]]] = {}
    runs: dict[tuple[int, int], int] = {}
    for end, node in enumerate(ends):
        below = -1
        while node >= 0:
            chain, reach = colours.setdefault(top[node], []), length[node]
            seen = []
            while chain and chain[-1][0] <= reach:
                seen.append(chain.pop())
            if chain and (not seen or seen[-1][0] < reach):
                seen.append((reach, chain[-1][1]))  # the rest of this segment stays
            for size, last in seen:
                if last != below and end - last <= size:
                    runs[last - size + 1, end - last] = end
            if seen:
                below = seen[0][1]
            chain.append((reach, end))
            node = parent[top[node]]
    return sorted((start, end - start + 1, period) for (start, period), end in runs.items())


def _stretches(codes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int]]:
    """Where runs can lie: stretches in which every three words occur often enough in the
    same text. ``first`` has the number of each text's first word, and of the end."""
    if len(codes) < MIN_WORDS:
        return
    text = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    code = codes.astype(np.uint64)
    key = mix(mix(mix(text[:-2] << np.uint64(32) ^ code[:-2]) ^ code[1:-1]) ^ code[2:])
    _, group, count = np.unique(key, return_inverse=True, return_counts=True)
    often = np.zeros(len(key) + 2, bool)
    often[1:-1] = (count[group] >= OCCURRENCES) & (text[:-2] == text[2:])
    edges = np.flatnonzero(often[1:] != often[:-1])
    for start, stop in zip(edges[::2].tolist(), (edges[1::2] + WINDOW - 1).tolist(), strict=True):
        if stop - start >= MIN_WORDS:
            yield start, stop


def _codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Equal numbers for equal words."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[word])])
    return words.dictionary_encode().indices.to_numpy()


def _covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in one of the ranges."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:-1]) > 0


def find_runs(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id long, its runs as an array of
    start, length and period, all in words and in order, and ``collapsed``, its text with
    each run cut to its first period and one blank between words.

    A run is a stretch with a smallest period that its neighbours don't continue, of at
    least six words and four periods. Null and empty texts have none and collapse to an
    empty text. Rows may share a doc_id; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, stop, data, offsets in text_chunks(batch.column("text")):
                starts, ends, first = word_bounds(data, offsets)
                word = _covered(starts, ends, len(data))
                found: list[tuple[int, int, int]] = []
                codes = _codes(data, starts, ends, word)
                for a, b in _stretches(codes, first):
                    runs = periodic_runs(codes[a:b].tolist())
                    found += [(a + start, size, period) for start, size, period in runs if size >= max(MIN_WORDS, MIN_REPEATS * period)]
                start, size, period = np.array(found, np.int64).reshape(-1, 3).T
                text = np.searchsorted(first, start, "right") - 1
                kept = ~_covered(start + period, start + size, len(starts))
                # A kept word brings the sign before it along, unless it is the text's first.
                led = kept.copy()
                led[first[:-1][np.diff(first) > 0]] = False
                taken = _covered(starts[kept] - led[kept], ends[kept], len(data))
                bounds = np.concatenate([[0], np.cumsum(taken)])[offsets]
                columns = [start - first[text], size, period]
                items = pa.StructArray.from_arrays([pa.array(x) for x in columns], ["start", "length", "period"])
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id")[begin:stop],
                    "runs": pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(stop - begin + 1)).astype(np.int32)), items),
                    "collapsed": pa.Array.from_buffers(pa.large_string(), stop - begin, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(np.where(word, data, 0x20).astype(np.uint8)[taken])]).cast(pa.string()),
                })

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digest(found: DataFrame) -> DataFrame:
    """The longest run of each text (of equal ones the first, then that with the smallest
    period), and SHA-256 digests of all its runs and of the collapsed text."""
    best = F.array_min(F.transform("runs", lambda x: F.struct((-x["length"]).alias("short"), x["start"].alias("start"), x["period"].alias("period"))))
    line = lambda x: F.concat_ws(",", x["start"], x["length"], x["period"])
    listed = F.array_join(F.transform("runs", lambda x: F.concat(line(x), F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("best.start").alias("start"), (-F.col("best.short")).alias("length"), F.col("best.period").alias("period"),
        F.expr("-1000 * best.short div best.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
