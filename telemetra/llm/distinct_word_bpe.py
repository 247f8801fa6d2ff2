"""Byte-level BPE that encodes every distinct word of a corpus once.

Texts are split into pre-tokens and make up blocks: the block's distinct words, and for
each position in its texts the number of the word there. The words of all blocks are
shuffled by hash, so that equal words meet and are encoded once. Their ids go back to
the blocks that asked, where the positions turn them into texts again.

Only a block's distinct words travel there and back. A word is asked for once a block,
however often it occurs, so no word makes a task large.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.words import slice_hashes, text_chunks
from telemetra.session import stage
from telemetra.sources.tables import table_path

# Bytes of text in a block; a longer text is a block of its own.
BLOCK_BYTES = 16 << 20
# Words that blocks ask for in one task.
WORDS_PER_TASK = 200_000
PIECE_BYTES = 1 << 20
OTHER, LETTER, NUMBER, SPACE = range(4)
BLANK, APOSTROPHE = 0x20, 0x27
# Endings that an apostrophe splits off, as the vocabulary's split pattern lists them.
ENDINGS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def load_ranks(path: str) -> dict[bytes, int]:
    """Reads a rank file: a line for each token, with its bytes in base64 and its id."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


# ------------------------------------------------------------------ splitting

@cache
def _classes() -> np.ndarray:
    """Letter, number, white space or other, for each code point."""
    kinds = np.zeros(0x110000, np.uint8)
    for first in range(0, 0x110000, 0x1000):
        if not 0xD800 <= first < 0xE000:  # surrogates are no characters
            points = "".join(map(chr, range(first, first + 0x1000)))
            for kind, name in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
                for found in regex.finditer(name, points):
                    kinds[first + found.start() : first + found.end()] = kind
    return kinds


def _code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of UTF-8 bytes, and where each begins."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    lead = data[at]
    points = lead.astype(np.int32)
    more = (lead >= 0xC0).astype(np.uint8) + (lead >= 0xE0) + (lead >= 0xF0)
    for n in (1, 2, 3):
        long = np.flatnonzero(more == n)
        value = points[long] & 0x3F >> n
        for k in range(1, n + 1):
            value = value << 6 | data[at[long] + k] & 0x3F
        points[long] = value
    return points, at


def split_points(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where pre-tokens start in the joined UTF-8 bytes of several texts.

    ``texts`` holds the start of each text and the end of the last one. Together the
    pre-tokens cover every byte. They are runs of letters, of numbers or of other signs,
    each with a blank before it if there is one, then ``'s`` and the like, and runs of
    white space.
    """
    points, at = _code_points(data)
    if not len(points):
        return at
    kind = _classes()[points]
    first = np.zeros(len(points) + 1, bool)
    first[np.searchsorted(at, texts)] = True
    start = first[:-1].copy()
    start[1:] |= kind[1:] != kind[:-1]
    # The last white space before a word leaves its run: a blank joins the word.
    word = 1 + np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~first[1:-1])
    start[word - 1] = True
    start[word[points[word - 1] == BLANK]] = False
    quote = np.flatnonzero(start & (points == APOSTROPHE))
    quote = quote[quote + 1 < len(points)]
    quote = quote[(kind[quote + 1] == LETTER) & ~first[quote + 1]]
    stops = np.append(texts, len(data))
    for k in quote.tolist():
        begin = int(at[k]) + 1
        rest = data[begin : min(begin + 2, int(stops[np.searchsorted(stops, begin, "right")]))].tobytes()
        if ending := next((x for x in ENDINGS if rest.startswith(x)), b""):
            start[k + 1] = False
            if k + 1 + len(ending) < len(start):
                start[k + 1 + len(ending)] |= kind[k + 1 + len(ending)] == LETTER
    return at[start]


# ------------------------------------------------------------------- encoding

def encode_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one pre-token: of all neighbouring parts, those whose union ranks lowest
    are joined first, from the left. The time grows with n log n."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    after, before = [*range(1, size + 1)], [*range(-1, size - 1)]
    pairs = [(ranks[pair], k, k + 2) for k in range(size - 1) if (pair := word[k : k + 2]) in ranks]
    heapify(pairs)
    while pairs:
        _, left, stop = heappop(pairs)
        right = after[left]
        if right >= size or after[right] != stop:
            continue  # one of the two has been joined to another part
        after[left], after[right] = stop, size
        if stop < size:
            before[stop] = left
            if (rank := ranks.get(word[left : after[stop]])) is not None:
                heappush(pairs, (rank, left, after[stop]))
        if left and (rank := ranks.get(word[before[left] : stop])) is not None:
            heappush(pairs, (rank, before[left], stop))
    out, k = [], 0
    while k < size:
        out.append(ranks[word[k : after[k]]])
        k = after[k]
    return out


def pack(**arrays: np.ndarray) -> bytes:
    """Arrays of any lengths as one compressed value."""
    batch = pa.record_batch({k: pa.array([x]) for k, x in arrays.items()})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(value: bytes) -> dict[str, np.ndarray]:
    batch = pa.ipc.open_stream(value).read_next_batch()
    return {k: x.values.to_numpy() for k, x in zip(batch.schema.names, batch.columns, strict=True)}


def free_memory() -> None:
    """Returns what earlier blocks took to the system: several workers share a machine."""
    pa.default_memory_pool().release_unused()


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _slices(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Byte strings that lie one after the other in ``data``."""
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])


def _gather(values: np.ndarray, offsets: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slices of ``values`` with the numbers ``at``, joined, and the offset of each."""
    counts = offsets[at + 1] - offsets[at]
    total = _offsets(counts)
    return values[np.arange(total[-1]) + np.repeat(offsets[at] - total[:-1], counts)], total


def _numbered_words(data: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Starts of the words in some texts, the distinct words, the most frequent first,
    and the number of the word at each start."""
    starts, k = [], 0
    while k < len(texts) - 1:  # by pieces, for the memory of the arrays behind the split
        stop = max(k + 1, int(np.searchsorted(texts, texts[k] + PIECE_BYTES, "right")) - 1)
        starts.append(texts[k] + split_points(data[texts[k] : texts[stop]], texts[k : stop + 1] - texts[k]))
        k = stop
    starts = np.concatenate([*starts, texts[-1:]])
    found = _slices(starts, data).dictionary_encode()
    at = found.indices.to_numpy()
    order = np.argsort(-np.bincount(at, minlength=len(found.dictionary)), kind="stable")
    number = np.empty(len(order), np.uint32)
    number[order] = np.arange(len(order))
    return starts, found.dictionary.take(pa.array(order)), number[at]


def split_into_blocks(docs: DataFrame, positions: bool) -> DataFrame:
    """Blocks of the texts of ``docs``, named after their content: their distinct words
    (block, n_words, words), or with ``positions`` their texts as numbers of these words
    (block, doc_id, positions)."""

    def block(ids: list[pa.Array], texts: list[pa.Array], number: int) -> pa.RecordBatch:
        free_memory()
        _, offsets, data = pa.concat_arrays(texts).buffers()
        data, offsets = np.frombuffer(data or b"", np.uint8), np.frombuffer(offsets, np.int64)[: 1 + sum(map(len, texts))]
        place = b"%d %d" % (TaskContext.get().partitionId(), number)
        name = int.from_bytes(hashlib.blake2b(data, digest_size=8, key=place).digest(), "little", signed=True)
        starts, words, at = _numbered_words(data, offsets)
        if positions:
            # Low and high parts of the numbers apart, as they compress better.
            packed = pack(low=at.astype(np.uint8), high=at >> 8, n_words=np.diff(np.searchsorted(starts, offsets)))
            doc_ids = pa.array([pa.concat_arrays(ids).to_pylist()], pa.list_(pa.int64()))
            return pa.record_batch({"block": [name], "doc_id": doc_ids, "positions": pa.array([packed], pa.binary())})
        ends = np.frombuffer(words.buffers()[1], np.int64)[: len(words) + 1]
        packed = pack(size=np.diff(ends).astype(np.uint32), data=np.frombuffer(words.buffers()[2] or b"", np.uint8))
        return pa.record_batch({"block": [name], "n_words": [len(words)], "words": pa.array([packed], pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, texts, size = 0, [], [], 0
        for batch in batches:
            for start, stop, data, _ in text_chunks(batch.column("text"), BLOCK_BYTES):
                if size and size + len(data) > BLOCK_BYTES:
                    yield block(ids, texts, number)
                    number, ids, texts, size = number + 1, [], [], 0
                ids.append(batch.column("doc_id")[start:stop])
                texts.append(batch.column("text")[start:stop].cast(pa.large_string()).fill_null(""))
                size += len(data)
        if ids:
            yield block(ids, texts, number)

    columns = "block long, doc_id array<long>, positions binary" if positions else "block long, n_words long, words binary"
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, columns)


def encode_words(blocks: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Ids of each block's words (block, ids), in several rows. Every word is encoded in
    the one task that its hash names."""
    blocks = stage(blocks, "block-words")
    tasks = 1 + (blocks.agg(F.sum("n_words")).first()[0] or 0) // WORDS_PER_TASK

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words in zip(batch.column("block").to_pylist(), batch.column("words").to_pylist(), strict=True):
                words = unpack(words)
                ends = _offsets(words["size"])
                to = slice_hashes(words["data"], ends[:-1], ends[1:], fold_case=False) % np.uint64(tasks)
                order = np.argsort(to, kind="stable")
                for numbers in np.split(order, 1 + np.flatnonzero(np.diff(to[order]))) if len(order) else []:
                    part = pack(step=np.diff(numbers, prepend=0).astype(np.uint32), size=words["size"][numbers], data=_gather(words["data"], ends, numbers)[0])
                    yield pa.record_batch({"task": [int(to[numbers[0]])], "block": [block], "words": pa.array([part], pa.binary())})

    def encode(table: pa.Table) -> pa.Table:
        free_memory()
        asked = [unpack(x) for x in table.column("words").to_pylist()]
        found = pa.concat_arrays([_slices(_offsets(x["size"]), x["data"]) for x in asked]).dictionary_encode()
        ids = [encode_word(x, ranks) for x in found.dictionary.to_pylist()]
        values, ends = np.fromiter(chain.from_iterable(ids), np.int32), _offsets([*map(len, ids)])
        at, sizes, out = found.indices.to_numpy(), _offsets([len(x["size"]) for x in asked]), []
        for x, start, stop in zip(asked, sizes[:-1], sizes[1:], strict=True):
            own, total = _gather(values, ends, at[start:stop])
            out.append(pack(step=x["step"], size=np.diff(total).astype(np.uint32), low=own.astype(np.uint8), high=own >> 8))
        return pa.table({"block": table.column("block"), "ids": pa.array(out, pa.binary())})

    asked = blocks.select("block", "words").mapInArrow(ask, "task long, block long, words binary")
    return asked.groupBy("task").applyInArrow(encode, "block long, ids binary")


def encode_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """One row per row of ``docs``: doc_id long and ids array<int> of its whole text.

    A null or empty text has no ids. Rows may share a doc_id, which may be null; each is
    encoded by itself. Other columns are ignored, and an empty table gives an empty one.
    The texts are read twice. If the second reading doesn't give the blocks of the first,
    as may happen with random rows or files that change, the job fails.
    """

    def place(block: pa.Table, words: pa.Table) -> pa.Table:
        free_memory()
        if not len(block):
            raise RuntimeError("The texts changed between two readings: store them first")
        where = unpack(block.column("positions")[0].as_py())
        parts = [unpack(x) for x in words.column("ids").to_pylist()]
        at = where["high"].astype(np.int64) << 8 | where["low"]
        if len(at) and not parts:
            raise RuntimeError("The texts changed between two readings: store them first")
        join = lambda arrays, kind: np.concatenate([np.zeros(0, kind), *arrays])
        numbers = join([np.cumsum(x["step"], dtype=np.int64) for x in parts], np.int64)
        values = join([x["high"] << 8 | x["low"] for x in parts], np.int32)
        values, offsets = _gather(values, _offsets(join([x["size"] for x in parts], np.int64)), np.argsort(numbers))
        ends, doc_ids, out, first = _offsets(where["n_words"]), block.column("doc_id").combine_chunks().flatten(), [], 0
        while first < len(doc_ids):  # by pieces, for the memory of the arrays behind them
            stop = max(first + 1, int(np.searchsorted(ends, ends[first] + PIECE_BYTES, "right")) - 1)
            flat, total = _gather(values, offsets, at[ends[first] : ends[stop]])
            lists = pa.ListArray.from_arrays(pa.array(total[ends[first : stop + 1] - ends[first]].astype(np.int32)), pa.array(flat))
            out.append(pa.table({"doc_id": doc_ids[first:stop], "ids": lists}))
            first = stop
        return pa.concat_tables(out)

    words = encode_words(split_into_blocks(docs, positions=False), ranks)
    return split_into_blocks(docs, positions=True).groupBy("block").cogroup(words.groupBy("block")).applyInArrow(place, "doc_id long, ids array<int>")


# ------------------------------------------------------------------- decoding

def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Adds ``decoded``, the bytes that each row's ``ids`` stand for, to ``encoded``.

    The ids are joined with the table of token bytes in the tasks that hold them: the
    table is as large as the vocabulary, whatever the corpus. Null ids give null; an id
    outside the vocabulary is an error."""
    spelled = dict(sorted((rank, token) for token, rank in ranks.items()))
    table = pa.array([spelled.get(k, b"") for k in range(max(spelled) + 1)], pa.large_binary())
    offsets, data = np.frombuffer(table.buffers()[1], np.int64), np.frombuffer(table.buffers()[2], np.uint8)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, first = _offsets(batch.column("ids").value_lengths().fill_null(0).to_numpy()), 0
            while first < len(batch):  # by pieces, as bytes take more room than ids
                stop = max(first + 1, int(np.searchsorted(ends, ends[first] + PIECE_BYTES, "right")) - 1)
                part = batch.slice(first, stop - first)
                out = [_gather(data, offsets, x.values.to_numpy().astype(np.int64))[0].tobytes() if x.is_valid else None for x in part.column("ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(out, pa.binary())], [*batch.schema.names, "decoded"])
                first = stop
            free_memory()

    fields = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in encoded.schema)
    return encoded.mapInArrow(run, f"{fields}, decoded binary")


def corpus_tokens(spark: SparkSession, base: str, ranks_path: str | None = None) -> DataFrame:
    """Encodes and decodes every document stored below ``base``: token count, and SHA-256
    of the decimal ids joined by blanks and of the decoded bytes."""
    ranks = load_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    decoded = decode_documents(encode_documents(spark.read.parquet(table_path(base, "documents")), ranks), ranks)

    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
