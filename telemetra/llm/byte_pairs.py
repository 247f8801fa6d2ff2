"""Byte-level BPE encoding and decoding in batched numpy merge rounds."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from telemetra.llm.words import text_chunks
from telemetra.sources.tables import table_path

OTHER, LETTER, NUMBER, SPACE = range(4)
CHUNK_BYTES = 2 << 20
NO_RANK = np.int32(2**31 - 1)
# Endings split off after an apostrophe, as the vocabulary's pattern has them.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


def _char_classes() -> np.ndarray:
    table = np.zeros(0x110000, np.uint8)
    for first, last in ((0, 0xD800), (0xE000, 0x110000)):
        chars = "".join(map(chr, range(first, last)))
        for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
            for found in regex.finditer(pattern, chars):
                table[first + found.start() : first + found.end()] = kind
    return table


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in the vocabulary file: printable Latin-1
    characters for themselves, the rest numbered from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


@dataclass
class BytePairs:
    """A byte-level BPE vocabulary as sorted arrays, about 2 MB in all."""

    classes: np.ndarray  # of each code point
    byte_ids: np.ndarray
    pair_keys: np.ndarray  # left id * number of ids + right id, sorted
    pair_ranks: np.ndarray
    pair_ids: np.ndarray
    id_bytes: np.ndarray  # of all ids, joined
    id_offsets: np.ndarray
    special: dict[str, int]

    @classmethod
    def load(cls, path: str) -> BytePairs:
        """Reads a tokenizer JSON file with a byte-level BPE model."""
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocab, letters = content["model"]["vocab"], _byte_letters()
        special = {x["content"]: x["id"] for x in content["added_tokens"]}
        spelled = {i: bytes(letters[c] for c in token) for token, i in vocab.items() if token not in special}
        spelled |= {i: token.encode() for token, i in special.items()}
        size = max(spelled) + 1
        pairs = [x.split(" ") if isinstance(x, str) else x for x in content["model"]["merges"]]
        keys = np.array([vocab[a] * size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        return cls(
            classes=_char_classes(),
            byte_ids=np.array([vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])], np.int32),
            pair_keys=keys[order],
            pair_ranks=order.astype(np.int32),
            pair_ids=np.array([vocab[a + b] for a, b in pairs], np.int32)[order],
            id_bytes=np.frombuffer(b"".join(spelled.get(i, b"") for i in range(size)), np.uint8),
            id_offsets=np.cumsum([0, *(len(spelled.get(i, b"")) for i in range(size))]),
            special=special,
        )

    def _token_starts(self, chars: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Where the vocabulary's split pattern starts a new word. ``edges`` marks the
        first character of each text and has one more entry than ``chars``."""
        kind = self.classes[chars]
        change = np.ones(len(chars), bool)
        change[1:] = kind[1:] != kind[:-1]
        start = change | edges[:-1]
        after_space = np.zeros(len(chars), bool)
        after_space[1:] = (kind[1:] != SPACE) & (kind[:-1] == SPACE) & ~edges[1:-1]
        at = np.flatnonzero(after_space)
        start[at - 1] = True  # the last white space before a word stands alone or, if a blank, joins it
        start[at] = chars[at - 1] != 32
        for at in np.flatnonzero((chars == 39) & start):
            if at + 1 < len(chars) and not edges[at + 1] and kind[at + 1] == LETTER:
                for ending in ENDINGS:
                    stop = at + 1 + len(ending)
                    if stop <= len(chars) and not edges[at + 2 : stop].any() and "".join(map(chr, chars[at + 1 : stop])) == ending:
                        start[at + 1] = False
                        if stop < len(chars):
                            start[stop] |= kind[stop] == LETTER
        return start

    def _merge(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many words at once, joined, with each word's offset."""
        sizes = ends - starts
        word = np.repeat(np.arange(len(starts)), sizes)
        symbols = self.byte_ids[data[np.arange(len(word)) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)]]
        done_words, done_symbols, size = [], [], len(self.id_offsets) - 1
        while len(word):
            key = symbols[:-1].astype(np.int64) * size + symbols[1:]
            at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            rank = np.full(len(word), NO_RANK)
            rank[:-1] = np.where((self.pair_keys[at] == key) & (word[1:] == word[:-1]), self.pair_ranks[at], NO_RANK)
            first = np.flatnonzero(np.diff(word, prepend=-1))
            counts = np.diff(first, append=len(word))
            best = np.repeat(np.minimum.reduceat(rank, first), counts)
            over = best == NO_RANK
            done_words.append(word[over])
            done_symbols.append(symbols[over])
            hit = np.flatnonzero((rank == best) & ~over)
            # Of overlapping hits, as in a run of one letter, every second one merges.
            lead = np.ones(len(hit), bool)
            lead[1:] = np.diff(hit) != 1
            place = np.arange(len(hit))
            hit = hit[(place - np.maximum.accumulate(np.where(lead, place, 0))) % 2 == 0]
            symbols[hit] = self.pair_ids[at[hit]]
            over[hit + 1] = True
            word, symbols = word[~over], symbols[~over]
        word, symbols = np.concatenate(done_words or [word]), np.concatenate(done_symbols or [symbols])
        order = np.argsort(word, kind="stable")
        return symbols[order], np.searchsorted(word[order], np.arange(len(starts) + 1))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; the names of special tokens become their ids."""
        names = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        pieces, plan = [], []
        for text in texts:
            found = names.findall(text) if any(x in text for x in self.special) else []
            plan.append((len(pieces), [self.special[x] for x in found]))
            pieces += names.split(text) if found else [text]
        joined = "".join(pieces)
        chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        data = np.frombuffer(joined.encode(), np.uint8)
        ends = np.cumsum([len(x) for x in pieces])
        edges = np.zeros(len(chars) + 1, bool)
        edges[ends] = edges[0] = True
        start = np.flatnonzero(self._token_starts(chars, edges)) if len(chars) else np.zeros(0, np.int64)
        width = np.zeros(len(chars) + 1, np.int64)
        np.cumsum(1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF), out=width[1:])
        begin, end = width[start], width[np.append(start[1:], len(chars))] if len(start) else width[start]
        # Words lie one after the other, so each one's end is where the next begins.
        bounds = pa.py_buffer(np.append(begin, end[-1:]).astype(np.int64))
        words = pa.Array.from_buffers(pa.large_binary(), len(begin), [None, bounds, pa.py_buffer(data)]).dictionary_encode()
        same = words.indices.to_numpy()
        sample = np.unique(same, return_index=True)[1]
        ids, offsets = self._merge(data, begin[sample], end[sample])
        counts = np.diff(offsets)[same]
        total = np.concatenate([[0], np.cumsum(counts)])
        flat = ids[np.arange(total[-1]) + np.repeat(offsets[:-1][same] - total[:-1], counts)]
        bounds = total[np.searchsorted(start, np.concatenate([[0], ends]))]
        out = []
        for first, special in plan:
            parts = [flat[bounds[first] : bounds[first + 1]]]
            for k, name in enumerate(special, first + 1):
                parts += [[name], flat[bounds[k] : bounds[k + 1]]]
            out.append(np.concatenate(parts) if special else parts[0])
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids spell; bytes that are not UTF-8 become U+FFFD."""
        ids = np.asarray(ids, np.int64)
        counts = self.id_offsets[ids + 1] - self.id_offsets[ids]
        total = np.cumsum(counts)
        spelled = self.id_bytes[np.arange(total[-1] if len(ids) else 0) + np.repeat(self.id_offsets[ids] - total + counts, counts)]
        return spelled.tobytes().decode("utf-8", "replace")


def encode_documents(docs: DataFrame, vocabulary: BytePairs, check: bool = False) -> DataFrame:
    """One row per row of ``docs``: doc_id long and ids array<int> of its whole text
    (null or empty: no ids). Other columns are ignored. Any number of rows may share
    a doc_id; each is encoded by itself. With ``check``, a column ``exact`` tells
    whether the ids decode to the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, _, _ in text_chunks(batch.column("text"), CHUNK_BYTES):
                texts = [x or "" for x in batch.column("text")[start:stop].to_pylist()]
                ids = vocabulary.encode(texts)
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                out = {"doc_id": batch.column("doc_id")[start:stop], "ids": pa.ListArray.from_arrays(offsets, np.concatenate(ids).astype(np.int32))}
                if check:
                    out["exact"] = [vocabulary.decode(x) == text for x, text in zip(ids, texts, strict=True)]
                yield pa.RecordBatch.from_pydict(out)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>" + ", exact boolean" * check)


def digest_tokens(encoded: DataFrame, vocabulary: BytePairs) -> DataFrame:
    """Token count and SHA-256 of each document's ids (as little-endian 32-bit
    integers) and of the text decoded from them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("ids")
            values, offsets = column.values.to_numpy(), column.offsets.to_numpy()
            ids = [values[a:b].astype("<u4") for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "n_tokens": np.diff(offsets).astype(np.int64),
                "ids_sha256": [hashlib.sha256(x.tobytes()).hexdigest() for x in ids],
                "decoded_sha256": [hashlib.sha256(vocabulary.decode(x).encode()).hexdigest() for x in ids],
            })

    return encoded.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, base: str, vocabulary: str | None = None) -> DataFrame:
    """Encodes and decodes every document stored below ``base`` and digests both."""
    pairs = BytePairs.load(vocabulary or default_vocabulary())
    return digest_tokens(encode_documents(spark.read.parquet(table_path(base, "documents")), pairs), pairs)
