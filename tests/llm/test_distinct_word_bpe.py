"""Encoding each distinct word once gives the ids of the public reference encoder."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from telemetra.llm.distinct_word_bpe import decode_documents, encode_documents, encode_word, load_ranks, split_points

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Made up to meet every branch of the split pattern.
TEXTS = [
    "", " ", "  ", "\n\n", "It's a test, we'll see; they've 'said' so.", "x's's 'll ''re 'revel don'ttt I'M", "a  b\t c \n\n d e  f",
    "naïve Grüße 漢字かな交じり 12½ ٣٤ 😀😀 👩‍👩‍👧 é", "'", "x'", "'s", "1's '1 '", "\x00\x1c\x1f\x85 ​", " ''' 'd’d", "<|endoftext|> end",
    "a" * 3000, "ab" * 700 + " " * 900 + "é" * 800, None,
]


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def reference(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding("reference", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_random_texts_are_split_and_encoded_like_the_reference(ranks, reference):
    pick = random.Random(3)
    signs = [*"aestvmrld'' \n\t1.-", "ll", "re", "é", " ", "漢", "😀", "́", "²"]
    texts = ["".join(pick.choices(signs, k=pick.randrange(30))) for _ in range(3000)]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    bounds = np.cumsum([0, *(len(x.encode()) for x in texts)])
    starts = np.append(split_points(data, bounds), len(data))
    ids = [encode_word(data[a:b].tobytes(), ranks) for a, b in zip(starts[:-1], starts[1:], strict=True)]
    at = np.searchsorted(starts, bounds)
    assert [sum(ids[a:b], []) for a, b in zip(at[:-1], at[1:], strict=True)] == reference.encode_ordinary_batch(texts)


def test_documents_are_encoded_and_decoded_whole(spark, ranks, reference):
    """Null and empty texts, repeated ids and extra columns named like the operator's own."""
    rows = [(k % 15 or None, text, "block", "words") for k, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, block string, ids string").repartition(3)
    found = decode_documents(encode_documents(docs, ranks), ranks).collect()
    expected = [(k % 15 or None, reference.encode_ordinary(text or ""), (text or "").encode()) for k, text in enumerate(TEXTS)]
    assert sorted(((x.doc_id, x.ids, bytes(x.decoded)) for x in found), key=repr) == sorted(expected, key=repr)


def test_empty_table(spark, ranks):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode_documents(encode_documents(docs, ranks), ranks).collect() == []


def test_long_words_take_little_time(ranks):
    word = bytes(random.Random(5).choices(b"abcdefgh", k=100_000))
    ids = encode_word(word, ranks)
    spelled = {v: k for k, v in ranks.items()}
    assert b"".join(spelled[x] for x in ids) == word
