"""Byte-pair encoding against the tokenizers library, and its round trip."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

from telemetra.llm.byte_pairs import BytePairs, default_vocabulary, digest_tokens, encode_documents

ODD = ["", "a", "  ", "a  b", "don't 'tis 's's x'll ''s it 's\n's '", "\n\n x", "aaaaaaaaa", "<|endoftext|>a<|endoftext|>", "é ü　x y\x1cz\x85q", "1½²３ x12", "😀😀 a", "'d've", "\t\tfoo \t b", "x" * 5000]


@pytest.fixture(scope="module")
def pairs():
    return BytePairs.load(default_vocabulary())


def test_same_ids_as_the_library(pairs):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice("ab's tdrelvm \n\t1é😀.'  ") for _ in range(rng.randint(1, 40))) for _ in range(3000)]
    library = Tokenizer.from_file(default_vocabulary())
    for text, ids, expected in zip(texts, pairs.encode(texts), library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert list(ids) == expected.ids, text
        assert pairs.decode(ids) == text == library.decode(expected.ids, skip_special_tokens=False)


def test_table(spark, pairs):
    docs = spark.createDataFrame([(1, None, 0), (1, "a b", 1), (None, "x", 2)], "doc_id long, text string, ids int")
    rows = digest_tokens(encode_documents(docs, pairs), pairs).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in rows) == [(0, 1), (1, 0), (1, 2)]
    assert digest_tokens(encode_documents(docs.limit(0), pairs), pairs).count() == 0


def test_words_with_equal_hashes_keep_their_ids(pairs):
    """Two words of 4096 letters whose rolling hashes collide whatever the base."""
    word, other = "a", "b"
    for _ in range(12):
        word, other = word + other, other + word
    library = Tokenizer.from_file(default_vocabulary())
    assert [list(x) for x in pairs.encode([word, other])] == [x.ids for x in library.encode_batch([word, other], add_special_tokens=False)]
