"""Token links and their counts against a plain computation."""

from __future__ import annotations

import os

import numpy as np
import pytest

from riskloom.llm import token_alignment
from tests.conftest import data_dir
from tests.llm import direct


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


def plain(docs):
    return direct.aligned_tokens([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()],
                                 os.environ["TOKENIZER_DIR"])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_given_texts(spark, scale):
    docs = spark.read.parquet(f"{data_dir(scale)}/documents.parquet")
    assert found(token_alignment.alignment_digest(docs)) == plain(docs)


def test_odd_texts_in_many_small_runs(spark, monkeypatch):
    """Spaces, special strings, rare characters, NULLs, repeated rows and keys; runs merged in layers."""
    for name, value in (("CHUNK", 50), ("RUN", 120), ("BLOCK", 4), ("FAN_IN", 3)):
        monkeypatch.setattr(token_alignment, name, value)
    texts = [None, "", " ", "   ", "a ", " a  b   ", "x\n\n y\t z \n", "The <|endoftext|> sign </s> <s> <0x41> <unk>",
             "low▁line", "Ünïcode’s wörds 漢字仮名 ไทย \U0001f600\x00\x1f", "é ﬁ ２   　", "word " * 60,
             "don't I'LL 12345 67,890.12", "﻿mark ​ zero", "a" * 300]
    rows = [(i if i != 5 else None, t, "clash", "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[4:9], "doc_id long, text string, part string, run string").repartition(3)
    assert found(token_alignment.alignment_digest(docs)) == plain(docs)
    assert token_alignment.alignment_digest(docs.limit(0)).count() == 0


def test_white_space_around_words(spark):
    ends = ["", " ", "\n", " \n", "\n ", "  ", "\x85", "\x1c ", "\u3000"]
    texts = [f"{first}a{inner}b's{last}" for first in ends for inner in ends for last in ends]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    assert found(token_alignment.alignment_digest(docs)) == plain(docs)


def test_each_word_is_encoded_once():
    folder, encoded = os.environ["TOKENIZER_DIR"], []

    def counting(tokens):
        encode = tokens.encode
        tokens.encode = lambda words: encoded.extend(words) or encode(words)
        return tokens

    aligned = token_alignment.AlignedWords(
        counting(token_alignment.ByteTokenizer(f"{folder}/{token_alignment.BYTE_VOCABULARY}")),
        counting(token_alignment.PieceTokenizer(f"{folder}/{token_alignment.PIECE_VOCABULARY}")))
    for _ in range(2):
        assert aligned.split(["one two one", None, "two three"]) == [["one", "two", "one"], [], ["two", "three"]]
    assert sorted(encoded) == sorted(["one", "two", "three"] * 2)


def test_merging_runs(monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK", 3)
    rng = np.random.default_rng(1)
    runs = [np.unique(rng.integers(0, 50, n)) for n in (1, 7, 30, 50, 3)]
    merged = list(token_alignment.merged([token_alignment._blocks(r, np.full(len(r), i + 1)) for i, r in enumerate(runs)]))
    pairs, counts = map(np.concatenate, zip(*merged))
    want = {int(p): sum(i + 1 for i, r in enumerate(runs) if p in r) for r in runs for p in r}
    assert dict(zip(pairs.tolist(), counts.tolist())) == want
    assert (np.diff(pairs) > 0).all()
