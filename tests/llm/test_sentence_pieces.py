"""Encoding and decoding against the sentencepiece library."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from farebox.llm.corpus import table
from farebox.llm.sentence_pieces import PieceEncoder, encode_documents

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def encoder():
    with open(MODEL, "rb") as f:
        return PieceEncoder(f.read())


def test_random_strings_match_the_library(encoder):
    r = random.Random(3)
    pieces = [p for p in encoder.pieces if len(p) < 7]
    for n in range(4000):
        text = "".join(r.choice(pieces) for _ in range(r.randint(0, 12))).replace("▁", " ")
        assert encoder.encode(text) == encoder.library.encode(text), text
    for n in range(2000):
        text = "".join(r.choice("aaabetinr  \n\t") for _ in range(r.randint(0, 60)))
        assert encoder.encode(text) == encoder.library.encode(text), text


@pytest.mark.parametrize("text", ["", " ", "   a", "a  ", "\n\n", "<s> </s> <unk> <0x41>", "▁x▁",
                                  "漢字かな交じり文", "é ﬁ ​﻿", "😀😀", "a\0b", "a" * 30_000,
                                  "in" * 20_000, "x " * 50_000])
def test_odd_texts_match_the_library(encoder, text):
    assert encoder.encode(text) == encoder.library.encode(text)


def test_documents_round_trip(spark, odd_dir):
    docs = table(spark, odd_dir, "documents").selectExpr("*", "'x' AS ids", "1 AS decoded")
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = encode_documents(docs, MODEL).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r.ids == library.encode(texts[r.doc_id])
        assert r.decoded == library.decode(r.ids)
