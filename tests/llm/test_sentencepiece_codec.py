"""The codec against the SentencePiece library, and exact round trips."""

import os
import random

import numpy as np
import pytest
import sentencepiece

from tagstream.llm.queries import piece_model
from tagstream.llm.sentencepiece_codec import Codec, decode, encode

TEXTS = ["", "a", " ", "   x  y    ", "Hello  world\n\ty é 漢字 𝔘", "a" * 500, "the" * 60, " " * 40,
         " " * 17 + "x", "<s> </s> <0x0A>", "=====-------______ ....", "日本語のテキスト、これは長い文です。", "\x00�"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=piece_model())


@pytest.fixture(scope="module")
def codec():
    with open(piece_model(), "rb") as f:
        return Codec(f.read())


def test_ids_are_those_of_the_library(codec, library, spark, sf_mid):
    rng = random.Random(1)
    letters = "abcdeinrst ing the ▁é\n0123.,ß漢  "
    texts = TEXTS + ["".join(rng.choice(letters) for _ in range(rng.randint(1, 80))) for _ in range(2000)]
    texts += [r.text for r in spark.read.parquet(f"{sf_mid}/documents.parquet").select("text").collect()]
    ids, bounds = codec.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == library.encode(texts)
    assert codec.decode(ids, bounds) == [t.replace("▁", " ") for t in texts]


def test_any_ids_decode_as_in_the_library(codec, library):
    rng = np.random.default_rng(2)
    rows = [rng.integers(1, 700, rng.integers(0, 30)) for _ in range(500)]
    bounds = np.concatenate([[0], np.cumsum([len(r) for r in rows])])
    assert codec.decode(np.concatenate(rows), bounds) == [library.decode(r.tolist()) for r in rows]


def test_tables(spark, library):
    rows = [(i, t, [1]) for i, t in enumerate(TEXTS)] + [(None, None, None), (0, "", [1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pieces array<int>")
    coded = encode(spark, docs, piece_model(), round_trip=True)
    got = coded.collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.decoded == r.document.text
        assert r.pieces == (None if r.document.text is None else library.encode(r.document.text))
    back = decode(spark, coded.select("pieces", "document.text"), piece_model()).collect()
    assert all(r.decoded == r.document.text for r in back) and len(back) == len(rows)
    assert encode(spark, docs.limit(0), piece_model()).collect() == []
