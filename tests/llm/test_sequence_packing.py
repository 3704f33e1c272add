"""Packed sequences: every token once, little padding, ids as the library's."""

import os
import random
import string
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tagstream.llm.queries import packed_documents, word_tokenizer
from tagstream.llm.sequence_packing import Packer, Piece, pack, sequences
from tagstream.llm.word_tokens import WordTokenizer


def check_layout(rows, capacity):
    """Sequences without holes, documents without gaps; returns padding and tokens."""
    by_sequence, by_document = defaultdict(list), defaultdict(list)
    for r in rows:
        by_sequence[r[-2]].append((r[-1], r[2]))
        by_document[r[0]].append((r[1], r[2]))
    for parts in (*by_sequence.values(), *by_document.values()):
        at = 0
        for start, length in sorted(parts):
            assert start == at and length > 0
            at += length
    sizes = [sum(n for _, n in p) for p in by_sequence.values()]
    assert max(sizes) <= capacity
    return sum(capacity - s for s in sizes if s & (s - 1)), sum(sizes)


def test_documents_equal_the_library(spark, data_dir):
    tokenizer = Tokenizer.from_file(word_tokenizer())
    for folder in ("odd", "sf0.01"):
        rows = packed_documents(spark, f"{data_dir}/{folder}").collect()
        padding, total = check_layout(rows, 4096)
        assert padding <= 0.005 * total
        docs = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").collect()}
        assert {r.doc_id for r in rows} == set(docs)
        ids = {k: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4") for k, t in docs.items()}
        for r in rows:
            assert r.doc_tokens == len(ids[r.doc_id])
            assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
        # Most documents stay whole.
        assert len(rows) < 1.6 * len(docs) + total / 4096


def test_packer_keeps_every_token_and_little_memory():
    rng = np.random.default_rng(5)
    for capacity, draw in ((64, lambda: rng.integers(1, 200)), (4096, lambda: int(rng.lognormal(5.5, 1.5)) + 1),
                           (4096, lambda: 2100), (4096, lambda: 1), (4096, lambda: 4096)):
        packer, rows, most = Packer(capacity, capacity // 256), [], 0
        full = []
        for i in range(3000):
            tokens = np.arange(draw(), dtype=np.uint32)
            full += packer.add(Piece(i, 0, tokens, len(tokens)))
            most = max(most, len(packer.waiting))
        full += packer.finish()
        for nr, pieces in enumerate(full):
            offset = 0
            for p in pieces:
                assert p.tokens[0] == p.start
                rows.append((p.id, p.start, len(p.tokens), nr, offset))
                offset += len(p.tokens)
        padding, total = check_layout(rows, capacity)
        assert padding <= 0.01 * total and most < 600
        assert len({r[0] for r in rows}) == 3000


def test_odd_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", " \t", "a<|endoftext|>b <|ENDOFTEXT|>", "it's  I'LL 12  x y", "é ́a É ǅ İ",
             "word " * 30_000, "x" * 5000, "日本語　テキスト", "\U0001f600!?"]
    docs = spark.createDataFrame([(t, f"n{i}", 0) for i, t in enumerate(texts)] + [("no id", None, 0), ("no id", None, 0)],
                                 "text string, doc_id string, start int")
    pieces = pack(spark, docs, path, capacity=1024)
    tokenizer = Tokenizer.from_file(path)
    got = defaultdict(dict)
    for r in pieces.collect():
        got[r.id][r.start] = np.frombuffer(r.tokens, "<u4").tolist()
    for i, t in enumerate(texts):
        want = tokenizer.encode(t or "", add_special_tokens=False).ids + [2]
        assert sum((got[f"n{i}"][k] for k in sorted(got[f"n{i}"])), []) == want
    rows = sequences(pieces).collect()
    assert all(len(r.tokens) == 4 * r.ends[-1] for r in rows)
    assert sum(r.ends[-1] for r in rows) == pieces.selectExpr("sum(length)").first()[0]
    assert pack(spark, docs.limit(0), path).collect() == []


def test_a_word_is_encoded_once_whatever_marks_stand_beside_it():
    with open(word_tokenizer(), encoding="utf-8") as f:
        tokens = WordTokenizer(f.read())
    ids, bounds = tokens.encode(pa.array(["salt salt, (salt) salt"]))
    assert len(tokens.known) == 4 and bounds[-1] == 7
    # Texts made up for the test: letters, marks, accents and the tokenizer's own tokens side by side.
    parts = [*string.punctuation, "a", "S", "re", "é", "́", "̸", "…", "7", " ", "<|endoftext|>"]
    rng = random.Random(5)
    texts = ["".join(rng.choices(parts, k=9)) for _ in range(20_000)]
    ids, bounds = tokens.encode(pa.array(texts))
    library = Tokenizer.from_file(word_tokenizer())
    for text, a, b in zip(texts, bounds, bounds[1:]):
        assert ids[a:b].tolist() == library.encode(text, add_special_tokens=False).ids, text
