"""Shared passages against planted ones, and compact windows against all windows."""

import random

import numpy as np

from tagstream.llm import passage_links
from tagstream.llm.passage_links import compact_windows, repeated_passages, shared_passages
from tagstream.llm.words import mix64


def test_windows_cover_every_passage_once():
    rng = np.random.default_rng(1)
    bounds = np.array([0, 0, 3, 40, 41, 160])
    shingles = rng.integers(0, 60, 160).astype(np.uint64)
    for length in (1, 5, 12):
        at, first, last = compact_windows(shingles, bounds, 2, length)
        covered = {}
        for c, f, l in zip(at, first, last):
            for start in range(f, l + 1):
                assert start not in covered
                covered[start] = shingles[c]
        order = mix64(shingles + np.uint64(2) * np.uint64(0xA24BAED4963EE407))
        want = {s: shingles[s + int(np.argmin(order[s:s + length]))]
                for a, b in zip(bounds, bounds[1:]) for s in range(a, b - length + 1)}
        assert covered == want


def test_planted_passages_are_found_and_others_are_not(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(3, 8)))
    prose = lambda n: [word() for _ in range(n)]
    line, passage, other = prose(18), prose(70), prose(55)
    edited = list(passage)
    edited[35] = "changed"
    texts, want = {}, {}
    for i in range(120):
        before, after = prose(rng.randint(0, 200)), prose(rng.randint(0, 200))
        inside = {0: passage, 1: other, 2: edited}.get(i % 10, line)
        texts[i] = " \n".join(before + inside + after)
        if i % 10 < 3:
            want[i] = (len(before), len(before) + len(inside))
    texts |= {200: None, 201: "", 202: " ".join(line * 9), 203: " ".join(prose(30_000))}
    rows = [(i, t, 0, 0) for i, t in texts.items()] + [(None, texts[0], 0, 0), (0, texts[0], 0, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int, of int").repartition(4)
    got = repeated_passages(spark, docs).collect()
    assert {r.id for r in got} == set(want)
    for r in got:
        assert abs(r.start - want[r.id][0]) <= 5 and abs(r.end - want[r.id][1]) <= 5
        assert r.first_id <= r.id


def test_copies_that_are_alike_only_through_one_document_are_found(spark):
    rng = random.Random(3)
    prose = lambda n: ["".join(rng.choice("abcdefghijklmnop") for _ in range(7)) for _ in range(n)]
    texts = []
    for _ in range(12):
        passage = prose(50)
        copies = [passage] + [passage[:i] + ["changed"] + passage[i + 1:] for i in rng.sample(range(50), 20)]
        rng.shuffle(copies)
        texts += [" ".join(prose(30) + c + prose(30)) for c in copies]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.id for r in repeated_passages(spark, docs).collect()} == set(range(len(texts)))


def test_a_first_document_with_only_a_part_hides_nothing(spark):
    rng = random.Random(4)
    prose = lambda n: ["".join(rng.choice("abcdefghijklmnop") for _ in range(7)) for _ in range(n)]
    passage = prose(70)
    texts = [prose(40) + passage[:30] + prose(40), prose(40) + passage[:55] + prose(40),
             prose(40) + passage + prose(40), prose(40) + passage + prose(40)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {(r.id, r.start, r.end) for r in repeated_passages(spark, docs).collect()}
    assert {(1, 40, 95), (2, 40, 110), (3, 40, 110)} <= got and all(i for i, _, _ in got)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages(spark, docs).collect() == []


def test_no_passage_is_missed_that_comparing_all_documents_finds(spark):
    """Documents of a few common lines in changing order, some with a changed word."""
    rng = random.Random(6)
    prose = lambda n: ["".join(rng.choice("abcdefghijklmnop") for _ in range(7)) for _ in range(n)]
    lines = [prose(rng.randint(12, 30)) for _ in range(12)]
    texts = []
    for _ in range(220):
        text = sum(([*rng.choice(lines), *prose(rng.randint(0, 1))] for _ in range(6)), [])
        for _ in range(rng.randint(0, 2)):
            text[rng.randrange(len(text))] = "changed"
        texts.append(text)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {}
    for r in repeated_passages(spark, docs).collect():
        got.setdefault(r.id, set()).update(range(r.start, r.end))

    numbers = {}
    runs = [[numbers.setdefault(tuple(t[k:k + 5]), len(numbers)) for k in range(len(t) - 4)] for t in texts]
    runs = [np.array(r) for r in runs]
    missed = total = 0
    for i, a in enumerate(runs):
        want = set()
        for j, b in enumerate(runs):
            if i != j:
                for start, end, _, _ in shared_passages(a, b, 46, 0.8):
                    want.update(range(start, end + 4))
        total += len(want)
        missed += len(want - got.get(i, set()))
        assert not got.get(i, set()) - want
    assert total > 5000 and missed == 0


def test_a_common_passage_is_not_compared_with_every_copy(monkeypatch):
    """Beside the passage, each row has a shingle that another has, but far from there."""
    n, compared = 500, []
    near = np.random.default_rng(2).integers(1 << 20, 1 << 32, (n, 101), dtype=np.uint32)
    near[:, 20:80] = np.arange(1, 61)
    near[:, 17] = 1000 + np.arange(n)
    near[:, 3] = 1000 + (np.arange(n) + 1) % n
    matches = passage_links._matches
    monkeypatch.setattr(passage_links, "_matches", lambda a, *rest: compared.append(len(a)) or matches(a, *rest))
    one, other = passage_links.partners(np.zeros(n, np.int64), np.arange(n), near, np.zeros(n, bool), 46, 41, 21)
    assert set(one) | set(other) == set(range(n))
    assert sum(compared) < 10 * n
