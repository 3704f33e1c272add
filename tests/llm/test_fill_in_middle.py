"""Texts cut for gap filling: against plain Python, and back to the text."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagstream.llm.boundary_sets import BoundarySet, _Bits, _Places, _Runs
from tagstream.llm.fill_in_middle import fill_in_middle, restored
from tagstream.llm.queries import gap_filling_texts


def plain_cut(doc_id, text):
    """The same by Python strings: n, form, prefix, middle, output."""
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted(x % (n + 1) for x in h[:2])
    p, m, s = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", a, b - a, f"<P>{p}<S>{s}<M>{m}"


def test_boundary_sets_select_and_rank():
    rng = np.random.default_rng(1)
    marks = np.concatenate([np.ones(70_000, bool), rng.random(60_000) < 0.4, rng.random(70_000) < 0.001,
                            np.zeros(70_000, bool), rng.random(900) < 0.5])
    found = BoundarySet(marks)
    assert {type(b) for b in found.blocks} == {_Places, _Bits, _Runs}
    members = np.append(np.flatnonzero(marks), len(marks))
    assert len(found) == len(members)
    assert (found.select(np.arange(len(members))) == members).all()
    places = np.arange(len(marks) + 1)
    assert (found.rank(places) == np.searchsorted(members, places)).all()
    assert BoundarySet(np.zeros(0, bool)).select(np.array([0])).tolist() == [0]


def test_documents_equal_plain_python(spark, data_dir):
    for folder in ("odd", "sf0.001"):
        rows = gap_filling_texts(spark, f"{data_dir}/{folder}").collect()
        texts = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").select("doc_id", "text").collect()
        want = []
        for r in texts:
            *head, output = plain_cut(r.doc_id, r.text)
            want.append((r.doc_id, *head, hashlib.sha256(output.encode()).hexdigest(),
                         hashlib.sha256((r.text or "").encode()).hexdigest()))
        assert sorted(map(repr, map(tuple, rows))) == sorted(map(repr, want))


def test_odd_texts_come_back(spark):
    texts = [None, "", " ", "a", "é\U0001f600́ x", "<P> is a marker", "<P", "<S<M", "ab " * 90_000, "\n\n", "日本語 " * 9]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts * 20)] + [(None, "no id", "x")],
                                 "doc_id long, text string, form string")
    for unit in ("character", "word", "line"):
        cut = fill_in_middle(docs, unit=unit, suffix_first_percent=50)
        rows = cut.select("document.*", F.col("n"), cut.form.alias("made"), "output",
                          restored(cut.output, cut.form).alias("back"), "prefix_units", "middle_units").collect()
        assert len(rows) == len(texts) * 20 + 1
        assert all(r.back == (r.text or "") for r in rows)
        assert {r.made for r in rows} == {"plain", "psm", "spm"}
        assert all(r.made == "plain" for r in rows if not r.text or "<P>" in r.text)
        if unit == "line":
            assert {r.n for r in rows if r.text == "\n\n"} == {2}
        for r in rows:
            if r.made == "psm" and unit == "word":
                middle = r.output.split("<M>")[1]
                assert len(middle.split()) in (r.middle_units, r.middle_units - 1)
    assert fill_in_middle(docs.limit(0)).collect() == []


def test_markers_that_could_be_misread_are_refused(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    for markers in (("<P>", "<P>", "<M>"), ("ab", "bc", "x"), ("<P>", "x<P>y", "<M>"), ("", "a", "b")):
        with pytest.raises(ValueError):
            fill_in_middle(docs, markers=markers)
