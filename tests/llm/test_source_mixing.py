"""Mixing against targets worked out by plain loops, and against its word budget."""

import pytest

from tagstream.llm.source_mixing import mix, repetitions


def _targets(sizes, weights, share, most):
    """Share by weight; stop sources at their limit and share again what is left."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    budget, stopped = share * sum(sizes.values()), {}
    while True:
        open_ = [s for s in order if s not in stopped]
        left = budget - sum(stopped.values())
        part = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = {s: most * sizes[s] for s in open_ if part[s] > most * sizes[s]}
        if not over:
            return {**stopped, **part}
        stopped |= over


def test_targets_and_copies(spark):
    rows = [(i, "w " * (i % 37 + 1), f"s{i % 7 * (i % 3)}" if i % 11 else None, "x") for i in range(4000)]
    rows += [(5000, None, "s1", "x"), (5001, " \t", "empty", "x"), (None, "a\vb", "one", None),
             (None, "a\vb", "one", None), (5002, "word " * 20_000, "Z", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    got = repetitions(spark, docs).collect()
    assert len(got) == len(rows)
    sizes = {}
    for r in got:
        assert r["size"] == len((r.document.text or "").split())
        sizes[r.document.source] = sizes.get(r.document.source, 0) + r["size"]
    want = _targets(sizes, (3, 1, 2), 1.5, 2.0)
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        assert r.source_size == sizes[r.document.source]
        assert r.target == pytest.approx(want[r.document.source])
        assert 0 <= r.copies <= 2
        taken[r.document.source] += r["size"] * r.copies
    for source in sizes:  # off by no more than a document
        assert abs(taken[source] - want[source]) <= max(r["size"] for r in got if r.document.source == source)
    again = repetitions(spark, docs.repartition(7)).collect()
    key = lambda r: (r.document.doc_id or -1, r["size"], r.copies)
    assert sorted(map(key, got)) == sorted(map(key, again))
    mixed = mix(spark, docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in got)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix(spark, docs).collect() == []
