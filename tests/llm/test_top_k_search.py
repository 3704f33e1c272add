"""Top-k results against a scan of all pairs."""

import math

import numpy as np
from pyspark.sql import functions as F

from tagstream.llm import top_k_search
from tagstream.llm.top_k_search import top_k


def _by_scan(rows, k):
    good = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, a in good:
        if q % 10 == 0:
            best = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in good if i != q)[:k]
            out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(best)]
    return sorted(out)


def test_results_equal_those_of_a_scan(spark, monkeypatch):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((300, 12)) / 4
    vectors[100:140] = vectors[50] + rng.standard_normal((40, 12)) / 500
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300 + i, vectors[10].tolist()) for i in range(12)]
    rows += [(400, None), (410, [None] * 12), (420, [float("nan")] * 12), (430, [float("inf")] * 12),
             (440, []), (450, [1.0]), (460, [0.0] * 12), (None, [1.0] * 12)]
    table = spark.createDataFrame([(*r, 0, 0) for r in rows], "vec_id long, embedding array<double>, id int, asked int")
    for sizes in ((4096, 1024), (60, 9)):
        monkeypatch.setattr(top_k_search, "VECTORS", sizes[0])
        monkeypatch.setattr(top_k_search, "QUERIES", sizes[1])
        got = top_k(spark, table, F.col("vec_id") % 10 == 0).collect()
        assert sorted(map(tuple, got)) == _by_scan(rows, 5)
    few = rows[:3]
    got = top_k(spark, table.where("vec_id < 3"), F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == _by_scan(few, 5)


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert top_k(spark, table, F.lit(True)).collect() == []
