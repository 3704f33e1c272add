"""Links between embeddings against all pairs."""

import numpy as np

from tagstream.llm import embedding_links
from tagstream.llm.embedding_links import link_vectors


def _by_all_pairs(rows, threshold=0.98):
    ids, vectors, labels = zip(*rows)
    good = [v is not None and len(v) > 0 and None not in v and np.isfinite(v).all() and np.any(v)
            and label is not None for v, label in zip(vectors, labels)]
    links = {i: [] for i in ids}
    for a in range(len(ids)):
        for b in range(a):
            if good[a] and good[b] and labels[a] == labels[b] and len(vectors[a]) == len(vectors[b]):
                x, y = np.array(vectors[a], float), np.array(vectors[b], float)
                x, y = x / np.abs(x).max(), y / np.abs(y).max()
                if x @ y / np.sqrt((x @ x) * (y @ y)) >= threshold:
                    links[ids[a]].append(ids[b])
                    links[ids[b]].append(ids[a])
    out = {}
    for i in ids:
        seen, todo = {i}, [i]
        while todo:
            new = set(links[todo.pop()]) - seen
            seen |= new
            todo += new
        out[i] = (len(links[i]), min(seen))
    return out


def _rows():
    rng = np.random.default_rng(4)
    vectors = [rng.standard_normal(16) for _ in range(150)]
    for center in vectors[:12]:
        for spread in (0.01, 0.05, 0.12, 0.2, 0.25):
            vectors += [center + spread * rng.standard_normal(16) for _ in range(6)]
    vectors += [vectors[3]] * 30 + [vectors[4] * 8, vectors[4] * 1e-200, vectors[4] * 1e200]
    rows = [(i, v.tolist(), 1 if i % 9 else 2) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 2.0], [1.0, 2.0]]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000 + i, [1.0, 2.0], None) for i in range(2)]
    return rows


def test_links_equal_those_of_all_pairs(spark, monkeypatch):
    rows = _rows()
    table = spark.createDataFrame([(*r, 0, 0) for r in rows],
                                  "vec_id long, embedding array<double>, label int, node int, key int")
    want = _by_all_pairs(rows)
    assert sum(n for n, _ in want.values()) > 1500
    for block in (embedding_links.BLOCK, 7):
        monkeypatch.setattr(embedding_links, "BLOCK", block)
        got = link_vectors(spark, table.repartition(4)).collect()
        assert len(got) == len(rows)
        assert {r.id: (r.n_links, r.component) for r in got} == want


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert link_vectors(spark, table).collect() == []
