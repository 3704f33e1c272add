"""Connected components against hand-worked graphs and a plain union-find."""

import random

from pyspark.sql import functions as F

from tagstream.operators import components
from tagstream.operators.components import connected_components


def _components(spark, edges, kind="a long, b long"):
    rows = connected_components(spark, spark.createDataFrame(edges, kind)).collect()
    assert len({r.node for r in rows}) == len(rows)
    return {r.node: r.component for r in rows}


def test_long_chain_settles(spark):
    chain = list(range(300))
    random.Random(5).shuffle(chain)
    got = _components(spark, list(zip(chain, chain[1:])))
    assert got == {i: 0 for i in range(300)}


def test_random_graph(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(230)]
    label = {}

    def root(x):
        while label.setdefault(x, x) != x:
            x = label[x]
        return x

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        label[b] = a
    assert _components(spark, edges) == {x: root(x) for x in label}


def test_odd_edges(spark):
    got = _components(spark, [("b", "b"), ("c", "d"), ("d", "c"), ("d", "d"), (None, "e"), ("f", None)],
                      "a string, b string")
    assert got == {"b": "b", "c": "c", "d": "c"}
    assert _components(spark, []) == {}


def test_a_node_with_very_many_neighbours_is_no_single_task(spark):
    edges = spark.range(1, 40_001, 1, 8).selectExpr("0L as node", "id as other")
    smallest = spark.createDataFrame([(0, 0, 40_000)], "node long, lo long, n long")
    rows = components._hook(edges, smallest, 1_000).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in rows) == 40_000 and max(r["count"] for r in rows) <= 5_000


def test_crowded_nodes_give_the_same_components(spark, monkeypatch):
    monkeypatch.setattr(components, "CROWDED", 3)
    test_random_graph(spark)
    got = _components(spark, [(f"b{i % 3}", f"c{i}") for i in range(60)] + [("b2", "c0"), ("b1", "a")],
                      "a string, b string")
    assert {got[f"c{i}"] for i in range(0, 60, 3)} == {got["b2"]} == {"b0"}
    assert {got[f"c{i}"] for i in range(1, 60, 3)} == {"a"}
