"""The most alike sets, found in blocks, against comparing all pairs."""

import random

from tagstream.operators.alike_sets import most_alike
from tagstream.plans import graphs


def nearest(sets, best):
    """Of each set the best others and itself, by comparing all pairs."""
    found = {}
    for a, x in sets.items():
        scores = sorted((-len(x & y) / len(x | y), b) for b, y in sets.items() if x & y)
        found[a] = [(b, -s) for s, b in scores[:best]]
    return found


def made_up_sets(n):
    """Sets made up for the test; half of them hold one tag, and tags differ in use."""
    rng = random.Random(3)
    return {f"p{i:04}": {f"t{int(40 * rng.random() ** 3)}" for _ in range(rng.randint(1, 9))}
            | ({"common"} if i % 2 else set()) for i in range(n)}


def test_blocks_find_what_all_pairs_do_and_pass_on_few(spark):
    sets = made_up_sets(400)
    table = spark.createDataFrame([(k, sorted(v)) for k, v in sets.items()], "id string, items array<string>")
    for block in (90, 1000):
        got = {}
        for r in most_alike(table, 3, block).orderBy("a", "b").collect():
            got.setdefault(r.a, []).append((r.b, r.jaccard))
        assert {a: sorted(f, key=lambda x: (-x[1], x[0])) for a, f in got.items()} == nearest(sets, 3)


def test_products_with_one_tag_set_are_compared_once(spark, monkeypatch):
    sets, compared = made_up_sets(60), []
    products = {f"{k}-{copy}": v for k, v in sets.items() for copy in range(9)}
    monkeypatch.setattr(graphs, "most_alike", lambda s, *a: compared.append(s.count()) or most_alike(s, *a))
    live = spark.createDataFrame([(k, sorted(v)) for k, v in products.items()], "key string, tags array<string>")
    got = {(r.key, r["rank"]): (r.other_key, r.jaccard) for r in graphs.similar_products(spark, live).collect()}
    want = {(a, i): x for a, found in nearest(products, 1000).items()
            for i, x in enumerate([x for x in found if x[0] != a][:5], 1)}
    assert got == want and compared == [len({frozenset(v) for v in sets.values()})]
