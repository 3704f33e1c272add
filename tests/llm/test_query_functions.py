"""The query over a whole folder of documents: words taken against each source's target."""

import os
from collections import defaultdict

import pytest

from tagstream.llm import queries


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_source_mix_is_near_its_targets(spark, data_dir, folder):
    rows = queries.source_mix(spark, os.path.join(data_dir, folder)).collect()
    table = spark.read.parquet(os.path.join(data_dir, folder, "documents.parquet"))
    source = {r.doc_id: r.source for r in table.select("doc_id", "source").collect()}
    assert len(rows) == table.count()
    taken, target, largest = defaultdict(int), {}, defaultdict(int)
    for r in rows:
        s = source[r.doc_id]
        assert r.taken <= 2 * r["size"]
        taken[s] += r.taken
        target[s] = r.target
        largest[s] = max(largest[s], r["size"])
    assert sum(target.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    for s in taken:
        assert abs(taken[s] - target[s]) <= largest[s]
