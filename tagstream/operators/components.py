"""Connected components of an undirected graph given as a table of edges.

Every round hooks each node's larger neighbours, then the node's smaller ones,
to the smallest neighbour.  Paths at least halve, so a chain of n nodes settles
in about log n rounds; there is no limit on rounds.  Each round is two minimum
aggregations (partial on the map side) and two equi-joins, each written to a new
folder under the work root, which cuts the lineage.  In the end most nodes may
hang on one; the few with very many neighbours are therefore sent to every task,
and their edges stay where they are instead of meeting in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.session import new_work_dir

#: Neighbours above which a node is sent to every task.
CROWDED = 100_000
#: Of this many edges a crowded node has one at least, so that they stay few.
CROWDED_SHARE = 10_000


def _hook(edges: DataFrame, smallest: DataFrame, crowded: int) -> DataFrame:
    """(hi, lo) edges from every neighbour ``hi`` of a node to ``lo``, its smallest
    of ``n``; nodes with more than ``crowded`` are looked up without a shuffle."""
    edges = edges.withColumnRenamed("other", "hi")
    known = smallest.where(F.col("n") > crowded).select("node", F.col("lo").alias("known"))
    if known.isEmpty():
        return edges.join(smallest, "node").select("hi", "lo").where("hi > lo")
    edges = edges.join(F.broadcast(known), "node", "left")
    rest = edges.where("known is null").join(smallest.where(F.col("n") <= crowded), "node")
    return (edges.where("known is not null").select("hi", F.col("known").alias("lo"))
            .unionByName(rest.select("hi", "lo")).where("hi > lo"))


def connected_components(spark: SparkSession, edges: DataFrame,
                         name: str = "components") -> DataFrame:
    """(node, component) for every node of ``edges``: ``component`` is the
    smallest node reachable, the node itself included.

    The first two columns of ``edges`` are its ends, of one orderable type.
    Repeated edges, edges in both directions and edges from a node to itself
    are allowed; edges with a null end are ignored.  No edges, no rows.
    """
    work = new_work_dir(spark, name)

    def kept(rows: DataFrame, step: str) -> DataFrame:
        rows.write.parquet(f"{work}/{step}")
        return spark.read.parquet(f"{work}/{step}")

    def smallest(edges: DataFrame, step: str) -> DataFrame:
        return kept(edges.groupBy("node").agg(F.min("other").alias("lo"), F.count("*").alias("n")), step)

    a, b = edges.columns[:2]
    ends = edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"),
                        (F.col(a).isNotNull() & F.col(b).isNotNull()).alias("whole"))
    first = e = kept(ends.where("whole").drop("whole").distinct(), "edges-0")
    loops = e.where("hi = lo")
    e, before, rnd, size = e.where("hi > lo"), None, 0, e.count()
    while True:
        rnd += 1
        crowded = max(CROWDED, size // CROWDED_SHARE)
        both = e.select(F.col("hi").alias("node"), F.col("lo").alias("other")).unionByName(
            e.select(F.col("lo").alias("node"), F.col("hi").alias("other")))
        # The larger neighbours of each node go to its smallest neighbour ...
        near = smallest(both, f"nodes-{rnd}").withColumn("lo", F.least("node", "lo"))
        large = kept(_hook(both.where("other > node"), near, crowded).distinct(), f"larger-{rnd}")
        # ... then each node and its smaller neighbours do.
        down = large.select(F.col("hi").alias("node"), F.col("lo").alias("other"))
        least = smallest(down, f"lower-{rnd}")
        e = kept(_hook(down, least, crowded).unionByName(
            least.select(F.col("node").alias("hi"), "lo")).distinct(), f"edges-{rnd}")
        now = e.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if now == before or now[0] == 0:
            break
        before, size = now, now[0]
    roots = e.select(F.col("lo").alias("node")).distinct().select("node", F.col("node").alias("component"))
    lone = loops.select(F.col("hi").alias("node")).join(
        first.where("hi > lo").select(F.explode(F.array("hi", "lo")).alias("node")).distinct(),
        "node", "left_anti").select("node", F.col("node").alias("component"))
    return (e.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
            .unionByName(roots).unionByName(lone))
