"""The most alike among very many sets, by Jaccard similarity.

Sets are cut into blocks by a hash, and every two blocks are compared in one
call of a task, which passes on only the best matches of each set.  What is
shuffled is thus each set once per block, never the pairs: a tag that half of
all sets hold makes work for the processor, not for the disks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Pairs of sets whose common items are counted at once.
PAIRS_TOGETHER = 1 << 20
#: Smaller blocks only make more calls.
LEAST_BLOCK = 64
#: Pairs of sets that are work for one task.
PAIRS_PER_TASK = 1 << 28


def _matches(best: int):
    """(a, b, jaccard): the ``best`` sets of the second table for each of the first."""
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("id")  # of equals, the first id is found first
        holders = right.column("items").combine_chunks()
        lists = left.column("items").combine_chunks()
        kinds = pc.unique(holders.flatten())
        item = pc.index_in(holders.flatten(), kinds).to_numpy()
        n, m = lists.value_lengths().to_numpy(), holders.value_lengths().to_numpy()
        holder = np.repeat(np.arange(len(m)), m)[np.argsort(item, kind="stable")]
        held = np.bincount(item, minlength=len(kinds))
        starts = np.cumsum(held) - held
        wanted = pc.fill_null(pc.index_in(lists.flatten(), kinds), -1).to_numpy()
        owner, ends = np.repeat(np.arange(len(n)), n), np.append(0, np.cumsum(n))
        found, step = [], max(1, PAIRS_TOGETHER // max(1, len(m)))
        for k in range(0, len(n), step):
            rows = min(step, len(n) - k)
            what, row = wanted[ends[k]:ends[k + rows]], owner[ends[k]:ends[k + rows]] - k
            what, row = what[what >= 0], row[what >= 0]
            counts = held[what]
            at = np.repeat(starts[what] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            common = np.bincount(np.repeat(row, counts) * len(m) + holder[at], minlength=rows * len(m)).reshape(rows, -1)
            score = common / (n[k:k + rows, None] + m - common)
            for _ in range(min(best, len(m))):
                other, row = score.argmax(1), np.arange(rows)
                some = score[row, other] > 0
                row, other = row[some], other[some]
                found.append((row + k, other, score[row, other]))
                score[row, other] = 0
        a, b, jaccard = (np.concatenate(x) for x in zip(*found))
        return pa.table({"a": left.column("id").take(pa.array(a)), "b": right.column("id").take(pa.array(b)),
                         "jaccard": jaccard})
    return run


def most_alike(sets: DataFrame, best: int, block: int) -> DataFrame:
    """(a, b, jaccard): for each set ``a`` the ``best`` sets by falling Jaccard
    similarity, then by id, itself included; sets without a common item never.

    ``sets`` has a unique ``id`` and ``items``, distinct strings, one at least.
    It is read several times.  About ``block`` sets (``LEAST_BLOCK`` or more)
    are compared with as many at once."""
    number = sets.count()
    blocks = -(-max(1, number) // max(block, LEAST_BLOCK))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    own = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    # Comparing takes more time than bytes, so the number of tasks is given.
    tasks = 1 + number * number // PAIRS_PER_TASK
    left = sets.select("id", "items", own.alias("x"), every.alias("y")).repartition(tasks, "x", "y")
    right = sets.select("id", "items", own.alias("y"), every.alias("x")).repartition(tasks, "x", "y")
    found = left.groupBy("x", "y").cogroup(right.groupBy("x", "y")).applyInArrow(
        lambda a, b: _matches(best)(a.select(["id", "items"]), b.select(["id", "items"])) if a.num_rows and b.num_rows
        else pa.table({"a": pa.array([], pa.string()), "b": pa.array([], pa.string()), "jaccard": pa.array([], pa.float64())}),
        "a string, b string, jaccard double")
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("jaccard"), "b"))
    return found.withColumn("rank", rank).where(F.col("rank") <= best).drop("rank")
