"""Pairs of members within groups, with large groups split over many tasks.

Counting how often two products share a session (or a tag) needs the pairs
of members of each group.  A plain self-join on the group key puts every pair
of a large group -- a crawler's session, a tag carried by many products --
into one task.  Here each group of ``n`` members is cut into
``ceil(n / block_size)`` blocks by a hash of the member, and every pair of
blocks ``(x, y)`` becomes its own join key: a member of block ``x`` is
replicated once per block on the left side and once per block on the right, so
each unordered pair of members meets under exactly one key, and no key holds
more than about ``block_size**2`` pairs.  Groups of at most ``block_size``
members are one block and are not replicated.

Tasks are cut by the pairs they make, not by the members they read: what adds
up pairs within a task then needs bounded memory however many members there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BLOCK_SIZE = 2048
#: Pairs that one task makes, about.
PAIRS_PER_TASK = 1 << 22


def pairs_within_groups(members: DataFrame, group: str, item: str,
                        block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """(group, a, b) for every two distinct members a < b of each group.

    ``members`` must hold each (group, item) once.  It is read several times.
    """
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    pairs = sizes.agg(F.sum(F.col("_n").cast("double") * (F.col("_n") - 1) / 2)).first()[0]
    tasks = 1 + int(pairs or 0) // PAIRS_PER_TASK
    m = (members.join(sizes, group)
         .withColumn("_blocks", F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(block_size)))
                     .cast("int"))
         .withColumn("_block", F.pmod(F.xxhash64(item), F.col("_blocks")).cast("int")))
    every_block = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    left = m.select(group, F.col(item).alias("a"), F.col("_block").alias("_x"),
                    every_block.alias("_y"))
    right = m.select(group, F.col(item).alias("b"), F.col("_block").alias("_y"),
                     every_block.alias("_x"))
    keys = [group, "_x", "_y"]
    return (left.repartition(tasks, *keys).join(right.repartition(tasks, *keys), keys).where(F.col("a") < F.col("b"))
            .select(group, "a", "b"))
