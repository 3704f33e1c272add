"""Near-duplicate embeddings, found by counting collisions of projections.

A vector is projected on many random directions.  Vectors at a small angle lie
near each other in nearly all of these one-dimensional orders, others only in
some.  Windows of several directions together make a key, and there are as
many keys as it takes for linked vectors to share one with
all but certainty (``MISSED``).  Vectors that share a key are compared in blocks:
first the directions are counted in which one lies in the other's window, then
pairs with enough collisions are checked by exact cosine.

No pair becomes a row: a block gives each vector its number of links and the
smallest vector that it connects to.  Blocks are bounded, so a key that very
many vectors share is work for many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.llm.words import mix64
from tagstream.operators.components import connected_components
from tagstream.plans.common import written

#: Chance that a pair exactly at the threshold shares no key, or too few windows.
MISSED = 1e-6
#: Directions in which collisions are counted.
COUNTED = 24
#: A key's window, and the window around a vector when counting, in units of
#: the standard deviation of two linked vectors' distance along a direction.
KEY_WINDOW, COUNT_WINDOW = 10.0, 2.5
#: Vectors in a block.
BLOCK = 1024


def _same_window(width: float) -> float:
    """Chance that two points share a window of ``width`` standard deviations of
    their distance, when windows start at a random place."""
    inside = math.erf(width / math.sqrt(2))
    return inside - math.sqrt(2 / math.pi) / width * (1 - math.exp(-width * width / 2))


def key_plan(vectors: int, threshold: float) -> tuple[int, int]:
    """Directions per key and number of keys for a table of ``vectors``.

    Keys are long enough that a vector shares one with about eight strangers
    at right angles at most, and as many as the linked ones need."""
    near = math.sqrt(2 - 2 * threshold)
    strangers = _same_window(KEY_WINDOW * near / math.sqrt(2))
    directions = max(4, math.ceil(math.log(max(2, vectors / 8)) / -math.log(strangers)))
    shared = _same_window(KEY_WINDOW) ** directions
    return directions, math.ceil(math.log(MISSED) / math.log1p(-shared))


def least_collisions() -> int:
    """The count that linked vectors reach, but for a chance of ``MISSED``."""
    p, missed = math.erf(COUNT_WINDOW / math.sqrt(2)), 0.0
    for count in range(COUNTED + 1):
        missed += math.comb(COUNTED, count) * p ** count * (1 - p) ** (COUNTED - count)
        if missed > MISSED:
            return count
    return COUNTED


def _directions(length: int, number: int) -> np.ndarray:
    """Random directions for vectors of a length, the same in every task."""
    return np.random.default_rng([length, 7]).standard_normal((length, number))


def _unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scales (id, label, vector) to length 1; null for vectors without a direction."""
    for batch in batches:
        lists = batch.column("vector")
        sizes = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
        values, starts = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64), np.cumsum(sizes) - sizes
        good = np.zeros(len(sizes), bool)
        for size in np.unique(sizes[sizes > 0]):
            rows = np.flatnonzero(sizes == size)
            at = starts[rows][:, None] + np.arange(size)
            largest = np.abs(values[at]).max(1, keepdims=True)
            good[rows] = np.isfinite(largest[:, 0]) & (largest[:, 0] > 0)
            rows, at, largest = rows[good[rows]], at[good[rows]], largest[good[rows]]
            # Divided by the largest component first, so that squares stay in range.
            scaled = values[at] / largest
            values[at] = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        values = values[np.repeat(good, sizes)]
        ends = np.cumsum(np.where(good, sizes, 0))
        offsets = pa.array(np.append(0, ends).astype(np.int32), mask=np.append(~good, False))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("label"), pa.ListArray.from_arrays(offsets, pa.array(values))],
            ["id", "label", "vector"])


def _with_keys(width: int, number: int, near: float):
    """Adds each vector's keys to (node, copies, label, vector)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
            values, starts = lists.flatten().to_numpy(), np.cumsum(sizes) - sizes
            labels = batch.column("label").to_numpy().view(np.uint64)
            keys = np.zeros((len(sizes), number), np.uint64)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                vectors = values[starts[rows][:, None] + np.arange(size)]
                rng = np.random.default_rng([int(size), 8])
                begins = rng.random(width * number)
                cells = np.floor(vectors @ _directions(int(size), COUNTED + width * number)[:, COUNTED:]
                                 / (KEY_WINDOW * near) + begins).astype(np.int64).view(np.uint64)
                odds = rng.integers(0, 1 << 63, width, np.uint64) * np.uint64(2) + np.uint64(1)
                mixed = (mix64(cells.reshape(len(rows), number, width)) * odds).sum(2, dtype=np.uint64)
                kind = mix64(labels[rows] * np.uint64(1 << 20 | 1) + np.uint64(size))
                keys[rows] = mix64(mixed + np.arange(number, dtype=np.uint64) + kind[:, None])
            keys = pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).ravel()), number)
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("copies"), keys.cast(pa.list_(pa.int64())), lists],
                ["node", "copies", "keys", "vector"])
    return run


def _linked_pairs(keys: np.ndarray, vectors: np.ndarray, cut: int | None, at: int, near: float,
                  threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked vectors: of those before ``cut`` with those from it
    on, or without a cut of all with each other.  Pairs that share an earlier
    key are left to it."""
    first, second = slice(0, cut), slice(cut or 0, None)
    shape = len(keys[first]), len(keys[second])
    open_ = np.triu(np.ones(shape, bool), 1) if cut is None else np.ones(shape, bool)
    for k in range(at):
        open_ &= keys[first, k, None] != keys[None, second, k]
        if not open_.any():
            break
    else:
        places = vectors @ _directions(vectors.shape[1], COUNTED)
        collisions = np.zeros(shape, np.int8)
        for i in range(COUNTED):
            collisions += np.abs(places[first, i, None] - places[None, second, i]) <= COUNT_WINDOW * near
        open_ &= collisions >= least_collisions()
    i, j = np.nonzero(open_)
    j = j + (cut or 0)
    linked = np.concatenate([np.einsum("ij,ij->i", vectors[i[k:k + 65536]], vectors[j[k:k + 65536]]) >= threshold
                             for k in range(0, len(i), 65536)] or [np.zeros(0, bool)])
    return i[linked], j[linked]


def _smallest(ids: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each vector the smallest id that it reaches over the links i-j."""
    label = ids.copy()
    while True:
        before = label.copy()
        low = np.minimum(label[i], label[j])
        np.minimum.at(label, i, low)
        np.minimum.at(label, j, low)
        if (label == before).all():
            return label


def _compare(near: float, threshold: float):
    """(node, links, reached) from rows sorted so that those to compare adjoin."""
    group = ["key", "x", "y"]

    def linked(rows: pa.RecordBatch) -> pa.RecordBatch:
        column = lambda c: rows.column(c).to_numpy()
        matrix = lambda c: rows.column(c).flatten().to_numpy().reshape(rows.num_rows, -1)
        ids, copies = column("node"), column("copies")
        x, y, block = column("x")[0], column("y")[0], column("block")
        # The rows of block x come first; either of two blocks may have none.
        cut = None if x == y else int(np.searchsorted(block, y))
        i, j = _linked_pairs(matrix("keys"), matrix("vector"), cut, int(column("at")[0]), near, threshold)
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        some = links > 0
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[some]), pa.array(links[some].astype(np.int64)), pa.array(_smallest(ids, i, j)[some])],
            ["node", "links", "reached"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if rest is not None:
                batch = pa.concat_batches([rest, batch])
            marks = np.stack([batch.column(c).to_numpy() for c in group])
            cuts = [0, *(np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(0)) + 1)]
            for a, b in zip(cuts, cuts[1:]):
                yield linked(batch.slice(a, b - a))
            rest = batch.slice(cuts[-1])
        if rest is not None:
            yield linked(rest)
    return run


def link_vectors(spark: SparkSession, table: DataFrame, threshold: float = 0.98,
                 id_column: str = "vec_id", vector_column: str = "embedding",
                 label_column: str | None = "label") -> DataFrame:
    """(id, n_links, component) for every vector: how many others it is linked
    with directly, and the smallest id reachable over links, itself included.

    Two vectors link when their labels are equal and not null (any two, without
    a label column) and their cosine is ``threshold`` (below 1) or more, in
    double precision.  Vectors that are null, empty, zero or hold null or
    non-finite components link with nothing; nor do vectors of different
    length.  Vectors of one direction are compared as one, and all count.  Ids
    are integers without repeats; a row without an id has no links.
    """
    near = math.sqrt(2 - 2 * threshold)
    label = F.xxhash64(label_column) if label_column else F.lit(0).cast("long")
    known = F.col(label_column).isNotNull() if label_column else F.lit(True)
    rows = written(spark, table.select(
        F.col(id_column).cast("long").alias("id"), label.alias("label"),
        F.when(known, F.col(vector_column).cast("array<double>")).alias("vector"),
    ).mapInArrow(_unit_vectors, "id long, label long, vector array<double>"), "unit-vectors")
    nodes = written(spark, rows.where("id is not null and vector is not null").groupBy("label", "vector")
                    .agg(F.min("id").alias("node"), F.count("*").alias("copies")), "vectors")
    width, number = key_plan(nodes.count(), threshold)
    keyed = written(spark, nodes.select("node", "copies", "label", "vector").mapInArrow(
        _with_keys(width, number, near),
        "node long, copies long, keys array<long>, vector array<double>"), "vector-keys")

    keys = keyed.select("node", F.posexplode("keys").alias("at", "key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    rows_to_compare = (
        keys.join(shared, "key").withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("key", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"),
                "block", "at", "node").join(keyed, "node"))
    found = written(spark, rows_to_compare.repartition("key", "x", "y")
                    .sortWithinPartitions("key", "x", "y", "block")
                    .mapInArrow(_compare(near, threshold), "node long, links long, reached long"),
                    "vector-links")
    components = connected_components(spark, found.select("node", "reached"), "vector-components")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    result = (nodes.join(counts, "node", "left").join(components, "node", "left")
              .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "node").alias("component")))
    return (rows.withColumn("vector", F.when(F.col("id").isNotNull(), F.col("vector")))
            .join(result, ["label", "vector"], "left")
            .select("id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("component", "id").alias("component")))
