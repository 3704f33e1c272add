"""Exact search for the vectors with the largest inner products.

Components become integers, so scores are exact.  Each block of vectors has an
index of postings (vector, dimension, value), cut into segments by impact: the
power of two that the value's size reaches.  Queries add up scores segment by
segment, largest impact first.  What the segments to come can still add is
bounded, so a query stops as soon as few vectors can be among its best; only
these are scored exactly.  A vector is left out on proof alone.

The stated queries meet all vectors in cells of two blocks; a cell returns at
most ``k`` rows per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagstream.plans.common import written

#: Vectors and queries of a cell.
VECTORS, QUERIES = 4096, 1024
#: A query with at most so many possible members per place asked for scores them exactly.
MEMBERS_PER_PLACE = 4
_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def _segments(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Postings by falling impact: where the values lie, and the bound on what
    is left of each vector after them (its remaining length)."""
    impact = np.frexp(np.abs(vectors).astype(np.float64))[1]
    squares, done, out = vectors.astype(np.float64) ** 2, np.zeros(vectors.shape, bool), []
    for level in np.unique(impact[vectors != 0])[::-1]:
        held = (impact == level) & (vectors != 0)
        done |= held
        out.append((held, np.sqrt(np.where(done, 0, squares).sum(1))))
    return out


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of queries and vectors, and the scores, of each query's ``k``
    best in this block; equal scores by smaller id; never the query itself."""
    scores = np.zeros((len(queries), len(vectors)))
    scores[query_ids[:, None] == ids[None]] = -np.inf
    lengths = np.linalg.norm(queries.astype(np.float64), axis=1)
    open_ = np.arange(len(queries))
    found = []
    segments = _segments(vectors) or [(np.zeros(vectors.shape, bool), np.zeros(len(vectors)))]
    for nr, (held, rest) in enumerate(segments):
        scores[open_] += queries[open_].astype(np.float64) @ np.where(held, vectors, 0).astype(np.float64).T
        # Half a unit covers rounding of the bound; the scores are whole numbers.
        slack = lengths[open_, None] * rest[None] + 0.5 * (rest > 0)
        now = scores[open_]
        sure = np.partition(now - slack, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(open_), -np.inf)
        possible = (now + slack >= sure[:, None]) & (now > -np.inf)
        ready = (possible.sum(1) <= MEMBERS_PER_PLACE * k) | (nr == len(segments) - 1)
        i, j = np.nonzero(possible & ready[:, None])
        found.append((open_[i], j))
        open_ = open_[~ready]
        if not len(open_):
            break
    i, j = (np.concatenate(x) for x in zip(*found))
    exact = np.einsum("ij,ij->i", queries[i], vectors[j])
    order = np.lexsort((ids[j], -exact, i))
    i, j, exact = i[order], j[order], exact[order]
    first = np.searchsorted(i, i)
    top = np.arange(len(i)) - first < k
    return i[top], j[top], exact[top]


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    """A row per vector, short ones filled with zeros."""
    lists = table.column("vector").combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def top_k(spark: SparkSession, table: DataFrame, is_query: Column, k: int = 5, scale: int = 256,
          id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` best among all other
    vectors (all, if fewer), ranked from 1, equal scores by smaller id.

    A component x counts as floor(scale * x), and a score is the inner product
    of these integers; with components of a few thousand it stays exact.
    Vectors that are null or hold null or non-finite components take no part,
    nor do rows without an id.  Missing components of shorter vectors are 0.
    Rows that repeat a query's id are not among its results.
    """
    whole = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = written(spark, table.where(F.col(id_column).isNotNull() & whole).select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asked"),
        F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale)).alias("vector")), "integer-vectors")
    sizes = rows.agg(F.count("*"), F.count_if("asked")).first()
    vector_blocks, query_blocks = -(-sizes[0] // VECTORS) or 1, -(-sizes[1] // QUERIES) or 1

    def block(number: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(number)).cast("int")

    def every(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    vectors = rows.select("id", "vector", block(vector_blocks).alias("v"), every(query_blocks).alias("q"))
    queries = rows.where("asked").select("id", "vector", every(vector_blocks).alias("v"),
                                         block(query_blocks).alias("q"))

    def search(candidates: pa.Table, asked: pa.Table) -> pa.Table:
        if not candidates.num_rows or not asked.num_rows:
            return _FOUND.empty_table()
        width = max(int(pc.max(pc.list_value_length(t.column("vector"))).as_py())
                    for t in (candidates, asked))
        ids, query_ids = candidates.column("id").to_numpy(), asked.column("id").to_numpy()
        i, j, scores = best_of_block(_matrix(asked, width), query_ids, _matrix(candidates, width), ids, k)
        return pa.table([query_ids[i], ids[j], scores], schema=_FOUND)

    found = (vectors.groupBy("v", "q").cogroup(queries.groupBy("v", "q"))
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
