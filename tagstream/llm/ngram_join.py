"""Documents whose word shingles are similar, linked without comparing all pairs.

A document is the set of its distinct word shingles.  Documents with equal sets
become one node.  ``partition_signatures`` gives each node signatures of which
two similar nodes share a known number, so the search is a count per signature
and joins on it:

1. signatures held once are dropped, then nodes left with too few of them;
2. of the remaining nodes the shingles are counted; a node that shares too
   small a part of its shingles with any other is dropped;
3. each signature's nodes are compared with the one that shares most (a group
   of copies around one original falls together here, without its pairs);
4. only nodes that share a signature and are still in different groups are
   compared with each other, each pair once, if their shared shingles allow it;
   a signature of many such nodes is spread over tasks in blocks.

All comparisons are exact.  Every step keeps every pair that could be similar,
so the groups are those of all links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.llm.partition_signatures import signatures
from tagstream.llm.words import Words, chunks, mix64
from tagstream.llm.work_tables import WorkTables
from tagstream.operators.components import connected_components
from tagstream.operators.pairs import pairs_within_groups

#: Nodes whose ids may be broadcast (8 bytes each); more are joined by shuffling.
BROADCAST_NODES = 1_000_000
#: Bits of the filter that spares signatures held once a shuffle: a broadcast of
#: at most 2**20 rows.  With far more shared signatures than bits it lets most
#: pass, and the join that follows drops them.
FILTER_BITS = 26
#: Signatures that a node shows to others to tell under which one a pair is compared.
SHOWN = 16


def _sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, and their bounds."""
    runs, bounds = Words(texts).shingles(width)
    parts = [np.unique(runs[a:b]) for a, b in zip(bounds, bounds[1:])]
    sizes = np.array([len(p) for p in parts], np.int64)
    return (np.concatenate(parts) if parts else runs), np.concatenate([[0], np.cumsum(sizes)])


def _nodes(features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit id per set: equal sets, equal ids."""
    sums = np.zeros(len(features) + 1, np.uint64)
    np.cumsum(mix64(features + np.uint64(1)), out=sums[1:])
    return mix64(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _lists(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.LargeListArray.from_arrays(pa.array(bounds, pa.int64()),
                                         pa.array(values, kind)).cast(pa.list_(kind))


def _with_signatures(width: int, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                features, bounds = _sets(part.column("text"), width)
                found, owner, step, needed = signatures(features, bounds, threshold)
                order = np.argsort(owner, kind="stable")
                ends = np.searchsorted(owner[order], np.arange(part.num_rows + 1))
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), pa.array(_nodes(features, bounds)),
                    pa.array(np.diff(bounds)),
                    _lists(found[order].view(np.int64), ends, pa.int64()),
                    _lists((needed * 2 + step)[order].astype(np.int32), ends, pa.int32()),
                ], ["id", "node", "size", "signatures", "slots"])
    return run


def _with_features(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                features, bounds = _sets(part.column("text"), width)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_nodes(features, bounds)),
                     _lists(features.view(np.int64), bounds, pa.int64())],
                    ["node", "features"])
    return run


def _shared(rows: DataFrame) -> DataFrame:
    """The rows whose signature more than one node holds, with that number."""
    held = (rows.groupBy("signature").agg(F.count("*").alias("held")).where("held > 1"))
    return rows.drop("held").join(held, "signature")


def _maybe_shared(rows: DataFrame, work: WorkTables) -> DataFrame:
    """``rows`` without most of those whose signature only one row holds."""
    place = F.shiftright("signature", 64 - FILTER_BITS).bitwiseAND((1 << FILTER_BITS) - 1)
    word, bit = F.shiftright(place, 6), place.bitwiseAND(63).cast("int")
    shared = rows.groupBy("signature").agg(F.count("*").alias("held")).where("held > 1")
    words = work.write(shared.select(word.alias("word"), F.expr("1L").alias("one"), bit.alias("bit"))
                       .groupBy("word").agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("bits")), "filter")
    return (rows.withColumn("word", word).withColumn("bit", bit).join(F.broadcast(words), "word")
            .where(F.bit_get("bits", F.col("bit")) == 1).drop("word", "bit", "bits"))


def _enough(rows: DataFrame) -> DataFrame:
    """The rows of nodes that still hold as many signatures as a similar node shares."""
    full = (rows.groupBy("node", "slot").agg(F.count("*").alias("n"))
            .where(F.col("n") >= F.shiftright("slot", 1)).select("node", "slot"))
    return rows.join(full, ["node", "slot"], "left_semi")


def _compared(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose sets have the similarity asked for."""
    left = sets.select(F.col("node").alias("a"), F.col("features").alias("fa"))
    right = sets.select(F.col("node").alias("b"), F.col("features").alias("fb"))
    common = F.size(F.array_intersect("fa", "fb"))
    percent = round(threshold * 10_000)
    return (pairs.join(left, "a").join(right, "b")
            .withColumn("common", common)
            .where(F.col("common") * 10_000
                   >= percent * (F.size("fa") + F.size("fb") - F.col("common")))
            .select("a", "b"))


def _open_pairs(apart: DataFrame, weights: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of nodes of different components with a signature in common,
    which share enough shingles with others to be similar.

    A signature of very many nodes is cut into blocks, so that no task compares
    more than two blocks."""
    shown = apart.groupBy("node").agg(F.slice(F.array_sort(F.collect_list("signature")), 1, SHOWN).alias("shown"))
    members = apart.join(weights, "node").join(shown, "node").select(
        "signature", F.struct("node", "component", "common", "size", "shown").alias("member"))
    a, b = F.col("a"), F.col("b")
    most = F.least(a["common"], b["common"], a["size"], b["size"])
    # Each pair is looked at under one of the signatures that both show.
    both_show = F.array_intersect(a["shown"], b["shown"])
    return pairs_within_groups(members, "signature", "member").where(
        (a["component"] != b["component"])
        & (most >= threshold * (a["size"] + b["size"] - most) - 1e-6)
        & ((F.size(both_show) == 0) | (F.array_min(both_show) == F.col("signature")))
    ).select(a["node"].alias("a"), b["node"].alias("b")).distinct()


def group_similar(spark: SparkSession, docs: DataFrame, width: int = 5, threshold: float = 0.8,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, size, group) for every document: the number of its distinct shingles
    of ``width`` words, and the smallest id that it is linked with, directly or
    through others, itself included.

    Words are what lies between white space, A-Z in lower case.  A text with
    fewer words than ``width`` has one shingle, the whole sequence.  Null,
    empty and blank texts have none and are linked with nothing.  Two documents
    link when their shingles' Jaccard similarity is ``threshold`` or more
    (exact to four decimals).  Ids are integers.  Rows that repeat an id are
    documents of their own; a row without an id is linked with equal documents
    only and names no group.  Other columns are not read.
    """
    work = WorkTables(spark, "similar-documents")
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = work.write(source.mapInArrow(
        _with_signatures(width, threshold),
        "id long, node long, size long, signatures array<long>, slots array<int>"), "signatures")
    nodes = work.write(signed.select("id", "node", "size"), "nodes")

    rows = signed.select("node", F.explode(F.arrays_zip("signatures", "slots")).alias("s")).select(
        "node", F.col("s.signatures").alias("signature"), F.col("s.slots").alias("slot"))
    held = work.write(_shared(_maybe_shared(rows, work)).select("node", "signature", "slot").distinct(), "held")
    work.drop("signatures", "filter")  # by far the largest table
    close = work.write(_enough(_shared(_enough(_shared(held)))), "close")
    work.drop("held")

    members = nodes.select("id", "node").join(close.select("node").distinct(), "node", "left_semi")
    chosen = work.write(members.groupBy("node").agg(F.min("id").alias("id")).where("id is not null"), "chosen")
    if chosen.count() <= BROADCAST_NODES:
        chosen = F.broadcast(chosen)
    texts = source.join(chosen.select("id"), "id").select("text")
    sets = work.write(texts.mapInArrow(_with_features(width), "node long, features array<long>")
                      .dropDuplicates(["node"]), "sets")

    one = sets.select("node", F.explode("features").alias("feature"))
    common = one.groupBy("feature").agg(F.count("*").alias("n")).where("n > 1").select("feature")
    weights = work.write(
        one.join(common, "feature").groupBy("node").agg(F.count("*").alias("common"))
        .join(sets.select("node", F.size("features").alias("size")), "node")
        .where(F.col("common") >= threshold * F.col("size") - 1e-6), "weights")

    rows = work.write(_shared(close.select("node", "signature").distinct().join(
        weights.select("node"), "node")), "rows")
    # The node that shares most stands for its signature.
    share = rows.groupBy("node").agg(F.sum("held").alias("share"))
    middle = rows.join(share, "node").groupBy("signature").agg(
        F.max(F.struct("share", "node")).getField("node").alias("a"))
    near = (rows.select("signature", F.col("node").alias("b")).join(middle, "signature")
            .where("a <> b").select("a", "b").distinct())
    links = work.write(_compared(near, sets, threshold), "links-near")
    groups = connected_components(spark, links, "similar-near")

    apart = (rows.select("signature", "node").join(groups, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    open_ = (apart.groupBy("signature")
             .agg(F.min("component").alias("x"), F.max("component").alias("y"))
             .where("x <> y").select("signature"))
    apart = work.write(apart.join(open_, "signature", "left_semi"), "open")
    pairs = _open_pairs(apart, weights, threshold)
    links = links.unionByName(work.write(_compared(pairs, sets, threshold), "links-open"))
    groups = connected_components(spark, links, "similar-all")

    every = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = every.where("size > 0").groupBy("component").agg(F.min("id").alias("name"))
    return (every.join(names, "component", "left")
            .select("id", "size", F.when(F.col("size") > 0, F.col("name"))
                    .otherwise(F.col("id")).alias("group")))
