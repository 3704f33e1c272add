"""Conversations checked for faults and mended with the cheapest edits.

The messages are sorted into files by conversation and turn, several tasks
sharing a long conversation; a row of such a file holds a piece of one
conversation.  Of each message one character (its role and fault) is enough to
choose the edits, so only these characters are brought together per
conversation.  The texts stay in their pieces, which take up their part of the
edits by a join.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagstream.llm.turn_edits import (ASSISTANT, DELETE, FINE, INSERT, KEEP, NEXT_ROLE, NEXT_STATE, OTHER, SYSTEM,
                                      TRUNCATED, USELESS, USER, cheapest_edits)
from tagstream.plans.common import written

#: Faults of a message; the first that applies counts.
NONE, CUT_OFF, REPEATED, BLANK = range(4)
_CONDITIONS = np.array([FINE, TRUNCATED, USELESS, USELESS])
_INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_NAMES = {USER: "user", ASSISTANT: "assistant"}
_LEGAL = np.zeros((4, 4), bool)
_LEGAL[[SYSTEM, USER, ASSISTANT], [USER, ASSISTANT, USER]] = True
#: Pieces that one task of the sorting numbers.
_PIECES = 1 << 36


def _with_faults(rows: DataFrame) -> DataFrame:
    """(id, turn, role, text, copy, mark), ``mark`` = role * 4 + fault.

    Equal messages of one turn are counted, not gathered, and only texts that
    several turns hold are looked up for the first of them."""
    same = (rows.groupBy("id", "turn", "role", "text").agg(F.count("*").alias("copies"))
            .withColumn("digest", F.md5(F.col("text").cast("binary"))))
    first = (same.groupBy("id", "role", "digest")
             .agg(F.count("*").alias("turns"), F.min(F.struct(F.col("turn").isNotNull(), "turn")).alias("first"))
             .where("turns > 1").select(F.col("id").alias("of"), F.col("role").alias("by"),
                                        F.col("digest").alias("key"), "first"))
    known = F.col("id").eqNullSafe(F.col("of")) & (F.col("role") == F.col("by")) & (F.col("digest") == F.col("key"))
    kept = F.rtrim(F.translate("text", "\t\n\x0b\x0c\r", "     "))
    repeated = (F.col("copy") > 1) | (F.col("first") != F.struct(F.col("turn").isNotNull(), "turn"))
    fault = (F.when(kept == "", BLANK).when(F.coalesce(repeated, F.lit(False)), REPEATED)
             .when(~F.right(kept, F.lit(1)).isin(".", "!", "?"), CUT_OFF).otherwise(NONE))
    role = F.lit(OTHER)
    for initial, number in _INITIALS.items():
        role = F.when(F.left("role", F.lit(1)) == initial, number).otherwise(role)
    return (same.join(first, known, "left")
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .select("id", "turn", "role", "text", "copy", (role * 4 + fault).cast("int").alias("mark")))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring messages of one conversation as one row each."""
    place = TaskContext.get().partitionId() * _PIECES
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("id").dictionary_encode()
        ids = ids.indices.fill_null(-1).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
        bounds = np.append(starts, len(ids)).astype(np.int32)
        turns = batch.column("turn").fill_null(0).to_numpy()
        given = batch.column("turn").is_valid().to_numpy(zero_copy_only=False)
        new = given.copy()
        new[1:] &= (turns[1:] != turns[:-1]) | ~given[:-1]
        new[starts] = given[starts]
        some = np.logical_or.reduceat(given, starts)
        # Rows without a turn come first, so the last row has the largest one.
        low = turns[np.minimum(bounds[1:] - np.add.reduceat(given.astype(np.int64), starts), len(ids) - 1)]
        marks = batch.column("mark").to_numpy().astype(np.uint8).tobytes()
        yield pa.RecordBatch.from_arrays([
            batch.column("id").take(pa.array(starts)), pa.array(place + np.arange(len(starts))),
            pa.array(low, mask=~some), pa.array(turns[bounds[1:] - 1], mask=~some),
            pa.array(np.add.reduceat(new.astype(np.int64), starts)),
            pa.array([marks[a:b] for a, b in zip(bounds, bounds[1:])], pa.binary()),
            *[pa.ListArray.from_arrays(pa.array(bounds), batch.column(c)) for c in ("role", "text")],
        ], ["id", "place", "low", "high", "turns", "marks", "roles", "texts"])
        place += len(starts)


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults and edits of whole conversations; the edits are cut where their pieces are."""
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    for batch in batches:
        rows, edits, parts = [], [], []
        for pieces in batch.column("pieces").to_pylist():
            marks = np.frombuffer(b"".join(p["marks"] for p in pieces), np.uint8).astype(np.int64)
            roles, faults = marks // 4, marks % 4
            cost, each, states = cheapest_edits(roles * 3 + _CONDITIONS[faults])
            dated = [p for p in pieces if p["low"] is not None]
            gaps = 0
            if dated:
                met = sum(a["high"] == b["low"] for a, b in zip(dated, dated[1:]))
                gaps = dated[-1]["high"] - dated[0]["low"] + 1 - sum(p["turns"] for p in dated) + met
            rows.append((gaps, *(int((faults == f).sum()) for f in (BLANK, REPEATED, CUT_OFF)),
                         int((~_LEGAL[roles[:-1], roles[1:]]).sum()), cost))
            edits.append("".join(each))
            ends = np.cumsum([len(p["marks"]) for p in pieces])
            each[-2:] = ["".join(each[-2:])]  # what follows the last message belongs to its piece
            parts.append([{"place": p["place"], "state": states[end - len(p["marks"])],
                           "edits": "".join(each[end - len(p["marks"]):end])} for p, end in zip(pieces, ends)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), *[pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * len(names))],
             pa.array(edits, pa.string()),
             pa.array(parts, pa.list_(pa.struct([("place", pa.int64()), ("state", pa.int32()), ("edits", pa.string())])))],
            ["id", *names, "edits", "parts"])


def _messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mended messages of each piece."""
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("roles", "texts", "edits", "state")]
        source, made = [], []
        for k, (roles, texts, edits, state) in enumerate(zip(*columns)):
            old = zip(roles, texts)
            for edit in edits:
                role, text = next(old) if edit != INSERT else (None, "")
                if edit == DELETE:
                    continue
                if edit == KEEP:
                    state = _NEXT_KEPT[role[:1]]
                else:
                    role, state = _NAMES[NEXT_ROLE[state]], NEXT_STATE[state]
                source.append(k)
                made.append((edit, role, text))
        columns = list(zip(*made)) or [[]] * 3
        source = pa.array(source, pa.int64())
        nr = np.arange(len(source)) - np.searchsorted(source.to_numpy(), source.to_numpy())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(source), batch.column("place").take(source), pa.array(nr),
             *[pa.array(c, pa.string()) for c in columns]], ["id", "place", "nr", "edit", "role", "text"])


_NEXT_KEPT = {"s": 1, "u": 2, "a": 3}


def repair(spark: SparkSession, rows: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
           role_column: str = "role", text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """Two tables: the conversations with their faults and edits, and the mended messages.

    Messages are taken by turn, those without one first; within a turn by role
    and text.  The first table has a row per id (null is one too): ``gaps``
    (turns missing between the first and the last), the messages that are
    ``blank``, a ``duplicate`` of an earlier one in role and text, or
    ``truncated`` (not ended by . ! or ?), ``illegal`` (neighbours whose roles
    may not follow each other), ``cost`` and ``edits``, a letter each: Keep,
    Rerole, Delete, Insert.  Roles are told by their first letter: system once
    at the start, then user and assistant in turns.  Blank and repeated messages
    are always deleted.

    The second table has (id, place, nr, edit, role, text), in order of
    ``place`` and ``nr``, without the deleted messages.  Null roles and texts
    count as empty.  Columns of other names are not read.
    """
    kind = rows.schema[id_column].dataType
    source = rows.select(F.col(id_column).alias("id"), F.col(turn_column).cast("long").alias("turn"),
                         *[F.coalesce(F.col(c), F.lit("")).alias(n)
                           for c, n in ((role_column, "role"), (text_column, "text"))])
    order = ["id", "turn", "role", "text", "copy"]
    field = lambda text: T.StructType.fromDDL(text).fields
    schema = lambda text: T.StructType([T.StructField("id", kind), *field(text)])
    faults = written(spark, _with_faults(source), "conversation-faults")
    # The start of a text is enough to spread a turn with very many messages.
    spread = [*order[:3], F.left("text", F.lit(32)), "copy"]
    pieces = written(spark, faults.repartitionByRange(*spread).sortWithinPartitions(*order).mapInArrow(_pieces, schema(
        "place long, low long, high long, turns long, marks binary, roles array<string>, texts array<string>")),
        "conversation-pieces")
    together = pieces.groupBy("id").agg(F.array_sort(F.collect_list(
        F.struct("place", "low", "high", "turns", "marks"))).alias("pieces"))
    found = written(spark, together.mapInArrow(_edited, schema(
        "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, edits string, "
        "parts array<struct<place: long, state: int, edits: string>>")), "conversation-edits")
    parts = found.select(F.explode("parts").alias("p")).select("p.*")
    messages = pieces.select("id", "place", "roles", "texts").join(parts, "place").select(
        "id", "place", "roles", "texts", "edits", "state").mapInArrow(_messages, schema(
            "place long, nr long, edit string, role string, text string"))
    return found.drop("parts"), messages


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, sum_, first = None, None, True
    for batch in batches:
        done = []
        for id_, line in zip(*(batch.column(c).to_pylist() for c in ("id", "line"))):
            if first or id_ != now:
                if not first:
                    done.append((now, sum_.hexdigest()))
                now, sum_, first = id_, hashlib.sha256(line.encode()), False
            else:
                sum_.update(b"\n" + line.encode())
        yield _digest_rows(done, batch.schema.field("id").type)
        kind = batch.schema.field("id").type
    if not first:
        yield _digest_rows([(now, sum_.hexdigest())], kind)


def _digest_rows(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    ids, sums = zip(*done) if done else ([], [])
    return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(sums, pa.string())], ["id", "sha256"])


def digests(messages: DataFrame) -> DataFrame:
    """(id, sha256) of the ``role:text`` lines of each conversation that has
    messages; the lines are read as a stream, never held together."""
    lines = messages.select("id", "place", "nr", F.concat("role", F.lit(":"), "text").alias("line"))
    schema = T.StructType([T.StructField("id", messages.schema["id"].dataType), T.StructField("sha256", T.StringType())])
    return lines.repartition("id").sortWithinPartitions("id", "place", "nr").mapInArrow(_digests, schema)
