"""Documents packed into training sequences of one length, by classes of size.

A document shorter than 1/k of a sequence, but not than 1/(k+1), belongs to
class k, and k such documents fill a sequence.  Every task does this on its own
with what it reads: a class has one sequence that is being filled, so memory
stays small however many documents pass.  The room that full classes leave is
topped up with later documents, cut if need be.  A task's last documents are
joined and cut to size, and its end is cut into lengths that are powers of two.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagstream.llm.word_tokens import word_tokenizer
from tagstream.llm.words import chunks

#: Classes up to this have every count; beyond it, counts are powers of two.
EVERY_COUNT = 16
#: Sequences that one task numbers.
_SEQUENCES = 1 << 36


class Piece(NamedTuple):
    """Tokens of one document from ``start`` on; ``total`` is the whole document's number."""
    id: object
    start: int
    tokens: np.ndarray
    total: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (self._replace(tokens=self.tokens[:at]),
                self._replace(start=self.start + at, tokens=self.tokens[at:]))


class Packer:
    """Takes documents one by one and gives sequences (lists of pieces) as they fill.

    ``least_room``: less room than this in a sequence is left empty."""

    def __init__(self, capacity: int, least_room: int):
        self.capacity, self.least_room = capacity, least_room
        self.classes: dict[int, list[Piece]] = {}
        #: Sequences with room left, as (room, number) in order and by number.
        self.rooms: list[tuple[int, int]] = []
        self.waiting: dict[int, list[Piece]] = {}
        self.free = self.number = 0

    def _place(self, pieces: list[Piece], room: int, number: int | None = None) -> Iterator[list[Piece]]:
        """Give a sequence away, or keep it until its room is used."""
        if room < max(self.least_room, 1):
            yield pieces
            return
        if number is None:
            self.number += 1
            number = self.number
        self.waiting[number] = pieces
        insort(self.rooms, (room, number))
        self.free += room

    def _take_room(self, at: int) -> tuple[int, int, list[Piece]]:
        room, number = self.rooms.pop(at)
        self.free -= room
        return room, number, self.waiting.pop(number)

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        while len(piece.tokens) >= self.capacity:
            whole, piece = piece.cut(self.capacity)
            yield [whole]
        size = len(piece.tokens)
        if not size:
            return
        at = bisect_left(self.rooms, (size, 0))
        if at < len(self.rooms):  # the smallest room that holds it whole
            room, number, pieces = self._take_room(at)
            yield from self._place([*pieces, piece], room - size, number)
        elif self.free >= size:  # cut over the largest rooms
            while len(piece.tokens):
                room, number, pieces = self._take_room(-1)
                part, piece = piece.cut(min(room, len(piece.tokens)))
                yield from self._place([*pieces, part], room - len(part.tokens), number)
        else:
            count = self.capacity // size
            if count > EVERY_COUNT:
                count = 1 << count.bit_length() - 1
            held = self.classes.setdefault(count, [])
            held.append(piece)
            if len(held) == count:
                del self.classes[count]
                yield from self._place(held, self.capacity - sum(len(p.tokens) for p in held))

    def finish(self) -> Iterator[list[Piece]]:
        """What is left, cut to whole sequences and then to powers of two."""
        left = [p for held in (*self.waiting.values(), *self.classes.values()) for p in held]
        total = sum(len(p.tokens) for p in left)
        sequence, room = [], 0
        for piece in left:
            while len(piece.tokens):
                if not room:
                    room = self.capacity if total >= self.capacity else 1 << total.bit_length() - 1
                    total -= room
                part, piece = piece.cut(min(room, len(piece.tokens)))
                sequence.append(part)
                room -= len(part.tokens)
                if not room:
                    yield sequence
                    sequence = []


def _rows(sequences: Iterator[list[Piece]], first: int, kind: pa.DataType) -> pa.RecordBatch:
    rows = []
    for nr, pieces in enumerate(sequences, first):
        offset = 0
        for p in pieces:
            rows.append((p.id, p.start, len(p.tokens), p.tokens.tobytes(), p.total, nr, offset))
            offset += len(p.tokens)
    names = ["id", "start", "length", "tokens", "document_tokens", "sequence_id", "offset"]
    kinds = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def pack(spark: SparkSession, docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_token: int = 2,
         least_room: int = 16, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The pieces of all documents in their sequences: (id, start, length, tokens,
    document_tokens, sequence_id, offset).

    A document is its token ids and ``end_token``; null and empty texts have
    only that.  Every id lies in one piece, ``start`` ids after the document's
    first and ``offset`` ids after the sequence's.  ``tokens`` holds them as
    little-endian unsigned 32-bit numbers.  A sequence has ``capacity`` ids, a
    power of two of them, or less than ``least_room`` too few.  Documents are not
    joined across the tasks that read them.  Rows that repeat an id, or have
    none, are documents of their own.  The tokenizer must drop white space.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())
    kind = docs.schema[id_column].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(shared.value)
        packer = Packer(capacity, least_room)
        nr, end = TaskContext.get().partitionId() * _SEQUENCES, np.array([end_token], np.uint32)
        arrow_kind = pa.null()
        for batch in batches:
            arrow_kind = batch.schema.field("id").type
            for part in chunks(batch, "text"):
                ids, bounds = tokenizer.encode(part.column("text"))
                full = []
                for name, a, b in zip(part.column("id").to_pylist(), bounds, bounds[1:]):
                    tokens = np.concatenate([ids[a:b], end])
                    full += packer.add(Piece(name, 0, tokens, len(tokens)))
                yield _rows(full, nr, arrow_kind)
                nr += len(full)
        if not pa.types.is_null(arrow_kind):
            yield _rows(packer.finish(), nr, arrow_kind)

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    fields = "start long, length long, tokens binary, document_tokens long, sequence_id long, offset long"
    return rows.mapInArrow(run, T.StructType([T.StructField("id", kind), *T.StructType.fromDDL(fields).fields]))


def sequences(pieces: DataFrame) -> DataFrame:
    """(sequence_id, tokens, ends): the ids of each sequence, and where its pieces end."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "tokens")))
    return pieces.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.expr("unhex(array_join(transform(parts, p -> hex(p.tokens)), ''))").alias("tokens"),
        F.transform("parts", lambda p: p["offset"] + p["length"]).alias("ends"))
