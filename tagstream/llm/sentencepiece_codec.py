"""SentencePiece encoding and decoding of whole text columns, batched in numpy.

A text is cut between characters that stand side by side in no piece, as no
piece can span such a place.  The distinct parts are encoded together: parts of
equal length advance together, one character at a time.  At each place the
hashes of the substrings that end there are looked up among the sorted hashes
of all pieces, the best piece wins by a vectorised maximum, and a backpointer
leads to where it starts.

The models are byte-pair ones, whose result is defined by the order of merges
and not by a sum of scores.  A row of pieces is that result exactly when each
two neighbours are what merging makes of the two together.  So a piece may
follow the best row up to its start only if it passes that test with the row's
last piece; the test undoes merges, latest first, and is vectorised as well.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagstream.llm.words import chunks, mix64

SPACE = "▁"
#: Parts longer than this are merged one by one instead of together.
LONGEST_TOGETHER = 48
#: Texts are encoded together up to so many bytes.
TOGETHER_BYTES = 768 << 10
#: Distinct parts that a Python worker remembers.
REMEMBERED = 400_000
_BASE = 0xD1342543DE82EF95
_PAIR_BITS = 22
_NORMAL, _BYTE, _UNKNOWN = (1, 4, 5), 6, 2

codecs.register_error("each-byte", lambda e: ("�" * (e.end - e.start), e.end))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(n, np.uint64(base))
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def _prefix_sums(points: np.ndarray) -> np.ndarray:
    """Along the last axis, sums of which two give the hash of what lies between."""
    sums = np.zeros((*points.shape[:-1], points.shape[-1] + 1), np.uint64)
    power, _ = _powers(1 << max(16, (points.shape[-1] - 1).bit_length()))
    np.cumsum(mix64(points.astype(np.uint64) + np.uint64(7)) * power[:points.shape[-1]],
              axis=-1, out=sums[..., 1:])
    return sums


def _find(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The place of each value in sorted ``keys``, or -1."""
    at = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return np.where(keys[at] == values, at, -1)


class Codec:
    """A byte-pair model with byte fallback and no text normalisation."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as pb

        proto = pb.ModelProto()
        proto.ParseFromString(model)
        if (proto.trainer_spec.model_type != pb.TrainerSpec.BPE or not proto.trainer_spec.byte_fallback
                or proto.normalizer_spec.precompiled_charsmap
                or proto.normalizer_spec.remove_extra_whitespaces
                or not proto.normalizer_spec.add_dummy_prefix):
            raise ValueError("only byte-pair models with byte fallback, a leading space and "
                             "texts as they are can be used")
        pieces = proto.pieces
        normal = [(i, p.piece, p.score) for i, p in enumerate(pieces) if (p.type or 1) in _NORMAL]
        self.byte_ids = np.zeros(256, np.int32)
        for i, p in enumerate(pieces):
            if p.type == _BYTE:
                self.byte_ids[int(p.piece[1:-1], 16)] = i
        # Single characters first, then merges from the best score down.
        normal.sort(key=lambda x: (len(x[1]) > 1, -x[2], x[0]))
        self.texts = [text for _, text, _ in normal]
        self.ids = np.array([i for i, _, _ in normal], np.int32)
        self.scores = [score for _, _, score in normal]
        self.rank = {text: r for r, text in enumerate(self.texts)}
        tied = {s for s, n in zip(*np.unique([s for t, s in zip(self.texts, self.scores) if len(t) > 1],
                                             return_counts=True)) if n > 1}
        #: Characters of pieces with equal scores, between which places decide.
        self.tied = {c for t, s in zip(self.texts, self.scores) if len(t) > 1 and s in tied for c in t}
        self._learn_merges()
        self._index_pieces()
        self._decoding(pieces)
        self._forget()

    def _merge(self, text: str) -> list[tuple[str, int]]:
        """The pieces of a part by merging one pair at a time, best score first,
        then leftmost; each with the length of its left half."""
        import heapq

        n = len(text)
        right, left, end = list(range(1, n + 1)), list(range(-1, n - 1)), list(range(1, n + 1))
        half, alive, heap = [0] * n, [True] * n, []

        def offer(a: int) -> None:
            b = right[a]
            if b < n and (r := self.rank.get(text[a:end[b]])) is not None:
                heapq.heappush(heap, (-self.scores[r], a, end[b], b))

        for a in range(n):
            offer(a)
        while heap:
            _, a, stop, b = heapq.heappop(heap)
            if not (alive[a] and b < n and alive[b] and right[a] == b and end[b] == stop):
                continue
            half[a], end[a], alive[b], right[a] = b - a, stop, False, right[b]
            if right[a] < n:
                left[right[a]] = a
            offer(a)
            if left[a] >= 0:
                offer(left[a])
        return [(text[a:end[a]], half[a]) for a in range(n) if alive[a]]

    def _learn_merges(self) -> None:
        """Each piece's two halves, whether merging ever makes it, and every two
        pieces that form a third."""
        n = len(self.texts)
        self.first, self.second = np.arange(n), np.arange(n)
        self.made = np.ones(n, bool)
        joined = []
        for r, text in enumerate(self.texts):
            if len(text) == 1:
                continue
            merged = self._merge(text)
            self.made[r] = len(merged) == 1
            if self.made[r]:
                cut = merged[0][1]
                self.first[r], self.second[r] = self.rank[text[:cut]], self.rank[text[cut:]]
            joined += [(self.rank[text[:i]] << _PAIR_BITS | self.rank[text[i:]], r)
                       for i in range(1, len(text)) if text[:i] in self.rank and text[i:] in self.rank]
        joined.sort()
        self.pairs = np.array([k for k, _ in joined] or [-1], np.int64)
        self.pair_makes = np.array([r for _, r in joined] or [n], np.int64)

    def _index_pieces(self) -> None:
        self.longest = max(map(len, self.texts))
        hashes = np.array([_prefix_sums(np.array([ord(c) for c in t]))[-1] for t in self.texts], np.uint64)
        order = np.argsort(hashes)
        order = order[self.made[order]]
        self.keys, self.key_rank = hashes[order], order
        # Which characters stand side by side in some piece: a table of hashed
        # pairs; a chance hit only leaves a part longer than it need be.
        self.beside = np.zeros(1 << 20, bool)
        self.in_pieces = np.zeros(0x110000, bool)
        for t in self.texts:
            points = np.array([ord(c) for c in t], np.uint32)
            self.in_pieces[points] = True
            self.beside[self._pair_slot(points[:-1], points[1:])] = True

    @staticmethod
    def _pair_slot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a * np.uint32(0x9E3779B1) ^ b * np.uint32(0x85EBCA6B)) >> np.uint32(12)

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.known_start = np.zeros(0, np.int64)
        self.known_size = np.zeros(0, np.int64)
        self.known_ids = np.zeros(0, np.int32)

    def _fit(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves the neighbours a and b as they are."""
        a, b = a.copy(), b.copy()
        fits = np.ones(len(a), bool)
        limit = np.full(len(a), np.iinfo(np.int64).max)
        left = np.arange(len(a))
        while len(left):
            x, y = a[left], b[left]
            at = _find(self.pairs, x << _PAIR_BITS | y)
            crossed = (at >= 0) & (self.pair_makes[at] < limit[left])
            fits[left[crossed]] = False
            # Undo the later merge of the two; equal ones were made left first.
            whole_x, whole_y = self.first[x] == x, self.first[y] == y
            undo_x = ~whole_x & (whole_y | (x > y))
            limit[left] = np.where(undo_x, x, y + 1)
            a[left] = np.where(undo_x, self.second[x], x)
            b[left] = np.where(undo_x, y, self.first[y])
            left = left[~crossed & ~(whole_x & whole_y)]
        return fits

    def _encode_equal(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many parts of one length (a row each), and how many each has."""
        n, length = points.shape
        sums = _prefix_sums(points)
        inverse = _powers(1 << 16)[1]
        last = np.full((length + 1, n), -1, np.int64)
        back = np.zeros((length + 1, n), np.int64)
        for end in range(1, length + 1):
            open_ = np.arange(n)
            for start in range(max(0, end - self.longest), end):
                at = _find(self.keys, (sums[open_, end] - sums[open_, start]) * inverse[start])
                held = np.flatnonzero((at >= 0) & ((start == 0) | (last[start][open_] >= 0)))
                if not len(held):
                    continue
                rows, rank = open_[held], self.key_rank[at[held]]
                if start:
                    fits = self._fit(last[start][rows], rank)
                    held, rows, rank = held[fits], rows[fits], rank[fits]
                last[end][rows], back[end][rows] = rank, start
                open_ = np.delete(open_, held)
                if not len(open_):
                    break
        ids, sizes = np.zeros((n, length), np.int32), np.zeros(n, np.int64)
        place, rows = np.full(n, length), np.arange(n)
        while len(rows):
            sizes[rows] += 1
            ids[rows, length - sizes[rows]] = self.ids[last[place[rows], rows]]
            place[rows] = back[place[rows], rows]
            rows = rows[place[rows] > 0]
        return ids[np.arange(length) >= length - sizes[:, None]], sizes

    def _encode_one(self, part: str) -> list[int]:
        out: list[int] = []
        for piece, _ in self._merge(part):
            rank = self.rank.get(piece)
            out += ([int(self.ids[rank])] if rank is not None else
                    self.byte_ids[list(piece.encode("utf-8", "surrogatepass"))].tolist())
        return out

    def _encode_parts(self, points: np.ndarray, starts: np.ndarray, sizes: np.ndarray,
                      hashes: np.ndarray) -> None:
        """Remember the ids of parts not seen before."""
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        tied = np.isin(points, [ord(c) for c in self.tied])
        pairs = np.concatenate([[0], np.cumsum(tied[:-1] & tied[1:])])
        odd = ((pairs[starts + sizes - 1] > pairs[starts]) | (sizes > LONGEST_TOGETHER)
               | ~self.in_pieces[points[starts]])
        for i in np.flatnonzero(odd):
            ids = self._encode_one("".join(map(chr, points[starts[i]:starts[i] + sizes[i]])))
            found.append((np.array([i]), np.array(ids, np.int32), np.array([len(ids)])))
        for size in np.unique(sizes[~odd]):
            rows = np.flatnonzero((sizes == size) & ~odd)
            ids, counts = self._encode_equal(points[starts[rows][:, None] + np.arange(size)])
            found.append((rows, ids, counts))
        rows, ids, counts = (np.concatenate(x) for x in zip(*found))
        begin = len(self.known_ids) + np.cumsum(counts) - counts
        known = np.concatenate([self.known, hashes[rows]])
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.known_start = np.concatenate([self.known_start, begin])[order]
        self.known_size = np.concatenate([self.known_size, counts])[order]
        self.known_ids = np.concatenate([self.known_ids, ids])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and each text's bounds in them."""
        whole = [(SPACE + t.replace(" ", SPACE)) if t else "" for t in texts]
        points = np.frombuffer("".join(whole).encode("utf-32-le", "surrogatepass"), np.uint32)
        if not len(points):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in whole])])
        cut = np.ones(len(points), bool)
        known = self.in_pieces[points]
        cut[1:] = ~(self.beside[self._pair_slot(points[:-1], points[1:])] & known[:-1] & known[1:])
        cut[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(cut)
        sizes = np.diff(np.append(starts, len(points)))
        sums = _prefix_sums(points)
        inverse = _powers(1 << max(16, (len(points) - 1).bit_length()))[1]
        hashes = mix64((sums[starts + sizes] - sums[starts]) * inverse[starts] + sizes.astype(np.uint64))
        kinds, at, kind = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self._forget()
        new = np.flatnonzero(_find(self.known, kinds) < 0) if len(self.known) else np.arange(len(kinds))
        if len(new):
            self._encode_parts(points, starts[at[new]], sizes[at[new]], kinds[new])
        place = _find(self.known, kinds)[kind]
        counts = self.known_size[place]
        ends = np.cumsum(counts)
        ids = self.known_ids[np.repeat(self.known_start[place] - ends + counts, counts) + np.arange(ends[-1])]
        return ids, np.concatenate([[0], ends])[np.searchsorted(starts, bounds)]

    def _decoding(self, pieces) -> None:
        """The bytes that each id stands for."""
        surface = []
        for p in pieces:
            kind = p.type or 1
            surface.append(bytes([int(p.piece[1:-1], 16)]) if kind == _BYTE
                           else " ⁇ ".encode() if kind == _UNKNOWN
                           else p.piece.replace(SPACE, " ").encode() if kind in _NORMAL else b"")
        self.surface_size = np.array([len(b) for b in surface], np.int64)
        self.surface_start = np.cumsum(self.surface_size) - self.surface_size
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        self.leads = np.array([(p.type or 1) in _NORMAL and p.piece.startswith(SPACE) for p in pieces])

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """Texts of rows of ids.  Bytes that are not UTF-8 become U+FFFD each."""
        sizes = self.surface_size[ids]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        data = self.surface[np.repeat(self.surface_start[ids] - ends + sizes, sizes)
                            + np.arange(total)].tobytes()
        at = np.concatenate([[0], ends])[bounds]
        lead = np.zeros(len(bounds) - 1, np.int64)
        some = np.flatnonzero(np.diff(bounds) > 0)
        lead[some] = self.leads[ids[bounds[some]]]
        return [data[a:b].decode("utf-8", "each-byte") for a, b in zip(at[:-1] + lead, at[1:])]


def _shared_codec(spark: SparkSession, model_path: str) -> Broadcast[Codec]:
    """The codec, built once and sent to all executors: a few MB, as large as
    the model.  Workers drop it when the next job does not use it."""
    with open(model_path, "rb") as f:
        return spark.sparkContext.broadcast(Codec(f.read()))


def encode(spark: SparkSession, docs: DataFrame, model_path: str, text_column: str = "text",
           keep: list[str] | None = None, round_trip: bool = False) -> DataFrame:
    """The rows of ``docs`` (their columns ``keep``, or all) as a struct
    ``document``, with their piece ids ``pieces``.

    The ids are those of the SentencePiece library, without sentence marks.
    Null texts give null, empty ones an empty array.  ``round_trip`` adds
    ``decoded``, the text that the ids give again.
    """
    shared = _shared_codec(spark, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.value
        for batch in batches:
            for part in chunks(batch, "text", TOGETHER_BYTES):
                texts = part.column("text")
                ids, bounds = codec.encode(texts.to_pylist())
                empty = texts.is_null().to_numpy(zero_copy_only=False)
                offsets = pa.array(bounds.astype(np.int32), mask=np.append(empty, False))
                columns = [part.column("document"), pa.ListArray.from_arrays(offsets, pa.array(ids))]
                if round_trip:
                    columns.append(pa.array(codec.decode(ids, bounds), pa.string(), mask=empty))
                yield pa.RecordBatch.from_arrays(columns, ["document", "pieces", "decoded"][:len(columns)])

    kept = docs.select(*(keep or docs.columns))
    rows = docs.select(F.struct(*kept.columns).alias("document"), F.col(text_column).alias("text"))
    fields = [T.StructField("document", kept.schema), T.StructField("pieces", T.ArrayType(T.IntegerType()))]
    return rows.mapInArrow(run, T.StructType(
        fields + [T.StructField("decoded", T.StringType())] * round_trip))


def decode(spark: SparkSession, rows: DataFrame, model_path: str,
           pieces_column: str = "pieces") -> DataFrame:
    """``rows`` as a struct ``document``, with ``decoded``, the text of their
    piece ids.  Null arrays give null; ids must be the model's and not null."""
    shared = _shared_codec(spark, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.value
        for batch in batches:
            arrays = batch.column("pieces")
            bounds = np.concatenate([[0], np.cumsum(
                np.nan_to_num(arrays.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))])
            texts = codec.decode(arrays.flatten().to_numpy(zero_copy_only=False), bounds)
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"),
                 pa.array(texts, pa.string(), mask=arrays.is_null().to_numpy(zero_copy_only=False))],
                ["document", "decoded"])

    source = rows.select(F.struct("*").alias("document"),
                         F.col(pieces_column).cast("array<int>").alias("pieces"))
    return source.mapInArrow(run, T.StructType([
        T.StructField("document", rows.schema), T.StructField("decoded", T.StringType())]))
