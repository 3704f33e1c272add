"""Passages that documents share, found through compact windows.

A document is the sequence of its word shingles.  Two alike passages differ in
so few shingles that they have a run of some length in common (``common_run``).
The smallest shingle by hash of such a run stands for it, and neighbouring runs
mostly have the same one, so one row, a compact window, covers them all.

Documents with one smallest shingle are laid side by side there and compared
with one of them, then those that share more than it showed with another, until
nothing shared is left open.  A passage in a thousand documents mostly makes a
thousand comparisons, not a million.  Documents found alike are then compared
as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.llm.small_tables import broadcast_if_small, hash_filter
from tagstream.llm.words import Words, chunks, mix64, powers
from tagstream.plans.common import written

#: Documents with one smallest shingle that are compared in one piece.
BLOCK = 4096
#: Rows that are compared together.
TOGETHER = 8192
#: Pairs of rows that are listed together.
PAIRS_TOGETHER = 1 << 20
#: Rows that one task compares.
ROWS_PER_TASK = 20_000
#: Documents whose ids may be broadcast (8 bytes each).
BROADCAST_DOCUMENTS = 1_000_000


def compact_windows(shingles: np.ndarray, bounds: np.ndarray, function: int,
                    length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where all passages of ``length`` shingles with one smallest shingle start.

    Returns that shingle's position and the first and last start.  The smallest
    shingle of each passage comes from those of its two halves, and so on down;
    neighbouring starts with the same one are a window.
    """
    bits = np.uint64(max(1, int(len(shingles)).bit_length()))
    order = mix64(shingles + np.uint64(function) * np.uint64(0xA24BAED4963EE407)) >> bits << bits
    order |= np.arange(len(shingles), dtype=np.uint64)
    starts = np.arange(max(0, len(shingles) - length + 1))
    starts = starts[starts + length <= np.repeat(bounds[1:], np.diff(bounds))[:len(starts)]]
    if not len(starts):
        return (np.zeros(0, np.int64),) * 3
    span = 1
    while 2 * span <= length:
        order, span = np.minimum(order[:-span], order[span:]), 2 * span
    least = np.minimum(order[starts], order[starts + length - span])
    at = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = np.flatnonzero(at[1:] != at[:-1]) + 1
    return at[np.append(0, new)], starts[np.append(0, new)], starts[np.append(new, len(at)) - 1]


def _needed(length: int, threshold: float) -> int:
    """Shingles of ``length`` that two passages of this similarity share."""
    return int(np.ceil(2 * threshold / (1 + threshold) * length - 1e-9))


def common_run(length: int, width: int, threshold: float) -> int:
    """Neighbouring shingles that alike passages have in common at least.

    A changed word between two common runs takes ``width - 1`` shingles or
    more, so the shingles that may differ allow only few breaks."""
    needed = _needed(length, threshold)
    breaks = (length - needed) // max(1, width - 1)
    return -(-needed // (breaks + 1))


def _windows(part: pa.RecordBatch, width: int, length: int, run_length: int):
    """The texts' shingles and bounds; of each compact window its smallest shingle,
    the place of that and its text.  Texts without a passage have none."""
    shingles, bounds = Words(part.column("text")).shingles(width)
    at = compact_windows(shingles, bounds, 0, run_length)[0]
    text = np.searchsorted(bounds, at, "right") - 1
    keep = np.diff(bounds)[text] >= length
    return shingles, bounds, shingles[at][keep], at[keep], text[keep]


def _near(shingles: np.ndarray, bounds: np.ndarray, at: np.ndarray, text: np.ndarray, around: int) -> np.ndarray:
    """The shingles up to ``around`` places away as 32-bit hashes, 0 outside of the text."""
    places = at[:, None] + np.arange(-around, around + 1)
    inside = (places >= bounds[text, None]) & (places < bounds[text + 1, None])
    short = np.maximum(shingles[places.clip(0, max(len(shingles) - 1, 0))] >> np.uint64(32), np.uint64(1))
    return np.where(inside, short, np.uint64(0)).astype(np.uint32)


def _contexts(shingles: np.ndarray, bounds: np.ndarray, at: np.ndarray, text: np.ndarray, around: int) -> np.ndarray:
    """One hash of a shingle and those up to ``around`` places away in its text."""
    power, inverse = powers(len(shingles))
    sums = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(mix64(shingles) * power[:len(shingles)], out=sums[1:])
    start, end = np.maximum(at - around, bounds[text]), np.minimum(at + around + 1, bounds[text + 1])
    sizes = ((at - start) * (2 * around + 2) + end - start).astype(np.uint64)
    return mix64((sums[end] - sums[start]) * inverse[start] + mix64(shingles[at] + mix64(sizes)))


def _signatures(width: int, length: int, run_length: int, around: int, wanted: np.ndarray | None = None):
    """(signature, id) of every compact window; with a filter ``wanted``, of those
    that pass it, and their ``context``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                shingles, bounds, signature, at, text = _windows(part, width, length, run_length)
                if wanted is not None:
                    keep = wanted[signature & np.uint64(len(wanted) - 1)]
                    signature, at, text = signature[keep], at[keep], text[keep]
                columns = [pa.array(signature.view(np.int64)), pa.array(part.column("id").to_numpy()[text])]
                if wanted is not None:
                    columns.append(pa.array(_contexts(shingles, bounds, at, text, around).view(np.int64)))
                yield pa.RecordBatch.from_arrays(columns, ["signature", "id", "context"][:len(columns)])
    return run


def _surroundings(width: int, length: int, run_length: int, around: int):
    """(signature, blocks, copied, id, near) of the windows whose contexts a text is asked for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                shingles, bounds, signature, at, text = _windows(part, width, length, run_length)
                lists = part.column("asked")
                asked = lists.flatten()
                owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
                own = lambda context, text: mix64(context.astype(np.uint64) + mix64(text.astype(np.uint64)))
                keys = own(asked.field("context").to_numpy().view(np.uint64), owner)
                order = np.argsort(keys)
                key = own(_contexts(shingles, bounds, at, text, around), text)
                places = order[np.searchsorted(keys[order], key).clip(0, len(order) - 1)]
                held = np.flatnonzero(keys[places] == key)
                for k in range(0, len(held), TOGETHER):
                    rows = held[k:k + TOGETHER]
                    near, place = _near(shingles, bounds, at[rows], text[rows], around), pa.array(places[rows])
                    binary = pa.Array.from_buffers(pa.binary(near.shape[1] * 4), len(near),
                                                   [None, pa.py_buffer(near.tobytes())])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(signature[rows].view(np.int64)), asked.field("blocks").take(place),
                         asked.field("copied").take(place), pa.array(part.column("id").to_numpy()[text[rows]]),
                         binary.cast(pa.binary())], ["signature", "blocks", "copied", "id", "near"])
    return run


def partners(group: np.ndarray, ids: np.ndarray, near: np.ndarray, copied: np.ndarray, length: int,
             needed: int, run_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of ids that show all that the rows of each group share.

    ``near`` has the shingles around each row's smallest one, which is in the
    middle; 0 is outside of the text.  ``copied`` rows stand for equal ones that
    show all they hold.  Every passage that a row shares here goes over its
    middle, so the partner whose passage begins first and the one whose passage
    ends last show the words of all others.  Likely partners are tried first;
    rows that could share more than these show are compared with all that may.
    """
    slack, size, middle = length - needed, 2 * length - 1, near.shape[1] // 2
    order = np.argsort(ids, kind="stable")
    group, ids, near, copied = group[order], ids[order], near[order], copied[order]
    keys = _placed(group, near)
    sums = np.zeros((len(near), near.shape[1] + 1), np.uint64)
    np.cumsum(keys, 1, out=sums[:, 1:])
    # Partners have a run over the middle in common.
    keep = np.zeros(len(ids), bool)
    for start in range(middle - run_length + 1, middle + 1):
        keep |= ids[_equal(sums[:, start + run_length] - sums[:, start], ids)] != ids
    while True:
        group, ids, near, copied, keys, sums = (x[keep] for x in (group, ids, near, copied, keys, sums))
        if copied.all():
            return _ordered([])
        # How far any passage of a row can reach.  Without rows that have none it is less.
        holder = np.argsort(keys, axis=None)
        sorted_ = keys.ravel()[holder]
        shared = (_shared(sorted_, holder, ids, near.shape[1], slack) & (near > 0))[:, slack:slack + size]
        least, most = _reach(shared, length, needed)
        keep = most >= 0
        if keep.mean() > 0.5:
            break
    # How far the passages found reach.
    first, last, found = np.full(len(ids), size), np.full(len(ids), -1), []

    def unsettled() -> np.ndarray:
        return np.flatnonzero(~copied & ((first > least) | (last < most)))

    def compare(row: np.ndarray, other: np.ndarray) -> None:
        """Keep the pairs whose passages reach farther than all before."""
        for k in range(0, len(row), TOGETHER):
            r, o = row[k:k + TOGETHER], other[k:k + TOGETHER]
            r, o = r[ids[r] != ids[o]], o[ids[r] != ids[o]]
            begin, end = _reach(_matches(near[r], near[o], slack, size), length, needed)
            for order in (np.lexsort((-end, begin, r)), np.lexsort((begin, -end, r))):
                best = order[np.unique(r[order], return_index=True)[1]]
                best = best[(begin[best] < first[r[best]]) | (end[best] > last[r[best]])]
                found.append((ids[r[best]], ids[o[best]]))
                first[r[best]] = np.minimum(first[r[best]], begin[best])
                last[r[best]] = np.maximum(last[r[best]], end[best])

    # The first row with an equal passage: one in the middle, then the outer ones.
    outer = [x for k in range(needed // 2 + 1) for x in (middle - needed + 1 + k, middle - k)]
    for start in [middle - needed // 2, *outer]:
        rows = unsettled()
        rows = rows[(first[rows] > start - slack) | (last[rows] < start - slack + needed - 1)]
        compare(rows, _equal(sums[:, start + needed] - sums[:, start], ids)[rows])
    # What shares most, as an original among edited copies.
    stretch = np.diff(np.append(np.flatnonzero(np.append(True, sorted_[1:] != sorted_[:-1])), len(sorted_)))
    share = np.zeros(keys.size, np.int64)
    share[holder] = np.repeat(stretch, stretch)
    share = np.where(near > 0, share.reshape(near.shape), 0).sum(1)
    order = np.lexsort((-share, group))
    starts = order[np.flatnonzero(np.append(True, group[order][1:] != group[order][:-1]))]
    centre = np.zeros(int(group.max()) + 1, np.int64)
    centre[group[starts]] = starts
    rows = unsettled()
    compare(rows, centre[group[rows]])
    # The rest: a partner that shows more has a shingle that is hidden still.
    # The rows that have the rarest one are compared; if none reaches it, none can.
    rows, places = unsettled(), np.arange(size)
    together = PAIRS_TOGETHER // len(ids) + 1
    for k in range(0, len(rows), together):
        some = rows[k:k + together]
        seen = np.zeros(len(some) * len(ids), bool)
        low, high = _holders(keys, sorted_, some, shared[some], slack)
        while len(still := np.flatnonzero((first[some] > least[some]) | (last[some] < most[some]))):
            row = some[still]
            hidden = shared[row] & _outside(places, first[row, None], last[row, None])
            hidden &= (places >= least[row, None]) & (places <= most[row, None])
            place = np.where(hidden, high[still] - low[still], keys.size).argmin(1)
            start, end, count = low[still, place], high[still, place], 8
            # A few partners of each row at first, then more: the first often reach as far.
            while len(open_ := np.flatnonzero((start < end) & _outside(place, first[row], last[row]))):
                n = np.minimum(end - start, count)[open_]
                at = np.repeat(start[open_] - np.cumsum(n) + n, n) + np.arange(n.sum())
                pairs = np.repeat(still[open_], n) * len(ids) + holder[at] // near.shape[1]
                pairs = pairs[~seen[pairs]]
                seen[pairs] = True
                compare(some[pairs // len(ids)], pairs % len(ids))
                start, count = start + count, 8 * count
            left = _outside(place, first[row], last[row])
            shared[row[left], place[left]] = False
            least[row], most[row] = _reach(shared[row], length, needed)
    return _ordered(found)


def _ordered(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    a, b = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
    return np.maximum(a, b), np.minimum(a, b)


def _outside(place: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    return (place < first) | (place > last)


def _placed(group: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Keys of a group's shingles, which sort by their place in the last bits."""
    bits = np.uint64(near.shape[1].bit_length())
    keys = mix64(near + (group.astype(np.uint64) << np.uint64(32))[:, None])
    return keys >> bits << bits | np.arange(near.shape[1], dtype=np.uint64)


def _holders(keys: np.ndarray, sorted_: np.ndarray, rows: np.ndarray, wanted: np.ndarray,
             slack: int) -> tuple[np.ndarray, np.ndarray]:
    """From and to where ``sorted_`` has the ``wanted`` shingles of ``rows``, up to ``slack`` places away."""
    low, high = np.zeros(wanted.shape, np.int64), np.zeros(wanted.shape, np.int64)
    row, place = np.nonzero(wanted)
    key = keys[rows[row], place + slack]
    low[row, place] = np.searchsorted(sorted_, key - np.uint64(slack))
    high[row, place] = np.searchsorted(sorted_, key + np.uint64(slack), "right")
    return low, high


def _equal(values: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row the first with the same value, or the last if the first has
    the same id."""
    order = np.argsort(values)
    starts = np.flatnonzero(np.append(True, np.diff(values[order]) != 0))
    sizes = np.diff(np.append(starts, len(order)))
    one, last = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
    one[order] = np.repeat(np.minimum.reduceat(order, starts), sizes)
    last[order] = np.repeat(np.maximum.reduceat(order, starts), sizes)
    return np.where(ids[one] != ids, one, last)


def _shared(sorted_: np.ndarray, order: np.ndarray, ids: np.ndarray, width: int, slack: int) -> np.ndarray:
    """Which keys another id has as well, up to ``slack`` places away.  ``order``
    sorts the keys of all rows, ``width`` each."""
    bits = np.uint64(width.bit_length())
    kind = sorted_ >> bits
    shared = np.zeros(len(order), bool)
    same = kind[1:] == kind[:-1]
    several = np.flatnonzero(np.append(same, False) | np.append(False, same))
    if len(several):
        kind, order = kind[several], order[several]
        owner = ids[order // width]
        place = (sorted_[several] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int32)
        # The nearest of another id on either side adjoins the stretch of one id.
        new = np.flatnonzero((kind[1:] != kind[:-1]) | (owner[1:] != owner[:-1])) + 1
        sizes = np.diff(np.concatenate([[0], new, [len(kind)]]))
        near = np.zeros(len(kind), bool)
        for other in (np.append(0, new - 1), np.append(new, len(kind) - 1)):
            other = np.repeat(other, sizes)
            near |= (kind[other] == kind) & (owner[other] != owner) & (np.abs(place[other] - place) <= slack)
        shared[order] = near
    return shared.reshape(-1, width)


def _sums(x: np.ndarray, n: int) -> np.ndarray:
    """The sums of every ``n`` neighbours of each row."""
    total = np.zeros((len(x), x.shape[1] + 1), np.int16)
    np.cumsum(x, 1, out=total[:, 1:])
    return total[:, n:] - total[:, :-n]


def _matches(a: np.ndarray, b: np.ndarray, slack: int, size: int) -> np.ndarray:
    """Which of the ``size`` shingles around the middle of ``a`` are in ``b`` about as far from it."""
    a = a[:, slack:slack + size]
    match = np.zeros(a.shape, bool)
    for shift in range(2 * slack + 1):
        match |= a == b[:, shift:shift + size]
    return match & (a > 0)


def _reach(match: np.ndarray, length: int, needed: int) -> tuple[np.ndarray, np.ndarray]:
    """The first and last matching shingle of all passages over the middle with
    enough of them; the width and -1 without a passage."""
    size = match.shape[1]
    passages = _sums(match, length) >= needed
    low, high = passages.argmax(1), size - passages[:, ::-1].argmax(1)
    places = np.arange(size)
    inside = match & (places >= low[:, None]) & (places < high[:, None]) & passages.any(1)[:, None]
    some = inside.any(1)
    return np.where(some, inside.argmax(1), size), np.where(some, size - 1 - inside[:, ::-1].argmax(1), -1)


def _pairs(length: int, needed: int, run_length: int):
    """(id, of) from rows sorted so that those to compare adjoin."""
    def found(rows: pa.Table) -> pa.RecordBatch:
        marks = np.stack([rows.column(c).to_numpy() for c in ("signature", "x", "y")])
        group = np.cumsum(np.append(True, (marks[:, 1:] != marks[:, :-1]).any(0)))
        near = np.frombuffer(b"".join(rows.column("near").to_pylist()), np.uint32).reshape(rows.num_rows, -1)
        copied = rows.column("copied").to_numpy()
        pairs = partners(group, rows.column("id").to_numpy(), near, copied, length, needed, run_length)
        pairs = np.unique(np.stack(pairs), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["id", "of"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size < TOGETHER:
                continue
            rows = pa.Table.from_batches(held)
            marks = np.stack([rows.column(c).to_numpy() for c in ("signature", "x", "y")])
            last = int(np.argmax((marks == marks[:, -1:]).all(0)))
            if last:
                yield found(rows.slice(0, last))
            held, size = rows.slice(last).to_batches(), size - last
        if size:
            yield found(pa.Table.from_batches(held))
    return run


def _sequences(width: int):
    """Each text's shingles as 32-bit hashes: enough to compare two texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                shingles, bounds = Words(part.column("text")).shingles(width)
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)),
                                                 pa.array((shingles >> np.uint64(32)).astype(np.uint32).view(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column("id"), lists], ["id", "shingles"])
    return run


def shared_passages(a: np.ndarray, b: np.ndarray, length: int, threshold: float) -> list[tuple[int, int, int, int]]:
    """(start, end) in ``a`` and in ``b`` of the passages that both have.

    Shingles match when they are equal and lie about as far apart as those
    around them; of every ``length`` neighbours in ``a`` so many must match
    that the two passages have Jaccard similarity ``threshold``.
    """
    order = np.argsort(b, kind="stable")
    low, high = np.searchsorted(b[order], a), np.searchsorted(b[order], a, "right")
    counts = high - low
    i = np.repeat(np.arange(len(a)), counts)
    j = order[np.arange(len(i)) + np.repeat(low - np.cumsum(counts) + counts, counts)]
    needed = _needed(length, threshold)
    slack = length - needed
    shift = j - i
    by_shift = np.argsort(shift, kind="stable")
    i, j, shift = i[by_shift], j[by_shift], shift[by_shift]
    found = []
    for group in np.split(np.arange(len(i)), np.flatnonzero(np.diff(shift) > slack) + 1):
        if len(group) < needed:
            continue
        matched = np.zeros(len(a) + 1, np.int64)
        matched[i[group] + 1] = 1
        sums = np.cumsum(matched)
        starts = np.flatnonzero(sums[length:] - sums[:-length] >= needed)
        for run in np.split(starts, np.flatnonzero(np.diff(starts) > length) + 1):
            if len(run):
                held = group[(i[group] >= run[0]) & (i[group] < run[-1] + length)]
                found.append((int(i[held].min()), int(i[held].max()) + 1, int(j[held].min()), int(j[held].max()) + 1))
    return found


def _compare(width: int, length: int, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for k in range(batch.num_rows):
                a, b = (batch.column(c)[k].values.to_numpy() for c in ("shingles", "first_shingles"))
                one, other = batch.column("id")[k].as_py(), batch.column("of")[k].as_py()
                for s, e, t, f in shared_passages(a, b, length, threshold):
                    rows += [(one, s, e + width - 1, other), (other, t, f + width - 1, other)]
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             ["id", "start", "end", "of"])
    return run


def repeated_passages(spark: SparkSession, docs: DataFrame, words: int = 50, threshold: float = 0.8,
                      width: int = 5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, start, end, first_id): the passages of ``words`` words or more that a
    document shares with another, as ranges of its words, end exclusive.

    ``first_id`` is a document with a smaller id that has the passage too, or
    the document itself where it is the first of others; a passage of which
    several documents hold different parts may have rows for several.  Overlapping ranges with
    the same first document are one.  Passages are alike when the shingles of
    ``width`` words of their parts of that length have Jaccard similarity
    ``threshold``.  Repeats within one document do not count.  Texts that are
    null or shorter have no rows, nor do rows without an id; rows that repeat
    an id are taken as one document.
    """
    length = words - width + 1
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where(
        "id is not null")
    needed, run_length = _needed(length, threshold), common_run(length, width, threshold)
    around = 2 * length - 1 - needed
    shared = written(spark, source.mapInArrow(_signatures(width, length, run_length, around), "signature long, id long")
                     .groupBy("signature").agg(F.count("*").alias("n"), F.min("id").alias("a"), F.max("id").alias("b"))
                     .where("a <> b").select("signature", "n"), "passage-signatures")
    rows = written(spark, source.mapInArrow(
        _signatures(width, length, run_length, around, hash_filter(shared, "signature")),
        "signature long, id long, context long"), "passage-windows")
    contexts = written(spark, rows.groupBy("signature", "context").agg(F.min("id").alias("first"), F.max("id").alias("last")),
                       "passage-contexts")
    # Equal contexts: each document is compared with the first of them.
    copies = (rows.join(contexts.where("first <> last"), ["signature", "context"]).where("id <> first")
              .select("id", F.col("first").alias("of")).distinct())
    # Different ones of a shingle: the first document of each speaks for it.
    several = contexts.groupBy("signature").agg(F.count("*").alias("n"), F.min("first").alias("a"), F.max("first").alias("b"))
    several = written(spark, several.where("a <> b").select("signature", "n"), "passage-groups")
    # A shingle of very many is work for many tasks: each two blocks meet.
    asked = contexts.join(several, "signature").groupBy(F.col("first").alias("id")).agg(F.collect_list(F.struct(
        "context", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"), (F.col("first") != F.col("last")).alias("copied")
    )).alias("asked"))
    near = source.join(asked, "id").mapInArrow(
        _surroundings(width, length, run_length, around),
        "signature long, blocks int, copied boolean, id long, near binary")
    near = (near.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("signature", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"),
                    "copied", "id", "near"))
    # Comparing takes more time than bytes, so tasks are cut by rows.
    tasks = 1 + int(several.agg(F.sum("n")).first()[0] or 0) // ROWS_PER_TASK
    linked = near.repartition(tasks, "signature", "x", "y").sortWithinPartitions("signature", "x", "y").mapInArrow(
        _pairs(length, needed, run_length), "id long, of long")
    pairs = written(spark, linked.unionByName(copies).distinct(), "passage-pairs")

    wanted = written(spark, pairs.select(F.explode(F.array("id", "of")).alias("id")).distinct(), "passage-documents")
    texts = source.join(broadcast_if_small(wanted, BROADCAST_DOCUMENTS), "id", "left_semi")
    sequences = written(spark, texts.mapInArrow(_sequences(width), "id long, shingles array<int>"), "passage-shingles")
    first = sequences.select(F.col("id").alias("of"), F.col("shingles").alias("first_shingles"))
    found = (pairs.join(sequences, "id").join(first, "of").select("id", "of", "shingles", "first_shingles")
             .mapInArrow(_compare(width, length, threshold), "id long, start long, end long, of long").distinct())
    return _merged(found).select("id", "start", "end", F.col("of").alias("first_id"))


def _merged(ranges: DataFrame) -> DataFrame:
    """Overlapping ranges of a document with one first document as one."""
    sorted_ = F.array_sort(F.collect_list(F.struct("start", "end")))
    none = F.array().cast("array<struct<start: bigint, end: bigint>>")

    def step(done, r):
        last = F.try_element_at(done, F.lit(-1))
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], r["end"]).alias("end"))
        return F.when(r["start"] <= last["end"], F.concat(
            F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))
        ).otherwise(F.array_append(done, r))

    return (ranges.groupBy("id", "of").agg(F.aggregate(sorted_, none, step).alias("ranges"))
            .select("id", "of", F.explode("ranges").alias("r")).select("id", "of", "r.start", "r.end"))
