"""Sets of positions that find their k-th member fast, held in compact blocks.

Positions are cut into blocks of 2**16.  A block keeps its members in the
smallest of three forms: a sorted array, a bitmap, or runs of neighbours.
Running totals of the members lead from a rank to its block, and from there a
search within that block gives the position.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1 << 16


class _Places:
    """Few members: their places, sorted."""

    def __init__(self, inside: np.ndarray):
        self.places = np.flatnonzero(inside).astype(np.uint16)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self.places[ranks]

    def rank(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.places, places)


class _Bits:
    """Scattered members: a bit per place, with running totals per 64."""

    def __init__(self, inside: np.ndarray):
        padded = np.zeros(BLOCK, bool)
        padded[:len(inside)] = inside
        self.bits = np.packbits(padded, bitorder="little").reshape(-1, 8)
        self.before = np.cumsum(np.append(0, np.bitwise_count(self.bits).sum(1, dtype=np.int64)))

    def _within(self, words: np.ndarray) -> np.ndarray:
        """Members of each word up to and with each of its places."""
        return np.cumsum(np.unpackbits(self.bits[words], axis=1, bitorder="little"), 1, dtype=np.int64)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        words = np.searchsorted(self.before, ranks, "right") - 1
        left = ranks - self.before[words]
        return words * 64 + (self._within(words) > left[:, None]).argmax(1)

    def rank(self, places: np.ndarray) -> np.ndarray:
        words, place = places // 64, places % 64
        upto = np.concatenate([np.zeros((len(words), 1), np.int64), self._within(words)], 1)
        return self.before[words] + upto[np.arange(len(words)), place]


class _Runs:
    """Members side by side: where each run starts, and the totals before it."""

    def __init__(self, inside: np.ndarray):
        edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
        self.starts, sizes = edges[::2], edges[1::2] - edges[::2]
        self.before = np.cumsum(sizes) - sizes
        self.sizes = sizes

    def select(self, ranks: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.before, ranks, "right") - 1
        return self.starts[run] + ranks - self.before[run]

    def rank(self, places: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.starts, places, "right") - 1
        inside = np.minimum(places - self.starts[run], self.sizes[run])
        return np.where(run < 0, 0, self.before[run] + inside)


class BoundarySet:
    """The positions at which ``marks`` is true, and its length as the last member."""

    def __init__(self, marks: np.ndarray):
        self.size = len(marks)
        self.blocks, counts = [], []
        for start in range(0, self.size, BLOCK):
            inside = marks[start:start + BLOCK]
            count = int(np.count_nonzero(inside))
            runs = int(np.count_nonzero(inside[1:] & ~inside[:-1])) + bool(inside[0])
            bytes_ = {_Places: 2 * count, _Runs: 4 * runs, _Bits: BLOCK // 8}
            self.blocks.append(min(bytes_, key=bytes_.get)(inside))
            counts.append(count)
        self.before = np.cumsum([0, *counts])

    def __len__(self) -> int:
        return int(self.before[-1]) + 1

    def _each(self, blocks: np.ndarray, values: np.ndarray, search: str) -> np.ndarray:
        out = np.zeros(len(values), np.int64)
        for k in np.unique(blocks):
            at = blocks == k
            out[at] = getattr(self.blocks[k], search)(values[at])
        return out

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """The members with these ranks, counted from 0."""
        out = np.full(len(ranks), self.size, np.int64)
        inner = np.flatnonzero(ranks < self.before[-1])
        blocks = np.searchsorted(self.before, ranks[inner], "right") - 1
        out[inner] = blocks * BLOCK + self._each(blocks, ranks[inner] - self.before[blocks], "select")
        return out

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """How many members lie before each position."""
        out = np.full(len(positions), self.before[-1], np.int64)
        inner = np.flatnonzero(positions < self.size)
        blocks = positions[inner] // BLOCK
        out[inner] = self.before[blocks] + self._each(blocks, positions[inner] % BLOCK, "rank")
        return out
