"""Words and word shingles of whole text columns as 64-bit hashes, with numpy.

Works on the UTF-8 bytes of an Arrow string column: a table marks white space
(U+0020 and U+0009..U+000D), another lower-cases A-Z, and prefix sums of
``byte * base^position`` give every word's hash at once, so no Python object is
made per word.  Two different words share a hash with odds of about 2^-64.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 512 << 10
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that spreads every input bit (splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(lower: bool) -> np.ndarray:
    b = np.arange(256, dtype=np.uint64)
    if lower:
        b[65:91] += np.uint64(32)
    return mix64(b + np.uint64(1))


_VALUES = {True: _byte_values(True), False: _byte_values(False)}


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """base^i and base^-i modulo 2^64 for i < n."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(n, np.uint64(base & _MASK))
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """base^i and base^-i modulo 2^64 for ``n`` places or more."""
    return _powers(1 << (max(n, CHUNK_BYTES) - 1).bit_length())


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each text's bounds in them; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def _return_memory() -> None:
    """Give freed memory back to the system: Python workers stay alive between
    stages, and what they keep is missing elsewhere in the executor."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def chunks(batch: pa.RecordBatch, column: str,
           max_bytes: int = CHUNK_BYTES, max_rows: int = 1 << 16) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with at most ``max_bytes`` of text and ``max_rows`` rows
    each, but one row at least, so that working arrays stay small."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes.astype(np.int64))
    at = 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        stop = max(at + 1, min(at + max_rows, int(np.searchsorted(ends, before + max_bytes, "right"))))
        yield batch.slice(at, stop - at)
        at = stop
    _return_memory()


class Words:
    """The words of a column of texts.

    ``hashes``: one 64-bit value per word in reading order; ``bounds``: text i
    has the words ``bounds[i]:bounds[i + 1]``; ``starts`` and ``ends``: byte
    positions in ``data``; ``text_bounds``: each text's bytes in ``data``.
    Words also end where a character of one ``parted`` string meets one of the other.
    """

    def __init__(self, column: pa.Array, lower: bool = True, parted: tuple[str, str] = ("", "")):
        self.data, self.text_bounds = text_buffers(column)
        n = len(self.data)
        inside = ~_SPACE[self.data]
        first = inside.copy()
        last = inside.copy()
        if n:
            first[1:] &= ~inside[:-1]
            last[:-1] &= ~inside[1:]
            edges = self.text_bounds[1:-1]
            edges = edges[(edges > 0) & (edges < n)]
            first[edges] = inside[edges]
            last[edges - 1] = inside[edges - 1]
        if all(parted):
            side = np.zeros(256, np.uint8)
            for value, characters in enumerate(parted, 1):
                side[list(characters.encode("ascii"))] = value
            side = side[self.data]
            meet = side[1:] * side[:-1] == 2
            first[1:] |= meet
            last[:-1] |= meet
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        power, inverse = powers(n)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_VALUES[lower][self.data] * power[:n], out=sums[1:])
        self.hashes = mix64((sums[self.ends] - sums[self.starts]) * inverse[self.starts]
                            + (self.ends - self.starts).astype(np.uint64))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every run of ``width`` words within a text, and their
        bounds per text.  A text with fewer words has its whole sequence as
        its only run; one without words has none."""
        counts = np.diff(self.bounds)
        h = self.hashes
        if len(h) >= width:
            runs = h[:len(h) - width + 1].copy()
            for i in range(1, width):
                runs = runs * np.uint64(_BASE) + h[i:len(h) - width + 1 + i]
            runs = mix64(runs)
        else:
            runs = np.zeros(0, np.uint64)
        sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        within = np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)
        at = np.repeat(self.bounds[:-1], sizes) + within
        short = np.flatnonzero((counts > 0) & (counts < width))
        at[bounds[short]] = 0
        out = runs[at] if len(runs) else np.zeros(len(at), np.uint64)
        for i in short:
            value = int(counts[i])
            for w in h[self.bounds[i]:self.bounds[i + 1]]:
                value = (value * _BASE + int(w)) & _MASK
            out[bounds[i]] = value
        return out, bounds
