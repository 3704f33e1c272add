"""Signatures that two sufficiently similar sets are certain to share.

Sets of hashed features are grouped into bands of similar size.  Within a band
two sets of Jaccard similarity ``threshold`` or more differ in at most ``k``
features.  The feature domain is cut into ``k + 1 + spare`` partitions, so such
sets hold the same features in more than ``spare`` of them; a signature is the
hash of what a set holds in one partition.  (Subsets of one partition each are
the smallest enumeration that keeps the promise; larger subsets would give
more signatures per set.)

Partitions without features would give everyone the same signature.  They are
left out unless a set has more than ``spare`` of them: two sets that agree
only on empty partitions both do.

The spare partitions make similar sets share several signatures.  ``needed``
says how many of a set's signatures another set must hold as well; a set that
shares fewer -- say, only those that a common passage fills -- is similar to
none and can be left out without a look at its partners.
"""

from __future__ import annotations

import numpy as np

from tagstream.llm.words import mix64

#: Width of a size band: its largest size over its smallest.
BAND_RATIO = 1.6
#: One spare partition for so many that similar sets may fill differently.
SPARE_SHARE = 8


def size_bands(threshold: float, largest: int) -> np.ndarray:
    """The smallest size of each band, up to past ``largest / threshold``.

    A band spans at least ``1 / threshold``, so the sizes of similar sets are
    in one band or in neighbours."""
    ratio = max(BAND_RATIO, 1 / threshold)
    lows = [1]
    while lows[-1] <= largest / threshold + 1:
        lows.append(int(lows[-1] * ratio) + 1)
    lows.append(int(lows[-1] * ratio) + 1)
    return np.array(lows, np.int64)


def differences(threshold: float, size: np.ndarray) -> np.ndarray:
    """Most features in which two similar sets of at most ``size`` can differ."""
    return np.floor(2 * size * (1 - threshold) / (1 + threshold) + 1e-9).astype(np.int64)


def signatures(features: np.ndarray, bounds: np.ndarray,
               threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of many sets at once; for each signature the set that it
    belongs to, its band (0: the set's own, 1: the next) and how many of the
    set's signatures in that band a similar set shares at least.

    ``features``: distinct 64-bit hashes, set i at ``bounds[i]:bounds[i + 1]``.
    A set gets the signatures of its own band, and those of the next if a
    similar set can be that large.  Bands where similar sets are equal
    (``k = 0``) give one signature for the whole set.
    """
    sizes = np.diff(bounds)
    if not len(features):
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), none, none, none
    lows = size_bands(threshold, int(sizes.max()))
    band = np.searchsorted(lows, sizes, "right") - 1
    found = []
    reach = np.floor(sizes / threshold + 1e-9).astype(np.int64)
    for step, chosen in ((0, sizes > 0),
                         (1, (sizes > 0) & (reach >= lows[np.minimum(band + 1, len(lows) - 1)]))):
        sets = np.flatnonzero(chosen)
        if not len(sets):
            continue
        tag = band[sets] + step
        k = differences(threshold, lows[tag + 1] - 1)
        spare = np.where(k > 0, 1 + k // SPARE_SHARE, 0)
        parts = k + 1 + spare
        first = np.concatenate([[0], np.cumsum(parts)])
        n = sizes[sets]
        at = np.repeat(bounds[sets] - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
        own = features[at]
        cell = np.repeat(first[:-1], n) + (
            ((own >> np.uint64(32)) * np.repeat(parts, n).astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
        held = np.zeros(first[-1], np.uint64)
        np.add.at(held, cell, mix64(own))
        filled = np.zeros(first[-1], bool)
        filled[cell] = True
        owner = np.repeat(np.arange(len(sets)), parts)
        empties = parts - np.add.reduceat(filled, first[:-1])
        keep = filled | (empties > spare)[owner]
        part = (np.arange(first[-1]) - np.repeat(first[:-1], parts)).astype(np.uint64)
        label = mix64(np.repeat(tag, parts).astype(np.uint64) * np.uint64(1 << 40) + part + np.uint64(1))
        needed = np.where(empties > spare, 1, spare + 1 - empties)
        owner = owner[keep]
        found.append((mix64(held + label)[keep], sets[owner],
                      np.full(len(owner), step), needed[owner]))
    signature, owner, step, needed = (np.concatenate(x) for x in zip(*found))
    return signature, owner, step, needed
