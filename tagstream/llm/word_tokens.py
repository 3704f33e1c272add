"""Token ids of whole text columns, with every distinct word encoded once.

For tokenizers that drop white space and never join what it parts: then a
text's ids are those of its words one after another.  Where a tokenizer also
parts letters from punctuation, these are words of their own, so that a word is
not encoded again for every mark that may follow it.
"""

from __future__ import annotations

import os
import string
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from tagstream.llm.words import Words

#: Words whose ids a worker remembers before it starts anew.
REMEMBERED = 1_000_000


def parted_marks(tokenizer) -> str:
    """The ASCII marks that a tokenizer parts from any ASCII letter beside them,
    but for those in tokens that it takes from the text as they are."""
    if tokenizer.pre_tokenizer is None:
        return ""
    kept = {c for t in tokenizer.get_added_tokens_decoder().values() for c in t.content}

    def parted(text: str) -> bool:
        return [at for _, at in tokenizer.pre_tokenizer.pre_tokenize_str(text)] == [(0, 1), (1, 2), (2, 3)]

    return "".join(c for c in string.punctuation if c not in kept
                   and all(parted(x + c + x) for x in string.ascii_letters))


class WordTokenizer:
    """A tokenizer of the ``tokenizers`` library given as its JSON text."""

    def __init__(self, json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark spreads the work
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(json)
        self.parted = (string.ascii_letters, parted_marks(self.tokenizer))
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.array([len(f) for f in found], np.int64)
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        at = np.searchsorted(self.known, hashes)  # both are in order and stay so
        self.known = np.insert(self.known, at, hashes)
        self.starts = np.insert(self.starts, at, starts)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum())])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and each text's bounds in them."""
        words = Words(texts, lower=False, parted=self.parted)
        if not len(words.hashes):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        kinds, first, kind = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.known, kinds)
        new = at == len(self.known)
        new[~new] = self.known[at[~new]] != kinds[~new]
        if new.any():
            data = words.data.tobytes()
            self._learn(kinds[new], [data[a:b].decode("utf-8", "replace") for a, b in
                                     zip(words.starts[first[new]], words.ends[first[new]])])
            at = np.searchsorted(self.known, kinds)
        sizes = self.sizes[at][kind]
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.starts[at][kind] - ends + sizes, sizes) + np.arange(ends[-1])]
        return ids, np.append(0, ends)[words.bounds]


@lru_cache(maxsize=2)
def word_tokenizer(json: str) -> WordTokenizer:
    """One per worker process; it stays between tasks."""
    return WordTokenizer(json)
