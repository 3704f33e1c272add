"""Languages of texts by hyperdimensional profiles of letter trigrams.

Every letter has a random vector of +1 and -1.  A trigram is bound by
multiplying its letters' vectors, each rotated by its place; a text is the sum
of its trigrams, a language the sum of its texts' unit vectors.  A text gets
the language whose vector has the largest cosine with its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagstream.llm.words import chunks

DIMENSIONS = 1024
#: Letters beyond a-z share this many classes less 27; class 0 is no letter.
CLASSES = 64
#: About so many texts are learned from per language at most; languages with
#: fewer are learned from all.  Which texts, a hash of id and text decides.
TRAINING_ROWS = 50_000
#: Texts are encoded together up to so many bytes and rows.
TOGETHER = (96 << 10, 128)
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letter_classes() -> np.ndarray:
    """The class of each code point: a-z their own, other letters by a hash."""
    classes = np.zeros(0x110000, np.uint8)
    for c in range(0x110000):
        if chr(c).isalpha():
            classes[c] = 27 + c * 40503 % (CLASSES - 27)
    classes[97:123] = np.arange(1, 27)
    return classes


@lru_cache(maxsize=1)
def _letter_vectors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter vectors as they stand in first, second and third place."""
    signs = np.random.default_rng(20).integers(0, 2, (CLASSES, DIMENSIONS), np.int8) * 2 - 1
    return np.roll(signs, 2, 1), np.roll(signs, 1, 1), signs


def _trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct trigrams of a text and their counts; white space, digits and
    signs between letters count as one place, the middle one is a letter."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = np.concatenate([[0], _letter_classes()[points], [0]]).astype(np.uint32)
    keep = letters > 0
    keep[1:] |= letters[:-1] > 0
    keep[0] = True
    letters = letters[keep]
    middle = letters[1:-1] > 0
    return np.unique((letters[:-2] << 12 | letters[1:-1] << 6 | letters[2:])[middle],
                     return_counts=True)


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """Unit vectors of texts; zeros for null and for texts without letters."""
    found = [_trigrams(t or "") for t in texts]
    sizes = [len(k) for k, _ in found]
    kinds, column = np.unique(np.concatenate([k for k, _ in found]).astype(np.int64), return_inverse=True)
    counts = np.zeros((len(texts), len(kinds)), np.float32)
    counts[np.repeat(np.arange(len(texts)), sizes), column] = np.concatenate([c for _, c in found])
    first, second, third = _letter_vectors()
    bound = first[kinds >> 12] * second[kinds >> 6 & 63] * third[kinds & 63]
    vectors = counts @ bound.astype(np.float32)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for part in chunks(batch, "text", *TOGETHER):
            vectors = text_vectors(part.column("text").to_pylist())
            for lang, vector in zip(part.column("lang").to_pylist(), vectors):
                sums[lang] = sums.get(lang, 0) + vector.astype(np.float64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()],
                                                     pa.list_(pa.float64()))], ["lang", "vector"])


def learn(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          lang_column: str = "lang", rows: int = TRAINING_ROWS) -> dict[str, np.ndarray]:
    """The vector of each language in ``labelled``, from about ``rows`` of
    its texts at most, so a rare language is learned however large the others
    are.  Rows without a language are left out; without any there is no vector.
    One vector per language comes to the driver, whatever the number of texts.
    """
    known = labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                            F.col(lang_column).alias("lang")).where("lang is not null")
    shares = known.groupBy("lang").agg((F.lit(float(rows)) / F.count("*")).alias("share"))
    coin = F.shiftrightunsigned(F.xxhash64(F.lit("learn"), "id", "text"), 11) / F.lit(float(1 << 53))
    partial = known.join(F.broadcast(shares), "lang").where(coin < F.col("share")).select("lang", "text").mapInArrow(
        _sums, "lang string, vector array<double>")
    sums = (partial.select("lang", F.posexplode("vector").alias("place", "value"))
            .groupBy("lang", "place").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("v"))
            .select("lang", "v.value").orderBy("lang").collect())
    found = {r.lang: np.array(r.value) for r in sums}
    return {lang: v / np.linalg.norm(v) for lang, v in found.items() if v.any()}


def identify(docs: DataFrame, languages: dict[str, np.ndarray], text_column: str = "text",
             keep: list[str] | None = None) -> DataFrame:
    """The rows of ``docs`` (their columns ``keep``, or all) as a struct
    ``document``, with ``lang_pred`` and ``score``, the cosine (0 to 1).

    Null texts, texts without letters and, if no language was learned, all
    texts are ``und`` with score 0.  Equal cosines give the first language in
    code point order.  The columns of ``docs`` may have any names.
    """
    names = sorted(languages)
    prototypes = np.array([languages[n] for n in names], np.float32).reshape(len(names), DIMENSIONS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            preds, scores = [], []
            texts = batch.column("document").field(text_column) if inside else batch.column("text")
            for part in chunks(pa.RecordBatch.from_arrays([texts], ["text"]), "text", *TOGETHER):
                vectors = text_vectors(part.column("text").to_pylist())
                cosines = vectors @ prototypes.T if names else np.zeros((len(vectors), 1))
                best = cosines.argmax(1)
                some = vectors.any(1) & bool(names)
                preds += [names[b] if s else UNKNOWN for b, s in zip(best, some)]
                scores.append(np.where(some, cosines.max(1), 0).clip(0, 1).astype(np.float64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), pa.array(preds, pa.string()),
                 pa.array(np.concatenate(scores or [np.zeros(0)]))], ["document", "lang_pred", "score"])

    kept = docs.select(*(keep or docs.columns))
    inside = text_column in kept.columns  # then the text is sent but once
    rows = docs.select(F.struct(*kept.columns).alias("document"),
                       *[F.col(text_column).alias("text")] * (not inside))
    return rows.mapInArrow(run, T.StructType([
        T.StructField("document", kept.schema), T.StructField("lang_pred", T.StringType()),
        T.StructField("score", T.DoubleType())]))
