"""Personal data in texts: by form, and by the words that lead up to it.

E-mail addresses, IP addresses, card and phone numbers of the usual form are
found first.  They seed a search for others: the two words before a seed are a
lexical pattern, and what else follows such words may be an identifier in an
unusual form.  Patterns and what follows them make a graph.  Spark scores it in
rounds: a pattern is as good as the share of its places in the corpus that hold
identifiers, an unseen instance as good as its patterns together.  Instances
that follow a pattern of high confidence are added.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagstream.llm.small_tables import hash_filter
from tagstream.llm.words import Words, chunks
from tagstream.plans.common import written

KINDS = ("email", "ip", "card", "phone")
#: Different identifiers that a pattern must lead up to, and the share of its places.
SUPPORT, CONFIDENCE = 5, 0.8
ROUNDS = 3
#: Bits of the filter that spares most words of the corpus a shuffle: 2 MB.

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_WORD = re.compile(r"[A-Za-z0-9-]+")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts right after a digit, so looking behind changes nothing
# but the time that long numbers take.
_IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"(?<![0-9A-Za-z])[0-9][0-9 ().-]{5,}[0-9](?![A-Za-z])")
_NO_DIGIT = re.compile(r"[^0-9]+")
_SPAN = "struct<start: int, end: int, kind: int>"
_PLACE = "struct<start: int, end: int, kind: int, form: bigint, pattern: bigint>"
#: Kinds of what only looks like an identifier.
_NUMBER_LIKE, _ADDRESS_LIKE = -1, -2


def _luhn(digits: str) -> bool:
    double = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in double)) % 10 == 0


def _emails(text: str) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Addresses, and other words with an at sign."""
    found, other, done, at = [], [], 0, text.find("@")
    before = 0
    while at >= 0:
        local = text[max(done, before):at]
        start = at - len(local) + len(local.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            found.append((start, domain.end()))
            done = domain.end()
        elif start < at and (word := _WORD.match(text, at + 1)):
            other.append((start, word.end()))
        before, at = at + 1, text.find("@", at + 1)
    return found, other


def spans_by_form(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """(start, end, kind) of identifiers of the usual form, sorted, and of what
    looks like one without being it.  Matches of a kind are taken left to
    right without overlap; one that fails its check is dropped."""
    found, other = [], []
    if "@" in text:
        emails, words = _emails(text)
        found += [(a, b, 0) for a, b in emails]
        other += [(a, b, _ADDRESS_LIKE) for a, b in words]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.groups()):
            found.append((*m.span(), 1))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _NO_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((*m.span(), 2))
    if "+" in text:
        found += [(*m.span(), 3) for m in _PHONE.finditer(text) if 10 <= len(_NO_DIGIT.sub("", m[0])) <= 15]
    found.sort(key=lambda s: (s[0], s[2]))
    for m in _NUMBER.finditer(text):
        if len(_NO_DIGIT.sub("", m[0])) >= 7:
            other.append((*m.span(), _NUMBER_LIKE))
    starts = [a for a, _, _ in found]
    ends = list(accumulate((b for _, b, _ in found), max))  # the furthest end so far

    def free(span: tuple[int, int, int]) -> bool:
        before = bisect_left(starts, span[1])
        return not before or ends[before - 1] <= span[0]
    return found, [s for s in other if free(s)]


def _patterns(words: Words, text: int, content: str, starts: list[int]) -> list[int | None]:
    """The hash of the two words before each place of a text; none at its start."""
    first, last = words.bounds[text], words.bounds[text + 1]
    base, out = words.text_bounds[text], []
    places = None  # the byte at which each character starts, if they differ
    if starts and not content.isascii():
        places = np.flatnonzero((words.data[base:words.text_bounds[text + 1]] & 0xC0) != 0x80)
    for start in starts:
        byte = base + (start if places is None else int(places[start]))
        at = int(np.searchsorted(words.ends[first:last], byte, "right")) + first
        out.append(_pair(words.hashes[at - 2:at - 1], words.hashes[at - 1:at]).item() if at - 2 >= first else None)
    return out


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * np.uint64(0x9E3779B97F4A7C15) + b).view(np.int64)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    place = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32()),
                       ("form", pa.int64()), ("pattern", pa.int64())])
    for batch in batches:
        for part in chunks(batch, "text"):
            words, rows = Words(part.column("text")), []
            for i, text in enumerate(part.column("text").to_pylist()):
                found, other = spans_by_form(text or "")
                spans = found + other
                if spans:
                    forms = Words(pa.array([re.sub(r"\s", "", text[a:b]) for a, b, _ in spans])).hashes.view(np.int64)
                    before = _patterns(words, i, text, [s[0] for s in spans])
                    rows.append([dict(zip(("start", "end", "kind", "form", "pattern"), (*s, int(f), p)))
                                 for s, f, p in zip(spans, forms, before)])
                else:
                    rows.append([])
            yield pa.RecordBatch.from_arrays([part.column("document"), pa.array(rows, pa.list_(place))],
                                             ["document", "places"])


def _count_patterns(wanted: np.ndarray):
    """How often the word pairs that pass the filter ``wanted`` occur."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                words = Words(part.column("text"))
                pairs = _pair(words.hashes[:-1], words.hashes[1:])
                inside = np.ones(len(pairs), bool)
                cuts = words.bounds[1:-1]
                inside[cuts[(cuts > 0) & (cuts <= len(pairs))] - 1] = False
                pairs = pairs[inside & wanted[pairs & (len(wanted) - 1)]]
                kinds, counts = np.unique(pairs, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(counts.astype(np.int64))], ["pattern", "n"])
    return run


def _confident_patterns(spark: SparkSession, texts: DataFrame, places: DataFrame) -> DataFrame:
    """(pattern, sought, confidence) of the patterns that lead up to identifiers
    of the kind ``sought``."""
    seeds = places.where("kind >= 0 and pattern is not null")
    likely = written(spark, seeds.groupBy("pattern", "kind").agg(F.count_distinct("form").alias("forms"))
                     .where(F.col("forms") >= SUPPORT).select("pattern", F.col("kind").alias("sought")),
                     "identifier-patterns")
    wanted = hash_filter(likely, "pattern")
    if not wanted.any():
        return likely.select("pattern", "sought", F.lit(0.0).alias("confidence"))
    totals = (texts.mapInArrow(_count_patterns(wanted), "pattern long, n long")
              .groupBy("pattern").agg(F.sum("n").alias("total")))
    edges = written(spark, places.groupBy("pattern", "form", "kind").agg(F.count("*").alias("n"))
                    .join(likely, "pattern").join(totals, "pattern"), "identifier-graph")
    # An instance of a known kind is certain; an unseen one starts at nothing.
    score = F.when(F.col("kind") >= 0, (F.col("kind") == F.col("sought")).cast("double"))
    forms = edges.select("form", "sought").distinct().withColumn("guess", F.lit(0.0))
    for _ in range(ROUNDS):
        patterns = (edges.join(forms, ["form", "sought"])
                    .groupBy("pattern", "sought").agg(
                        (F.sum(F.col("n") * F.coalesce(score, "guess")) / F.max("total")).alias("confidence")))
        patterns = written(spark, patterns, "identifier-pattern-scores")
        doubt = F.log(F.greatest(1 - F.col("confidence"), F.lit(1e-9)))
        forms = (edges.join(patterns, ["pattern", "sought"]).groupBy("form", "sought")
                 .agg((1 - F.exp(F.sum(doubt))).alias("guess")))
    return patterns.where(F.col("confidence") >= CONFIDENCE)


def find_personal_data(spark: SparkSession, docs: DataFrame, text_column: str = "text",
                       keep: list[str] | None = None) -> DataFrame:
    """The rows of ``docs`` (their columns ``keep``, or all) as a struct
    ``document``, with ``by_form`` and ``by_context``: arrays of (start, end,
    kind), in code points, end exclusive, sorted; ``kind`` numbers ``KINDS``.

    ``by_context`` never overlaps ``by_form``.  Null texts count as empty.
    Columns may have any names, and rows may repeat.
    """
    kept = docs.select(*(keep or docs.columns))
    rows = docs.select(F.struct(*kept.columns).alias("document"), F.col(text_column).alias("text"))
    scanned = rows.mapInArrow(_scan, T.StructType([
        T.StructField("document", kept.schema), T.StructField("places", T.DataType.fromDDL(f"array<{_PLACE}>"))]))
    scanned = written(spark, scanned.withColumn("row", F.monotonically_increasing_id()), "identifiers")
    places = scanned.select("row", F.explode("places").alias("p")).select("row", "p.*")
    patterns = _confident_patterns(spark, rows.select("text"), places)
    # What has an at sign can only be an address, what has digits only a number.
    fits = F.when(F.col("sought") == 0, F.col("kind") == _ADDRESS_LIKE).otherwise(F.col("kind") == _NUMBER_LIKE)
    added = (places.where("kind < 0").join(patterns, "pattern").where(fits)
             .groupBy("row", "start", "end").agg(F.max(F.struct("confidence", "sought"))["sought"].alias("kind"))
             .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end", "kind"))).alias("by_context")))
    by_form = F.transform(F.filter("places", lambda p: p["kind"] >= 0),
                          lambda p: F.struct(p["start"], p["end"], p["kind"]).cast(_SPAN))
    return (scanned.join(added, "row", "left")
            .select("document", by_form.alias("by_form"),
                    F.coalesce("by_context", F.array()).cast(f"array<{_SPAN}>").alias("by_context")))
