"""Texts cut in three and put in another order, so that a model learns to fill gaps.

Two cuts are drawn per document from a hash of its id, so every run cuts alike.
Cuts lie between units: characters (code points), words or lines.  The starts
of all units of many texts are one ``BoundarySet`` over their bytes, and both
cuts of all these texts are looked up in it together.  The parts are joined by
Spark's own functions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstream.llm.boundary_sets import BoundarySet
from tagstream.llm.words import chunks, text_buffers

#: What stands before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
UNITS = ("character", "word", "line")
_SPACE = [0x20, *range(0x09, 0x0E)]


def unit_starts(data: np.ndarray, text_bounds: np.ndarray, unit: str) -> np.ndarray:
    """Whether a unit starts at each byte of UTF-8 texts that follow each other.

    Space before the first word of a text is a unit of its own; other space
    belongs to the word before it, and a line end to its line."""
    if unit == "character":
        return (data & 0xC0) != 0x80
    after = np.isin(data, _SPACE) if unit == "word" else data == 0x0A
    starts = np.append(True, after[:-1])[:len(data)]
    if unit == "word":
        starts &= ~after
    starts[text_bounds[:-1][np.diff(text_bounds) > 0]] = True
    return starts


def cut_texts(texts: pa.Array, first: np.ndarray, second: np.ndarray, unit: str = "character") -> dict[str, np.ndarray]:
    """Where texts are cut: the units of each text (``n``), the units before
    both cuts (``low``, ``high``) and their byte offsets (``low_byte``,
    ``high_byte``).  A cut is its drawn number modulo ``n + 1``."""
    data, bounds = text_buffers(texts)
    units = BoundarySet(unit_starts(data, bounds, unit))
    before = units.rank(bounds)
    n = np.diff(before)
    cuts = np.sort(np.stack([first % (n + 1), second % (n + 1)]), axis=0)
    low, high = (units.select(before[:-1] + c) - bounds[:-1] for c in cuts)
    return {"n": n, "low": cuts[0], "high": cuts[1], "low_byte": low, "high_byte": high}


def _cuts(text: Column, first: Column, second: Column, unit: str) -> Column:
    names = ["n", "low", "high", "low_byte", "high_byte"]

    def run(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts, first, second], ["text", "first", "second"])
        found = [cut_texts(part.column("text"), part.column("first").to_numpy(), part.column("second").to_numpy(), unit)
                 for part in chunks(batch, "text")]
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([f[n] for f in found] or [[]]).astype(np.int64)) for n in names], names)

    return F.arrow_udf(run, ", ".join(f"{n} long" for n in names))(text, first, second)


def _check(markers: tuple[str, str, str]) -> None:
    """Markers must not run into each other, or an output could be read in two ways."""
    for a in markers:
        for b in markers:
            meet = any(a[-k:] == b[:k] for k in range(1, min(len(a), len(b)) + (a != b)))
            if not a or meet or (a != b and a in b):
                raise ValueError("markers must not hold each other or begin as one of them ends")
    if len(set(markers)) < 3:
        raise ValueError("markers must differ")


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", unit: str = "character",
                   percent: int = 90, suffix_first_percent: int = 20, markers: tuple[str, str, str] = MARKERS,
                   epoch: int = 1, keep: list[str] | None = None) -> DataFrame:
    """The rows of ``docs`` (their columns ``keep``, or all) as a struct
    ``document``, with ``n`` (units of the text), ``form``, ``prefix_units``,
    ``middle_units`` and ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain`` (text as it is, no units given).  ``percent`` of the
    documents are cut, ``suffix_first_percent`` of them as ``spm``.  Texts that
    are null or empty, or contain a marker, stay plain; null is empty.  Each
    ``epoch`` draws other cuts.  Rows that repeat an id are drawn alike, as are
    rows without one.
    """
    _check(markers)
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {UNITS}")
    kept = docs.select(*(keep or docs.columns))
    digest = F.sha2(F.concat(F.lit(f"{epoch}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    rows = docs.select(F.struct(*kept.columns).alias("document"),
                       F.coalesce(F.col(text_column), F.lit("")).alias("text"), digest.alias("digest"))
    drawn = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    plain = (F.col("text") == "") | (drawn[2] % 100 >= percent)
    for m in markers:
        plain |= F.contains("text", F.lit(m))
    form = F.when(plain, "plain").when(drawn[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    cut = rows.withColumn("form", form).withColumn("cut", _cuts(F.col("text"), drawn[0], drawn[1], unit))

    data = F.col("text").cast("binary")
    part = lambda start, size: F.substr(data, (start + 1).cast("int"), size.cast("int")).cast("string")
    low, high = F.col("cut.low_byte"), F.col("cut.high_byte")
    prefix, middle = part(F.lit(0), low), part(low, high - low)
    suffix = part(high, F.octet_length("text") - high)
    p, s, m = map(F.lit, markers)
    is_plain = F.col("form") == "plain"
    output = (F.when(is_plain, F.col("text"))
              .when(F.col("form") == "psm", F.concat(p, prefix, s, suffix, m, middle))
              .otherwise(F.concat(s, suffix, p, prefix, m, middle)))
    return cut.select("document", F.col("cut.n").alias("n"), "form",
                      F.when(~is_plain, F.col("cut.low")).alias("prefix_units"),
                      F.when(~is_plain, F.col("cut.high") - F.col("cut.low")).alias("middle_units"),
                      output.alias("output"))


def restored(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that ``fill_in_middle`` turned into ``output``."""
    p, s, m = markers
    before = lambda text, mark: F.substring_index(text, mark, 1)
    after = lambda text, mark: F.substring_index(text, mark, -1)
    middle, rest = after(output, m), before(output, m)
    psm = F.concat(after(before(rest, s), p), middle, after(rest, s))
    spm = F.concat(after(rest, p), middle, after(before(rest, p), s))
    return F.when(form == "plain", output).when(form == "psm", psm).otherwise(spm)
