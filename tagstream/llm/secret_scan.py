"""Search every version of every file for secrets, each content once.

Files are addressed by the SHA-256 of their content.  A ledger, a folder of
Parquet batches, holds one row per content and rule version scanned, with the
spans found.  A scan looks only at contents and rule versions that the ledger
lacks, adds a batch, and joins the findings back to all files with the content.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.llm.small_tables import broadcast_if_small
from tagstream.session import new_work_dir


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a Java pattern, of whose ``group`` at least ``least``
    characters must match.  Matches are taken left to right without overlap;
    one that is too short is dropped, not tried again.  Raise ``version`` when
    the pattern changes: contents are then scanned anew for this rule."""
    kind: str
    pattern: str
    least: int
    group: int = 0
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
                   r"([A-Za-z0-9+/_.=-]+)", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}", 24),
)

#: Rows that may be broadcast with a bit per rule that is due (16 bytes each).
BROADCAST_ROWS = 1_000_000
#: Contents with secrets that may be broadcast with their spans.
BROADCAST_FINDINGS = 100_000

SPANS = "array<struct<start: int, end: int>>"
LEDGER = f"content string, rule string, spans {SPANS}"


def match_spans(text: Column, rule: Rule) -> Column:
    """Spans of a rule's matches in code points, end exclusive, in order.

    Splitting at the matches gives the gaps; gaps and matches laid end to end
    give the positions."""
    pattern = F.lit(rule.pattern)
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    whole = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    part = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length)
    steps = F.arrays_zip(gaps.alias("gap"), whole.alias("whole"), part.alias("part"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))

    def step(state: Column, m: Column) -> Column:
        first = state["at"] + m["gap"]
        last = first + F.coalesce(m["whole"], F.lit(0))
        found = F.when(m["part"] >= rule.least, F.array_append(
            state["found"], F.struct(first.alias("start"), last.alias("end"))))
        return F.struct(last.alias("at"), F.coalesce(found, state["found"]).alias("found"))

    return F.when(F.regexp_like(text, pattern), F.aggregate(steps, start, step, lambda s: s["found"])
                  ).otherwise(F.array().cast(SPANS))


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    """All batches of a ledger; one that does not exist yet is empty."""
    try:
        return spark.read.schema(LEDGER).parquet(f"{folder}/batch-*")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def scan(spark: SparkSession, files: DataFrame, ledger: str | None = None,
         rules: tuple[Rule, ...] = RULES, id_column: str = "doc_id",
         text_column: str = "text") -> DataFrame:
    """(file, content, spans) for every row of ``files``.

    ``file`` is the whole input row as a struct, so its columns may have any
    names.  ``spans`` holds the secrets of all ``rules`` as (start, kind
    number, end, kind), sorted so; it is null where there are none.  ``ledger``
    names the folder to continue; by default a new one is made under the work
    root.  At most 64 rules.  Null texts count as empty.  Repeated rows, null ids and repeated ids
    are rows like others.
    """
    ledger = ledger or new_work_dir(spark, "secret-ledger")
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = files.select(F.struct("*").alias("file"), text.alias("text"),
                        F.sha2(text, 256).alias("content"), F.col(id_column).alias("id"))
    rows = rows.withColumn("row", F.xxhash64("id", "content")).drop("id")

    # One row stands for each content that some rule has not seen.
    seen = _ledger(spark, ledger)
    names = F.array(*[F.lit(r.name) for r in rules])
    due = (rows.groupBy("content").agg(F.min("row").alias("row"))
           .select("content", "row", F.posexplode(names).alias("nr", "rule"))
           .join(seen.select("content", "rule"), ["content", "rule"], "left_anti")
           .groupBy("row").agg(F.bit_or(F.expr("shiftleft(1L, nr)")).alias("due")))
    todo = new_work_dir(spark, "secret-due")
    due.write.parquet(todo)
    due = broadcast_if_small(spark.read.parquet(todo), BROADCAST_ROWS)
    found = F.array(*[
        F.struct(F.lit(r.name).alias("rule"),
                 F.when(F.bit_get("due", F.lit(nr)) == 1, match_spans(F.col("text"), r)).alias("spans"))
        for nr, r in enumerate(rules)])
    (rows.select("row", "content", "text").join(due, "row")
     .select("content", F.explode(found).alias("f")).select("content", "f.rule", "f.spans")
     .where("spans is not null")
     .write.parquet(f"{ledger}/batch-{uuid.uuid4().hex}"))

    kinds = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.name, i)])
    labels = F.array(*[F.lit(r.kind) for r in rules])
    secrets = (_ledger(spark, ledger).where(F.col("rule").isin([r.name for r in rules]))
               .withColumn("s", F.explode("spans"))
               .select(F.col("content").alias("of"), "s.start", kinds[F.col("rule")].alias("nr"), "s.end")
               .groupBy("of").agg(F.array_sort(F.collect_set(F.struct("start", "nr", "end"))).alias("spans"))
               .withColumn("spans", F.transform("spans", lambda s: F.struct(
                   s["start"].alias("start"), s["nr"].alias("nr"), s["end"].alias("end"),
                   F.get(labels, s["nr"]).alias("kind")))))
    path = new_work_dir(spark, "secrets")
    secrets.write.parquet(path)
    secrets = broadcast_if_small(spark.read.parquet(path), BROADCAST_FINDINGS)
    return (rows.select("file", "content").join(secrets, F.col("content") == F.col("of"), "left")
            .select("file", "content", "spans"))


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with every span of sorted ``spans`` replaced by ``mark``;
    overlapping spans give one mark."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["at"]
        kept = F.when(fresh, F.concat(F.substring(text, state["at"] + 1, s["start"] - state["at"]),
                                      F.lit(mark))).otherwise("")
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.concat(state["out"], kept).alias("out"))

    return F.aggregate(spans, start, step,
                       lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))


def without_secrets(spark: SparkSession, docs: DataFrame, text_column: str = "text",
                    mark: str = "[SECRET]", **options) -> DataFrame:
    """``docs`` with their secrets replaced by ``mark``; other texts stay as they are."""
    text = F.col(f"file.`{text_column}`")
    clean = F.when(F.col("spans").isNull(), text).otherwise(redact(text, F.col("spans"), mark))
    scanned = scan(spark, docs, text_column=text_column, **options)
    return scanned.select(*[clean.alias(c) if c == text_column else F.col(f"file.`{c}`").alias(c)
                            for c in docs.columns])
