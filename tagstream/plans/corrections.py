"""Repair of the published enrichment output: lookups whose product arrived only
later, and product changes that arrived after the output was published.

The output is a published table in parts by UTC day of record time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.functions.timeparts import utc_date
from tagstream.operators import enrich as en
from tagstream.operators.changelog import with_effective_time
from tagstream.plans.common import written
from tagstream.plans.enrichment import BACKFILL_ROWS, asof_inputs
from tagstream.plans.sql_fragments import ASOF_CTE
from tagstream.session import new_work_dir
from tagstream.sources.published import add_rows, read_published, replace_parts

POSITION = ["partition", "offset"]
OUTPUT = BACKFILL_ROWS
DAY = "day"


def with_day(rows: DataFrame) -> DataFrame:
    return rows.select(*OUTPUT.fieldNames(), utc_date("record_ts").cast("string").alias(DAY))


def add_enriched(spark: SparkSession, folder: str, enriched: DataFrame) -> None:
    """Add enriched lookups to the output at ``folder``, those it has already left out."""
    add_rows(spark, folder, with_day(enriched), POSITION, DAY)


def recover_dropped_lookups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Lookups that the enrichment dropped because their product was unknown and
    that a later first version can tag; they are added to the published output."""
    lookups, versions = asof_inputs(spark, table_dir)
    output = new_work_dir(spark, "enriched-output")
    add_enriched(spark, output, en.enrich_asof(lookups, None, versions=versions))
    recovered = written(spark, en.recoverable_lookups(lookups, versions), "recover_dropped_lookups")
    add_enriched(spark, output, recovered)
    return recovered.select(*en.ENRICHED_COLUMNS, "known_from")


RECOVER_DROPPED_LOOKUPS_SQL = f"""WITH {ASOF_CTE},
first AS (SELECT key, coalesce(tags, []::VARCHAR[]) AS tags, eff FROM versions WHERE NOT tombstone
          QUALIFY row_number() OVER (PARTITION BY key ORDER BY "offset") = 1)
SELECT l.product_id AS key, l.session_id AS sessionId, coalesce(l."timestamp", '') AS "timestamp",
       l.product_id AS productId, f.tags, l.partition, l."offset", f.eff AS known_from
FROM lookups l JOIN first f ON f.key = l.product_id
ANTI JOIN seen s ON s.partition = l.partition AND s."offset" = l."offset" """


def affected_spans(changes: DataFrame, late: Column) -> tuple[DataFrame, DataFrame]:
    """Where late changes can alter what a lookup sees.

    Returns the versions of the keys with late changes, and per key the span
    [since, until) of record time outside which the versions in force are the
    same with and without them (``until`` is null if they never agree again).
    A late change can also delay changes after it, whose effective times count.
    """
    spark = changes.sparkSession
    marked = changes.withColumn("_late", late)
    touched = marked.join(marked.where("_late").select("key").distinct(), "key", "left_semi")
    before = with_effective_time(touched.where("not _late")).select(
        "key", "offset", F.col("effective_ts").alias("_before"))
    versions = written(spark, with_effective_time(touched).join(before, ["key", "offset"], "left").select(
        "key", "offset", "effective_ts", "tombstone", "tags", "_before"), "versions-of-late-keys")
    moved = F.col("_before").isNull() | (F.col("_before") != F.col("effective_ts"))
    spans = versions.where(moved).groupBy("key").agg(
        F.min(F.least("_before", "effective_ts")).alias("since"), F.max("offset").alias("_last"))
    until = (versions.join(spans, "key").where("offset > _last").groupBy("key")
             .agg(F.min("effective_ts").alias("until")))
    return versions.drop("_before"), written(spark, spans.drop("_last").join(until, "key", "left"), "late-spans")


def correct_published(spark: SparkSession, folder: str, session_log: DataFrame, changes: DataFrame,
                      late: Column) -> DataFrame:
    """Bring the output at ``folder`` into line with ``changes``, of which those
    marked ``late`` arrived after it was published.

    Returns the corrections: ``change`` is insert, update or delete, the other
    columns are those of the right row, or of the published one for a delete.
    Only lookups of products with late changes, within the spans these can
    affect, are enriched again; only days with corrections are written again.
    A second run finds nothing to correct.
    """
    columns = OUTPUT.fieldNames()
    versions, spans = affected_spans(changes, late)
    first, last, is_open = spans.agg(F.min("since"), F.max("until"), F.max(F.col("until").isNull())).first()
    log = session_log.where(F.lit(first is not None))
    if first is not None:
        log = log.where(F.col("timestamp") >= F.lit(first))
        log = log if is_open else log.where(F.col("timestamp") < F.lit(last))
    inside = (F.col("record_ts") >= F.col("since")) & (F.col("until").isNull() | (F.col("record_ts") < F.col("until")))
    lookups = written(spark, en.lookup_rows(log).join(spans, "key").where(inside).drop("since", "until"),
                      "affected-lookups")

    def days(rows: DataFrame) -> list[str]:  # one per calendar day
        return [r[0] for r in rows.select(utc_date("record_ts").cast("string")).distinct().collect()]

    published = read_published(spark, folder, OUTPUT, days(lookups)).join(lookups, POSITION, "left_semi")
    right = en.enrich_asof(lookups, None, versions=versions)
    rows = {name: df.select(*POSITION, F.struct(*columns).alias(name))
            for name, df in (("old", published), ("new", right))}
    change = (F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete")
              .when(F.col("old.tags") != F.col("new.tags"), "update"))
    differing = (rows["old"].join(rows["new"], POSITION, "full_outer")
                 .select(change.alias("change"), F.coalesce("new", "old").alias("row")).where("change is not null"))
    corrections = written(spark, differing.select("change", "row.*"), "corrections")

    changed = days(corrections)
    if changed:
        kept = read_published(spark, folder, OUTPUT, changed).join(corrections, POSITION, "left_anti")
        right_rows = corrections.where("change <> 'delete'").select(*columns)
        replace_parts(spark, folder, with_day(kept.select(*columns).unionByName(right_rows)), DAY, changed)
    return corrections
