"""Enrichment jobs (as-of, snapshot, merged catalog, window backfill) and the
analytics read from the enriched lookups."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagstream.functions import metadata as md
from tagstream.functions.text import is_event_type
from tagstream.functions.timeparts import utc_date
from tagstream.operators import changelog as cl
from tagstream.operators import enrich as en
from tagstream.plans.common import product_log, session_log, written
from tagstream.plans.sql_fragments import ASOF_CTE, CHANGES_CTE, LOOKUPS_CTE, cascade_sql, strip_sql
from tagstream.session import new_work_dir
from tagstream.sources.published import read_published, replace_parts
from tagstream.sources.tables import flat_session_events, read_table

ENRICHED = en.ENRICHED_COLUMNS


def _changes(spark: SparkSession, table_dir: str) -> DataFrame:
    return cl.change_records(product_log(spark, table_dir))


def _lookups(spark: SparkSession, table_dir: str, keep_unkeyed: bool = False) -> DataFrame:
    return en.lookup_rows(session_log(spark, table_dir), keep_unkeyed)


def asof_inputs(spark: SparkSession, table_dir: str,
                keep_unkeyed: bool = False) -> tuple[DataFrame, DataFrame]:
    """Lean lookups and effective-time versions for the as-of join.

    The join reads each input twice (bucket seeds and the main pass), and
    reading a compact written table twice is far cheaper than scanning the
    session log and running the metadata patterns twice.
    """
    lookups = written(spark, _lookups(spark, table_dir, keep_unkeyed), "lookups")
    versions = written(spark, en.effective_versions(_changes(spark, table_dir)), "versions")
    return lookups, versions


def enriched_lookups(spark: SparkSession, table_dir: str) -> DataFrame:
    """As-of enrichment with the lookup's record time kept (``record_ts``)."""
    lookups, versions = asof_inputs(spark, table_dir)
    return en.enrich_asof(lookups, None, versions=versions)


def enrich_asof_join(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each lookup with the tags of the product version in force at its record time."""
    return enriched_lookups(spark, table_dir).select(*ENRICHED)


ENRICH_ASOF_JOIN_SQL = f"""WITH {ASOF_CTE}
SELECT key, sessionId, "timestamp", productId, tags, partition, "offset" FROM enriched"""


def enrich_snapshot_join(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each lookup with the tags of the product table after the whole changelog."""
    return en.enrich_snapshot(_lookups(spark, table_dir),
                              cl.change_records(product_log(spark, table_dir), dedupe=False)
                              ).select(*ENRICHED)


_SNAPSHOT_CTE = f"""{LOOKUPS_CTE},{CHANGES_CTE},
cur AS (SELECT key, coalesce(tags, []::VARCHAR[]) AS tags FROM (
          SELECT * FROM changes
          QUALIFY row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) = 1)
        WHERE NOT tombstone),
snap AS (SELECT l.product_id AS key, l.session_id AS sessionId,
                coalesce(l."timestamp", '') AS "timestamp", l.product_id AS productId, c.tags,
                l.partition, l."offset"
         FROM lookups l JOIN cur c ON c.key = l.product_id)"""

ENRICH_SNAPSHOT_JOIN_SQL = f"""WITH {_SNAPSHOT_CTE} SELECT * FROM snap"""


def enrich_with_merged_catalog(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each lookup tagged from the catalog load with the changelog merged in."""
    catalog = read_table(spark, table_dir, "product_catalog")
    merged = cl.merge_into_catalog(
        catalog, cl.change_records(product_log(spark, table_dir), dedupe=False))
    return en.enrich_from_table(_lookups(spark, table_dir), merged).select(*ENRICHED)


ENRICH_WITH_MERGED_CATALOG_SQL = f"""WITH {LOOKUPS_CTE},{CHANGES_CTE},
last AS (SELECT * FROM changes
         QUALIFY row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) = 1),
m AS (SELECT coalesce(c.key, l.key) AS key, c.tags AS c_tags, l.tombstone, l.tags AS l_tags,
             l."offset" IS NOT NULL AND (c.last_offset IS NULL OR l."offset" > c.last_offset)
               AS changed
      FROM product_catalog c FULL OUTER JOIN last l ON c.key = l.key),
merged AS (SELECT key, CASE WHEN changed THEN l_tags ELSE c_tags END AS tags FROM m
           WHERE NOT changed OR NOT tombstone)
SELECT l.product_id AS key, l.session_id AS sessionId, coalesce(l."timestamp", '') AS "timestamp",
       l.product_id AS productId, coalesce(t.tags, []::VARCHAR[]) AS tags, l.partition, l."offset"
FROM lookups l JOIN merged t ON t.key = l.product_id"""


def lookup_miss_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every lookup the as-of enrichment drops, with the reason, written as a side table."""
    lookups, versions = asof_inputs(spark, table_dir, keep_unkeyed=True)
    misses = en.miss_reasons(lookups, None, versions=versions)
    # Partitioned by reason, so that counts per reason read one folder.
    return written(spark, misses, "lookup_miss_report", ["reason"]).select("partition", "offset", "product_id", "reason",
                                           "record_ts")


LOOKUP_MISS_REPORT_SQL = f"""WITH {ASOF_CTE},
sv AS (SELECT l.partition, l."offset", v.tombstone
       FROM lookups l JOIN seen s ON s.partition = l.partition AND s."offset" = l."offset"
       JOIN versions v ON v.key = l.product_id AND v."offset" = s.seen_offset)
SELECT l.partition, l."offset", l.product_id,
       CASE WHEN l.product_id IS NULL THEN 'no_product_id'
            WHEN sv.tombstone IS NULL THEN 'unknown_product' ELSE 'deleted' END AS reason,
       l.record_ts
FROM lookups l LEFT JOIN sv ON sv.partition = l.partition AND sv."offset" = l."offset"
WHERE l.product_id IS NULL OR sv.tombstone IS NULL OR sv.tombstone"""


def snapshot_vs_asof_diff(spark: SparkSession, table_dir: str) -> DataFrame:
    """Lookups whose tags differ between the time-correct and the latest-table join."""
    lookups, versions = asof_inputs(spark, table_dir)
    changes = _changes(spark, table_dir)
    asof = en.lookups_with_version(lookups, None, versions=versions)
    asof_tags = F.when(F.col("seen").isNotNull() & ~F.col("seen.tombstone"),
                       cl.tags_or_empty(F.col("seen.tags")))
    table = cl.current_table(changes).select("key", F.col("tags").alias("snapshot_tags"))
    both = asof.select("key", "partition", "offset", asof_tags.alias("asof_tags")).join(
        table, "key", "left")
    differs = ~F.coalesce(F.col("snapshot_tags") == F.col("asof_tags"),
                          F.col("snapshot_tags").isNull() & F.col("asof_tags").isNull())
    return both.where(differs).select("partition", "offset", F.col("key").alias("product_id"),
                                      "snapshot_tags", "asof_tags")


SNAPSHOT_VS_ASOF_DIFF_SQL = f"""WITH {ASOF_CTE},
cur AS (SELECT key, coalesce(tags, []::VARCHAR[]) AS tags FROM (
          SELECT * FROM changes
          QUALIFY row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) = 1)
        WHERE NOT tombstone)
SELECT l.partition, l."offset", l.product_id, c.tags AS snapshot_tags, a.tags AS asof_tags
FROM lookups l LEFT JOIN cur c ON c.key = l.product_id
LEFT JOIN enriched a ON a.partition = l.partition AND a."offset" = l."offset"
WHERE l.product_id IS NOT NULL AND NOT (c.tags IS NULL AND a.tags IS NULL)
  AND (c.tags IS NULL OR a.tags IS NULL OR c.tags <> a.tags)"""


BACKFILL_WINDOW = ("2026-03-09T00:00:00Z", "2026-03-16T00:00:00Z")


BACKFILL_ROWS = T.StructType([
    *[T.StructField(c, T.StringType()) for c in ("key", "sessionId", "timestamp", "productId")],
    T.StructField("tags", T.ArrayType(T.StringType())), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("record_ts", T.TimestampType())])


def backfill_window(spark: SparkSession, session_log_df: DataFrame, changes: DataFrame,
                    start: str, end: str, output_path: str) -> DataFrame:
    """Recompute the enriched lookups whose record time lies in [start, end)
    and replace exactly them in the published table at ``output_path``.

    Product history before and inside the window counts in full (effective
    times are computed over the whole changelog).  The lookup side is pruned
    by record time at the scan.  The table is kept by UTC day: a day that now
    has no rows is emptied, and of a day that the window covers in part the
    rows outside stay.  Re-running leaves the same table, which is returned.
    """
    lo, hi = F.to_timestamp(F.lit(start)), F.to_timestamp(F.lit(end))
    lookups = en.lookup_rows(session_log_df.where(
        (F.col("timestamp") >= lo) & (F.col("timestamp") < hi)))
    first, last = (datetime.fromisoformat(t).astimezone(timezone.utc) for t in (start, end))
    days = [str(first.date() + timedelta(d)) for d in range((last - timedelta(microseconds=1) - first.replace(
        hour=0, minute=0, second=0, microsecond=0)).days + 1)]
    columns = BACKFILL_ROWS.fieldNames()
    day = utc_date("record_ts").cast("string")
    kept = read_published(spark, output_path, BACKFILL_ROWS).where(
        day.isin(days) & ((F.col("record_ts") < lo) | (F.col("record_ts") >= hi)))
    out = en.enrich_asof(lookups, changes).select(*columns).unionByName(kept)
    replace_parts(spark, output_path, out.withColumn("day", day), "day", days)
    return read_published(spark, output_path, BACKFILL_ROWS)


def backfill_enrich_window(spark: SparkSession, table_dir: str) -> DataFrame:
    """Enriched lookups of one record-time window, replacing that window's output."""
    start, end = BACKFILL_WINDOW
    path = new_work_dir(spark, "backfill_enrich_window")
    return backfill_window(spark, session_log(spark, table_dir), _changes(spark, table_dir),
                           start, end, path).select(*ENRICHED, "record_ts")


BACKFILL_ENRICH_WINDOW_SQL = f"""WITH {ASOF_CTE}
SELECT key, sessionId, "timestamp", productId, tags, partition, "offset", record_ts FROM enriched
WHERE record_ts >= TIMESTAMPTZ '2026-03-09 00:00:00+00'
  AND record_ts < TIMESTAMPTZ '2026-03-16 00:00:00+00'"""


def _distinct_row_tags(enriched: DataFrame) -> DataFrame:
    """(row, tag) pairs with a tag repeated inside one row counted once."""
    return enriched.select("*", F.explode(F.array_distinct("tags")).alias("tag"))


def tag_lookup_counts_daily(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per record-time day and tag, the enriched lookups carrying the tag."""
    rows = _distinct_row_tags(enriched_lookups(spark, table_dir))
    return (rows.groupBy(utc_date("record_ts").alias("day"), "tag")
            .agg(F.count(F.lit(1)).alias("lookups")))


TAG_LOOKUP_COUNTS_DAILY_SQL = f"""WITH {ASOF_CTE},
t AS (SELECT CAST(record_ts AS DATE) AS day, unnest(list_distinct(tags)) AS tag FROM enriched)
SELECT day, tag, count(*) AS lookups FROM t GROUP BY day, tag"""


def top_looked_up_products(spark: SparkSession, table_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` products with the most enriched lookups.

    Counts aggregate map-side; ``orderBy(..).limit(top)`` plans a per-partition
    top-k followed by one small merge, so no task sees more than ``top`` rows
    per input partition.
    """
    counts = (enriched_lookups(spark, table_dir).groupBy("productId")
              .agg(F.count(F.lit(1)).alias("lookups")))
    best = counts.orderBy(F.desc("lookups"), F.asc("productId")).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("lookups"), F.asc("productId"))))
    return ranked.select(F.col("rank").cast("int"), F.col("productId").alias("product_id"),
                         "lookups")


TOP_LOOKED_UP_PRODUCTS_SQL = f"""WITH {ASOF_CTE},
c AS (SELECT productId, count(*) AS lookups FROM enriched GROUP BY productId)
SELECT CAST(row_number() OVER (ORDER BY lookups DESC, productId) AS INTEGER) AS rank,
       productId AS product_id, lookups FROM c
QUALIFY rank <= 20"""


def _outcomes(spark: SparkSession, table_dir: str) -> DataFrame:
    lookups, versions = asof_inputs(spark, table_dir, keep_unkeyed=True)
    return en.lookup_outcomes(lookups, None, versions=versions)


def product_lookup_daily(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per day and product: lookups, distinct sessions, and how many were enriched."""
    rows = _outcomes(spark, table_dir).where(F.col("key").isNotNull())
    return (rows.groupBy(utc_date("record_ts").alias("day"), F.col("key").alias("product_id"))
            .agg(F.count(F.lit(1)).alias("lookups"),
                 F.countDistinct("sessionId").alias("distinct_sessions"),
                 F.count(F.when(F.col("enriched"), 1)).alias("enriched")))


PRODUCT_LOOKUP_DAILY_SQL = f"""WITH {ASOF_CTE}
SELECT CAST(l.record_ts AS DATE) AS day, l.product_id, count(*) AS lookups,
       count(DISTINCT l.session_id) AS distinct_sessions, count(a."offset") AS enriched
FROM lookups l LEFT JOIN enriched a ON a.partition = l.partition AND a."offset" = l."offset"
WHERE l.product_id IS NOT NULL GROUP BY ALL"""


def session_tag_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per session and tag, the session's enriched lookups carrying the tag."""
    rows = _distinct_row_tags(enriched_lookups(spark, table_dir))
    return (rows.groupBy(F.col("sessionId").alias("session_id"), "tag")
            .agg(F.count(F.lit(1)).alias("lookups")))


SESSION_TAG_PROFILE_SQL = f"""WITH {ASOF_CTE},
t AS (SELECT sessionId, unnest(list_distinct(tags)) AS tag FROM enriched)
SELECT sessionId AS session_id, tag, count(*) AS lookups FROM t GROUP BY ALL"""


def session_lookup_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per session: lookups, lookups with a product id, distinct products,
    enriched lookups and time range."""
    rows = _outcomes(spark, table_dir)
    return rows.groupBy(F.col("sessionId").alias("session_id")).agg(
        F.count(F.lit(1)).alias("lookups"),
        F.count("key").alias("with_product_id"),
        F.countDistinct("key").alias("distinct_products"),
        F.count(F.when(F.col("enriched"), 1)).alias("enriched"),
        F.min("record_ts").alias("first_ts"), F.max("record_ts").alias("last_ts"))


SESSION_LOOKUP_SUMMARY_SQL = f"""WITH {ASOF_CTE}
SELECT l.session_id, count(*) AS lookups, count(l.product_id) AS with_product_id,
       count(DISTINCT l.product_id) AS distinct_products, count(a."offset") AS enriched,
       min(l.record_ts) AS first_ts, max(l.record_ts) AS last_ts
FROM lookups l LEFT JOIN enriched a ON a.partition = l.partition AND a."offset" = l."offset"
GROUP BY l.session_id"""


def session_product_paths(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per session, the product ids it looked up in record-time order (repeats kept)."""
    rows = _lookups(spark, table_dir)
    steps = (rows.groupBy(F.col("sessionId").alias("session_id"))
             .agg(F.array_sort(F.collect_list(F.struct("record_ts", "partition", "offset", "key")))
                  .alias("_steps")))
    return steps.select("session_id", F.transform("_steps", lambda s: s["key"]).alias("products"),
                        F.size("_steps").cast("long").alias("lookups"))


SESSION_PRODUCT_PATHS_SQL = f"""WITH {LOOKUPS_CTE}
SELECT session_id, list(product_id ORDER BY record_ts, partition, "offset") AS products,
       count(*) AS lookups
FROM lookups WHERE product_id IS NOT NULL GROUP BY session_id"""


def approx_distinct_sessions_per_product(spark: SparkSession, table_dir: str,
                                         bits: int = 12) -> DataFrame:
    """Per product, an estimate of its distinct sessions from an HLL sketch of
    ``2**bits`` registers.

    A sketch of few sessions is a short list, so rare products stay cheap.
    Copies of a record add nothing to a distinct count and need no removal.
    """
    rows = en.lookup_rows(session_log(spark, table_dir), dedupe=False)
    return (rows.groupBy(F.col("key").alias("product_id"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("sessionId", F.lit(bits)))
                 .alias("sessions_estimate")))


def approx_lookups_per_session_quantiles(spark: SparkSession, table_dir: str,
                                         accuracy: int = 10_000) -> DataFrame:
    """Quantiles 0.5/0.9/0.99/0.999 of lookups per session (all lookups,
    grouped by session id), with rank error about 1/accuracy."""
    qs = [0.5, 0.9, 0.99, 0.999]
    per_session = (_lookups(spark, table_dir, keep_unkeyed=True).groupBy("sessionId")
                   .agg(F.count(F.lit(1)).alias("n")))
    est = per_session.agg(F.percentile_approx("n", qs, accuracy).alias("v"))
    return est.select(F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"),
                                             F.col("v").alias("lookups"))).alias("z")
                      ).select(F.col("z.quantile").cast("double").alias("quantile"),
                               F.col("z.lookups").cast("long").alias("lookups"))


def heavy_hitter_products(spark: SparkSession, table_dir: str, share: float = 0.0045,
                          tracked: int = 10_000) -> DataFrame:
    """Products taking at least about ``share`` of all keyed lookups, with counts.

    One pass with a frequent-items sketch of at most ``tracked`` products: a
    count is off by at most a few lookups in ``tracked``, and memory does not
    grow with the number of products.
    """
    rows = _lookups(spark, table_dir)
    top = rows.agg(F.count("*").alias("total"),
                   F.expr(f"approx_top_k(key, {int(1 / share) + 1}, {tracked})").alias("top"))
    return (top.select("total", F.explode("top").alias("t"))
            .where(F.col("t.count") >= share * F.col("total"))
            .select(F.col("t.item").alias("product_id"), F.col("t.count").alias("est_lookups")))


STREAMING_TAG_COUNTS_SQL = f"""WITH {ASOF_CTE},
t AS (SELECT unnest(list_distinct(tags)) AS tag FROM enriched)
SELECT tag, count(*) AS lookups FROM t GROUP BY tag"""


def enrichment_outcomes_daily(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per record-time day: lookups, how many were enriched, and how many were
    dropped for each reason -- the daily health of the enrichment.

    One pass over the lookup outcomes (the as-of join run once), then a
    grouped count per day.
    """
    lookups, versions = asof_inputs(spark, table_dir, keep_unkeyed=True)
    keyed = lookups.where(F.col("key").isNotNull())
    seen = en.lookups_with_version(keyed, None, versions=versions)
    outcome = (F.when(F.col("seen").isNull(), "unknown_product")
               .when(F.col("seen.tombstone"), "deleted").otherwise("enriched"))
    rows = seen.select("record_ts", outcome.alias("outcome")).unionByName(
        lookups.where(F.col("key").isNull())
        .select("record_ts", F.lit("no_product_id").alias("outcome")))
    return rows.groupBy(utc_date("record_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("lookups"),
        F.count(F.when(F.col("outcome") == "enriched", 1)).alias("enriched"),
        F.count(F.when(F.col("outcome") == "no_product_id", 1)).alias("no_product_id"),
        F.count(F.when(F.col("outcome") == "unknown_product", 1)).alias("unknown_product"),
        F.count(F.when(F.col("outcome") == "deleted", 1)).alias("deleted"))


ENRICHMENT_OUTCOMES_DAILY_SQL = f"""WITH {ASOF_CTE},
sv AS (SELECT l.partition, l."offset", v.tombstone
       FROM lookups l JOIN seen s ON s.partition = l.partition AND s."offset" = l."offset"
       JOIN versions v ON v.key = l.product_id AND v."offset" = s.seen_offset),
o AS (SELECT CAST(l.record_ts AS DATE) AS day,
             CASE WHEN l.product_id IS NULL THEN 'no_product_id'
                  WHEN sv.tombstone IS NULL THEN 'unknown_product'
                  WHEN sv.tombstone THEN 'deleted' ELSE 'enriched' END AS outcome
      FROM lookups l LEFT JOIN sv ON sv.partition = l.partition AND sv."offset" = l."offset")
SELECT day, count(*) AS lookups,
       count(*) FILTER (WHERE outcome = 'enriched') AS enriched,
       count(*) FILTER (WHERE outcome = 'no_product_id') AS no_product_id,
       count(*) FILTER (WHERE outcome = 'unknown_product') AS unknown_product,
       count(*) FILTER (WHERE outcome = 'deleted') AS deleted
FROM o GROUP BY day"""


CHECKOUT = "checkout"


def tag_conversions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per product tag, the sessions that looked up a product carrying it, and
    how many of them checked out after such a lookup.

    Only a session's first lookup per tag and its last checkout matter, so both
    sides shrink to one row per session (and tag) before they meet."""
    first = (_distinct_row_tags(enriched_lookups(spark, table_dir)).where("tag is not null")
             .groupBy("sessionId", "tag").agg(F.min("record_ts").alias("looked_up")))
    log = flat_session_events(session_log(spark, table_dir)).where(is_event_type("eventType", CHECKOUT))
    session = F.coalesce(md.metadata_session_id(F.col("metadata")), F.col("customerId"), F.lit(""))
    last = log.groupBy(session.alias("sessionId")).agg(F.max("record_ts").alias("checked_out"))
    return (first.join(last, "sessionId", "left").groupBy("tag")
            .agg(F.count("*").alias("sessions"),
                 F.count_if(F.col("checked_out") > F.col("looked_up")).alias("converted")))


TAG_CONVERSIONS_SQL = f"""WITH {ASOF_CTE},
first AS (SELECT sessionId, tag, min(record_ts) AS looked_up
          FROM (SELECT sessionId, record_ts, unnest(list_distinct(tags)) AS tag FROM enriched)
          WHERE tag IS NOT NULL GROUP BY ALL),
out AS (SELECT coalesce({cascade_sql("m", "session_id")}, customerId, '') AS sessionId,
               max(record_ts) AS checked_out
        FROM records WHERE lower({strip_sql("eventType")}) = '{CHECKOUT}' GROUP BY ALL)
SELECT tag, count(*) AS sessions, count(*) FILTER (WHERE checked_out > looked_up) AS converted
FROM first LEFT JOIN out USING (sessionId) GROUP BY tag"""


def product_id_repairs(spark: SparkSession, table_dir: str) -> DataFrame:
    """For product ids that no product record ever had, the live products whose
    keys are the same but for case and punctuation, with the lookups lost."""
    plain = lambda c: F.lower(F.regexp_replace(c, "[^A-Za-z0-9]", ""))
    changes = cl.change_records(product_log(spark, table_dir), dedupe=False)
    lost = (en.lookup_rows(session_log(spark, table_dir)).join(changes.select("key").distinct(), "key", "left_anti")
            .groupBy(F.col("key").alias("product_id")).agg(F.count("*").alias("lost_lookups")))
    live = cl.current_table(changes).select(F.col("key").alias("suggested_key"), plain("key").alias("plain"))
    return (lost.withColumn("plain", plain("product_id")).where("plain <> ''").join(live, "plain")
            .select("product_id", "suggested_key", "lost_lookups"))


PRODUCT_ID_REPAIRS_SQL = f"""WITH {LOOKUPS_CTE}, {CHANGES_CTE},
live AS (SELECT key, tombstone FROM changes
         QUALIFY row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) = 1),
lost AS (SELECT product_id, count(*) AS lost_lookups FROM lookups
         WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT key FROM changes) GROUP BY ALL)
SELECT product_id, key AS suggested_key, lost_lookups FROM lost JOIN live
  ON NOT tombstone AND regexp_replace(product_id, '[^A-Za-z0-9]', '', 'g') <> ''
 AND lower(regexp_replace(product_id, '[^A-Za-z0-9]', '', 'g')) = lower(regexp_replace(key, '[^A-Za-z0-9]', '', 'g'))"""
