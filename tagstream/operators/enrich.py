"""Enrichment: give each product lookup the tags of its product.

Three ways to pick the product version a lookup sees:

* as-of: the version in force at the lookup's record time (time-correct
  replay of the stream-table join; ``enrich_asof``),
* snapshot: the table after the whole changelog, ignoring time
  (``enrich_snapshot``), and
* a merged catalog: an earlier table load with the changelog merged in
  (``enrich_from_table``).

Lookups are reduced to lean rows (product key, session id, client timestamp,
position, record time) before any shuffle: the metadata text, which can be
kilobytes, is parsed once on the map side and dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.functions import metadata as md
from tagstream.operators.asof import asof_join
from tagstream.operators.changelog import (current_table, tags_or_empty,
                                           with_effective_time)
from tagstream.operators.lookups import is_lookup_flat
from tagstream.sources.tables import distinct_positions, flat_session_events

ENRICHED_COLUMNS = ["key", "sessionId", "timestamp", "productId", "tags", "partition", "offset"]


def lookup_rows(session_log: DataFrame, keep_unkeyed: bool = False,
                dedupe: bool = True, extra: tuple[str, ...] = ()) -> DataFrame:
    """Lookups as lean rows: key (extracted product id), sessionId, timestamp
    (client text, null -> ''), partition, offset, record_ts.  One row per log
    position; lookups naming no product are dropped unless ``keep_unkeyed``.
    ``dedupe=False`` skips the position de-duplication for logs that promise
    no copies (saving a shuffle).  ``extra`` names further fields to keep.
    """
    flat = flat_session_events(session_log).where(is_lookup_flat())
    lean = flat.select(
        F.explode(F.array(md.product_id(F.col("metadata")))).alias("key"),
        F.coalesce(md.metadata_session_id(F.col("metadata")), F.col("customerId"),
                   F.lit("")).alias("sessionId"),
        F.coalesce(F.col("timestamp"), F.lit("")).alias("timestamp"),
        "partition", "offset", "record_ts", *extra)
    if not keep_unkeyed:
        lean = lean.where(F.col("key").isNotNull())
    return distinct_positions(lean) if dedupe else lean


def project_enriched(df: DataFrame, tags) -> DataFrame:
    """The output record: key and productId are the lookup's extracted id (not
    the product record's own id), tags in stored order with repeats."""
    return df.select("key", "sessionId", "timestamp", F.col("key").alias("productId"),
                     tags_or_empty(tags).alias("tags"), "partition", "offset",
                     "record_ts")


def effective_versions(changes: DataFrame,
                       segment_size: int | None = None) -> DataFrame:
    """Every change (tombstones too) with its effective time: the version
    side of the as-of join."""
    return with_effective_time(changes, segment_size).select(
        "key", "offset", "effective_ts", "tombstone", "tags")


def lookups_with_version(lookups: DataFrame, changes: DataFrame | None,
                         bucket_seconds: int | None = None,
                         segment_size: int | None = None,
                         versions: DataFrame | None = None) -> DataFrame:
    """Each keyed lookup with ``seen`` = struct(offset, tombstone, tags) of the
    change in force at its record time, or null if the key had none yet.

    Pass ``versions`` (from ``effective_versions``) instead of ``changes`` when
    they are already materialised: the join reads both inputs twice.
    """
    if versions is None:
        versions = effective_versions(changes, segment_size)
    return asof_join(lookups, versions, ["tombstone", "tags"], bucket_seconds=bucket_seconds)


def enrich_asof(lookups: DataFrame, changes: DataFrame | None,
                bucket_seconds: int | None = None,
                segment_size: int | None = None,
                versions: DataFrame | None = None) -> DataFrame:
    """Lookups enriched with the version in force at their record time; lookups
    of unknown or deleted products are dropped (and stay dropped)."""
    seen = lookups_with_version(lookups, changes, bucket_seconds, segment_size, versions)
    live = seen.where(F.col("seen").isNotNull() & ~F.col("seen.tombstone"))
    return project_enriched(live, F.col("seen.tags"))


def enrich_from_table(lookups: DataFrame, table: DataFrame) -> DataFrame:
    """Inner equi-join of lookups to a product table (key, tags).

    The table has one row per key, so a hot product only makes the lookup side
    skewed; AQE's skew-join handling splits that side, and AQE broadcasts the
    table only when its measured size is under the broadcast threshold.
    """
    joined = lookups.join(table.select("key", F.col("tags").alias("_table_tags")), "key", "inner")
    return project_enriched(joined, F.col("_table_tags"))


def enrich_snapshot(lookups: DataFrame, changes: DataFrame) -> DataFrame:
    """Lookups joined to the table after the whole changelog, ignoring time."""
    return enrich_from_table(lookups, current_table(changes))


def recoverable_lookups(lookups: DataFrame, versions: DataFrame) -> DataFrame:
    """Lookups of products that were unknown at the time and arrived later, with
    the tags of the product's first version and ``known_from``, its effective time.

    A product is unknown before its first change, so one row per key tells which
    lookups were lost; no as-of join is needed.
    """
    first = F.min_by(F.struct("tags", "effective_ts"), F.when(~F.col("tombstone"), F.col("offset")))
    arrived = versions.groupBy("key").agg(F.min("effective_ts").alias("_changed"), first.alias("_first"))
    lost = lookups.join(arrived, "key").where((F.col("record_ts") < F.col("_changed")) & F.col("_first").isNotNull())
    return lost.select("key", "sessionId", "timestamp", F.col("key").alias("productId"),
                       tags_or_empty(F.col("_first.tags")).alias("tags"), "partition", "offset", "record_ts",
                       F.col("_first.effective_ts").alias("known_from"))


def miss_reasons(all_lookups: DataFrame, changes: DataFrame | None,
                 bucket_seconds: int | None = None,
                 segment_size: int | None = None,
                 versions: DataFrame | None = None) -> DataFrame:
    """Lookups the as-of enrichment drops, with the reason: 'no_product_id',
    'unknown_product' (no change of the key in force yet) or 'deleted'.

    Lookups without a product id never enter the join (they would all share
    one null key), so they are reported straight from the filter.
    """
    keyed = all_lookups.where(F.col("key").isNotNull())
    unkeyed = all_lookups.where(F.col("key").isNull())
    seen = lookups_with_version(keyed, changes, bucket_seconds, segment_size, versions)
    missed = seen.where(F.col("seen").isNull() | F.col("seen.tombstone")).select(
        "partition", "offset", F.col("key").alias("product_id"),
        F.when(F.col("seen").isNull(), F.lit("unknown_product"))
        .otherwise(F.lit("deleted")).alias("reason"), "record_ts")
    no_id = unkeyed.select("partition", "offset", F.lit(None).cast("string").alias("product_id"),
                           F.lit("no_product_id").alias("reason"), "record_ts")
    return missed.unionByName(no_id)


def lookup_outcomes(all_lookups: DataFrame, changes: DataFrame | None,
                    bucket_seconds: int | None = None,
                    segment_size: int | None = None,
                    versions: DataFrame | None = None) -> DataFrame:
    """Every lookup (keyed or not) with ``enriched`` (the as-of join gives it a
    row) and ``tags`` (the tags it gets, null when not enriched)."""
    keyed = all_lookups.where(F.col("key").isNotNull())
    unkeyed = all_lookups.where(F.col("key").isNull())
    seen = lookups_with_version(keyed, changes, bucket_seconds, segment_size, versions)
    hit = F.col("seen").isNotNull() & ~F.col("seen.tombstone")
    out = seen.select(*all_lookups.columns, hit.alias("enriched"),
                      F.when(hit, tags_or_empty(F.col("seen.tags"))).alias("tags"))
    return out.unionByName(unkeyed.select(*all_lookups.columns, F.lit(False).alias("enriched"),
                                          F.lit(None).cast("array<string>").alias("tags")))
