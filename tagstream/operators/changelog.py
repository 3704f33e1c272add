"""The product changelog read as a table, as versions and as history.

A changelog is a keyed log of upserts: for each key the record with the highest
offset wins, and a null value (a tombstone) deletes the key.  A key lives in one
log partition, so offsets order its records.  Record time does not decide which
record wins; a change's *effective time* is the largest record time among its
key's records up to its own offset, so versions of a key are ordered the same
way by offset and by effective time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstream.operators.ordered_scan import (Neighbour, RunningMax, ordered_scan, previous_row,
                                              running_max)
from tagstream.sources.tables import distinct_positions

def empty_tags() -> Column:
    return F.array().cast("array<string>")


def tags_or_empty(c: Column) -> Column:
    return F.coalesce(c, empty_tags())


def change_records(changes_log: DataFrame, dedupe: bool = True) -> DataFrame:
    """Flat product changes with a non-null key, one per log position.

    Columns: key, tombstone, productId, tags (as stored, may be null),
    partition, offset, record_ts.
    """
    flat = changes_log.where(F.col("key").isNotNull()).select(
        "key",
        F.col("value").isNull().alias("tombstone"),
        F.col("value.productId").alias("productId"),
        F.col("value.tags").alias("tags"),
        "partition", "offset",
        F.col("timestamp").alias("record_ts"))
    return distinct_positions(flat) if dedupe else flat


def latest_per_key(changes: DataFrame) -> DataFrame:
    """Each key's highest-offset change, tombstones included (log compaction).

    A grouped ``max_by`` aggregates map-side before the shuffle, so a hot key
    costs one partial row per input partition, not one task holding all its
    changes.  Same-position copies are identical, so no de-duplication is
    needed first.
    """
    packed = F.struct("tombstone", "productId", "tags", "partition", "offset", "record_ts")
    return (changes.groupBy("key")
            .agg(F.max_by(packed, F.col("offset")).alias("_last"))
            .select("key", "_last.*"))


def current_table(changes: DataFrame) -> DataFrame:
    """Live products: latest change per key unless it is a tombstone.

    Columns: key, productId, tags (null read as []), offset, record_ts.
    """
    return (latest_per_key(changes).where(~F.col("tombstone"))
            .select("key", "productId", tags_or_empty(F.col("tags")).alias("tags"),
                    "offset", "record_ts"))


def with_effective_time(changes: DataFrame,
                        segment_size: int | None = None) -> DataFrame:
    """Add ``effective_ts``: running max of record time over the key's changes
    in offset order (a late-stamped update takes effect at the time of the
    changes before it)."""
    return running_max(changes, ["key"], "offset", "record_ts", "effective_ts",
                       segment_size=segment_size)


def version_intervals(changes: DataFrame,
                      segment_size: int | None = None) -> DataFrame:
    """Every change (tombstones too) with ``valid_from`` = its effective time and
    ``valid_to`` = the effective time of the key's next change, null if last."""
    scanned = ordered_scan(changes, ["key"], "offset", {
        "valid_from": RunningMax("record_ts"), "_next": Neighbour(("record_ts",), following=True)}, segment_size)
    # The next change takes effect at its own time, or with this one if that is earlier.
    ends = F.when(F.col("_next").isNotNull(), F.greatest("valid_from", F.col("_next.record_ts")))
    return scanned.withColumn("valid_to", ends).drop("_next")


def version_history(changes: DataFrame,
                    segment_size: int | None = None) -> DataFrame:
    """Non-tombstone versions with validity intervals, the form a point-in-time
    join needs.  Versions with valid_from = valid_to are never seen."""
    return (version_intervals(changes, segment_size).where(~F.col("tombstone"))
            .select("key", "offset", "productId",
                    tags_or_empty(F.col("tags")).alias("tags"), "valid_from", "valid_to"))


def table_as_of(changes: DataFrame, instant: str,
                segment_size: int | None = None) -> DataFrame:
    """The product table as it stood at ``instant`` (changes with effective
    time at or before it; the highest offset wins; tombstones delete)."""
    eff = with_effective_time(changes, segment_size)
    visible = eff.where(F.col("effective_ts") <= F.to_timestamp(F.lit(instant)))
    return (latest_per_key(visible).where(~F.col("tombstone"))
            .select("key", "productId", tags_or_empty(F.col("tags")).alias("tags"), "offset"))


def with_previous_change(changes: DataFrame,
                         segment_size: int | None = None) -> DataFrame:
    """Add ``prev`` = struct(tombstone, tags) of the key's previous change by offset."""
    return previous_row(changes, ["key"], "offset", ["tombstone", "tags"], "prev",
                        segment_size)


def tag_changes(changes: DataFrame, segment_size: int | None = None) -> DataFrame:
    """Per non-tombstone change, tags added and removed versus the version before.

    The previous version is the key's previous change; a tombstone or no
    previous change counts as an empty tag list.  Lists are distinct and sorted
    by code point (Spark orders strings by UTF-8 bytes, which is code point
    order).
    """
    d = with_previous_change(changes, segment_size)
    prev_tags = F.when(F.col("prev").isNotNull() & ~F.col("prev.tombstone"),
                       tags_or_empty(F.col("prev.tags"))).otherwise(empty_tags())
    cur = tags_or_empty(F.col("tags"))
    return (d.where(~F.col("tombstone")).select(
        "key", "offset", "record_ts",
        F.array_sort(F.array_except(cur, prev_tags)).alias("added"),
        F.array_sort(F.array_except(prev_tags, cur)).alias("removed")))


def key_stats(changes: DataFrame, segment_size: int | None = None) -> DataFrame:
    """Per key: changes, updates, deletes, re-inserts, time range and liveness."""
    d = with_previous_change(changes, segment_size)
    reinsert = (~F.col("tombstone") & F.coalesce(F.col("prev.tombstone"), F.lit(False)))
    return d.groupBy("key").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count(F.when(~F.col("tombstone"), 1)).alias("updates"),
        F.count(F.when(F.col("tombstone"), 1)).alias("deletes"),
        F.count(F.when(reinsert, 1)).alias("reinserts"),
        F.min("record_ts").alias("first_ts"),
        F.max("record_ts").alias("last_ts"),
        (~F.max_by(F.col("tombstone"), F.col("offset"))).alias("live"))


def key_mismatches(changes: DataFrame) -> DataFrame:
    """Non-tombstone changes whose stored productId is null or differs from the key."""
    return (changes.where(~F.col("tombstone") & (F.col("productId").isNull()
                                                 | (F.col("productId") != F.col("key"))))
            .select("key", "productId", "partition", "offset", "record_ts"))


def merge_into_catalog(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the changelog into a product table from an earlier load.

    Per key, only changes above the row's ``last_offset`` are pending (all of
    them for keys the catalog lacks); the highest pending offset decides: a
    tombstone removes the row, a value replaces it.  Keys without pending
    changes keep their row unchanged.  Idempotent: merging the same changes
    into the output changes nothing, since every applied change is then at or
    below ``last_offset``.

    The changelog is first reduced to each key's highest-offset change (a
    grouped ``max_by`` that aggregates map-side, so a hot key adds nothing): if
    that change is above ``last_offset`` it is the highest pending one, else
    nothing is pending.  Then one full outer join on key.
    """
    last = latest_per_key(changes).select(
        "key",
        F.col("tombstone").alias("_tombstone"),
        F.col("productId").alias("_product_id"),
        F.col("tags").alias("_tags"),
        F.col("offset").alias("_offset"),
        F.col("record_ts").alias("_record_ts"))
    merged = catalog.join(last, "key", "full_outer")
    changed = F.col("_offset").isNotNull() & (
        F.col("last_offset").isNull() | (F.col("_offset") > F.col("last_offset")))
    return (merged.where(~changed | ~F.col("_tombstone")).select(
        "key",
        F.when(changed, F.col("_product_id")).otherwise(F.col("product_id")).alias("product_id"),
        F.when(changed, tags_or_empty(F.col("_tags"))).otherwise(F.col("tags")).alias("tags"),
        F.when(changed, F.col("_offset")).otherwise(F.col("last_offset")).alias("last_offset"),
        F.when(changed, F.col("_record_ts")).otherwise(F.col("updated_at")).alias("updated_at")))


def catalog_changes(catalog: DataFrame, live: DataFrame) -> DataFrame:
    """What turns the ``live`` products into the ``catalog``: (key, productId, tags,
    change), one row per key that differs.

    ``change`` is insert, update or delete (null productId and tags).  A catalog
    row without product id has its key as one; null tags count as none and null
    elements are left out, on both sides.
    """
    tags = F.filter(tags_or_empty(F.col("tags")), lambda t: t.isNotNull())
    wanted = catalog.select("key", F.struct(F.coalesce("product_id", "key").alias("productId"),
                                            tags.alias("tags")).alias("_wanted"))
    present = live.select("key", F.struct("productId", tags.alias("tags")).alias("_present"))
    change = (F.when(F.col("_present").isNull(), "insert").when(F.col("_wanted").isNull(), "delete")
              .when(~F.col("_wanted").eqNullSafe(F.col("_present")), "update"))
    return (wanted.join(present, "key", "full_outer").select("key", "_wanted.*", change.alias("change"))
            .where("change is not null"))
