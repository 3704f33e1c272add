"""Jobs over the product changelog: the live table, compaction, version
history, point-in-time tables, tag changes and tag indexes, and the merge into
an earlier catalog load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.functions.avro import encode_record
from tagstream.operators import changelog as cl
from tagstream.plans.common import product_log, write_table, written
from tagstream.plans.sql_fragments import CHANGES_CTE
from tagstream.schemas import PRODUCT_SCHEMA_ID, TABLE_SCHEMAS
from tagstream.session import new_work_dir
from tagstream.sources.published import read_published, replace_parts
from tagstream.sources.tables import read_table


def _changes(spark: SparkSession, table_dir: str, dedupe: bool = True) -> DataFrame:
    return cl.change_records(product_log(spark, table_dir), dedupe=dedupe)


def current_products(spark: SparkSession, table_dir: str) -> DataFrame:
    """The changelog read as a table: last record per key wins, tombstones delete."""
    return cl.current_table(_changes(spark, table_dir, dedupe=False))


CURRENT_PRODUCTS_SQL = f"""WITH {CHANGES_CTE},
last AS (SELECT * FROM changes QUALIFY row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) = 1)
SELECT key, productId, coalesce(tags, []::VARCHAR[]) AS tags, "offset", record_ts
FROM last WHERE NOT tombstone"""


def compact_product_changelog(spark: SparkSession, table_dir: str) -> DataFrame:
    """The changelog compacted to each key's latest record, tombstones kept,
    written as a new log."""
    compacted = cl.latest_per_key(_changes(spark, table_dir, dedupe=False)).select(
        "key", "tombstone", "productId", "tags", "partition", "offset", "record_ts")
    return written(spark, compacted, "compact_product_changelog")


COMPACT_PRODUCT_CHANGELOG_SQL = f"""WITH {CHANGES_CTE}
SELECT key, tombstone, productId, tags, partition, "offset", record_ts FROM changes
QUALIFY row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) = 1"""


def product_version_history(spark: SparkSession, table_dir: str,
                            segment_size: int | None = None) -> DataFrame:
    """Versions with validity intervals [valid_from, valid_to)."""
    return cl.version_history(_changes(spark, table_dir), segment_size)


PRODUCT_VERSION_HISTORY_SQL = f"""WITH {CHANGES_CTE},
iv AS (SELECT *, lead(eff) OVER (PARTITION BY key ORDER BY "offset") AS valid_to FROM versions)
SELECT key, "offset", productId, coalesce(tags, []::VARCHAR[]) AS tags, eff AS valid_from,
       valid_to
FROM iv WHERE NOT tombstone"""


AS_OF_INSTANT = "2026-03-16T03:00:00Z"


def products_as_of_time(spark: SparkSession, table_dir: str,
                        instant: str = AS_OF_INSTANT) -> DataFrame:
    """The product table as it stood at ``instant``."""
    return cl.table_as_of(_changes(spark, table_dir), instant)


PRODUCTS_AS_OF_TIME_SQL = f"""WITH {CHANGES_CTE},
last AS (SELECT * FROM versions WHERE eff <= TIMESTAMPTZ '2026-03-16 03:00:00+00'
         QUALIFY row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) = 1)
SELECT key, productId, coalesce(tags, []::VARCHAR[]) AS tags, "offset" FROM last
WHERE NOT tombstone"""


def key_mismatch_products(spark: SparkSession, table_dir: str) -> DataFrame:
    """Product records whose stored id is missing or differs from the key."""
    return cl.key_mismatches(_changes(spark, table_dir))


KEY_MISMATCH_PRODUCTS_SQL = f"""WITH {CHANGES_CTE}
SELECT key, productId, partition, "offset", record_ts FROM changes
WHERE NOT tombstone AND (productId IS NULL OR productId <> key)"""


def product_tag_changes(spark: SparkSession, table_dir: str,
                        segment_size: int | None = None) -> DataFrame:
    """Per product update, the tags it added and removed."""
    return cl.tag_changes(_changes(spark, table_dir), segment_size)


PRODUCT_TAG_CHANGES_SQL = f"""WITH {CHANGES_CTE},
p AS (SELECT *, lag(CASE WHEN tombstone THEN []::VARCHAR[] ELSE coalesce(tags, []::VARCHAR[]) END)
                  OVER (PARTITION BY key ORDER BY "offset") AS prev_tags FROM changes)
SELECT key, "offset", record_ts,
       list_sort(list_distinct(list_filter(coalesce(tags, []::VARCHAR[]),
                 lambda x: NOT list_contains(coalesce(prev_tags, []::VARCHAR[]), x)))) AS added,
       list_sort(list_distinct(list_filter(coalesce(prev_tags, []::VARCHAR[]),
                 lambda x: NOT list_contains(coalesce(tags, []::VARCHAR[]), x)))) AS removed
FROM p WHERE NOT tombstone"""


def changelog_key_stats(spark: SparkSession, table_dir: str,
                        segment_size: int | None = None) -> DataFrame:
    """Per key: writes, deletes, re-inserts, time range and whether it is live."""
    return cl.key_stats(_changes(spark, table_dir), segment_size)


CHANGELOG_KEY_STATS_SQL = f"""WITH {CHANGES_CTE},
p AS (SELECT *, lag(tombstone) OVER (PARTITION BY key ORDER BY "offset") AS prev_tomb
      FROM changes)
SELECT key, count(*) AS changes, count(*) FILTER (WHERE NOT tombstone) AS updates,
       count(*) FILTER (WHERE tombstone) AS deletes,
       count(*) FILTER (WHERE NOT tombstone AND coalesce(prev_tomb, false)) AS reinserts,
       min(record_ts) AS first_ts, max(record_ts) AS last_ts,
       NOT arg_max(tombstone, "offset") AS live
FROM p GROUP BY key"""


def live_tags(live: DataFrame) -> DataFrame:
    """(key, tag) occurrences of live products, repeats kept."""
    return live.select("key", F.explode("tags").alias("tag"))


def tag_vocabulary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Tags of live products, with product and occurrence counts.

    Two aggregations, both partial on the map side: per (tag, key) occurrence
    counts, then per tag.  A tag on many products is just many small rows.
    """
    per_product = (live_tags(current_products(spark, table_dir))
                   .groupBy("tag", "key").agg(F.count(F.lit(1)).alias("n")))
    return per_product.groupBy("tag").agg(F.count(F.lit(1)).alias("products"),
                                          F.sum("n").alias("occurrences"))


_CURRENT_CTE = f"""{CHANGES_CTE},
cur AS (SELECT key, coalesce(tags, []::VARCHAR[]) AS tags FROM (
          SELECT * FROM changes
          QUALIFY row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) = 1)
        WHERE NOT tombstone),
kt AS (SELECT key, unnest(tags) AS tag FROM cur)"""

TAG_VOCABULARY_SQL = f"""WITH {_CURRENT_CTE}
SELECT tag, count(DISTINCT key) AS products, count(*) AS occurrences FROM kt GROUP BY tag"""


def tag_index_rows(live: DataFrame) -> DataFrame:
    """The inverted index as (tag, product_key) rows, one per live product
    carrying the tag: the scalable stored form."""
    return live_tags(live).select("tag", F.col("key").alias("product_key")).distinct()


def product_tag_index(spark: SparkSession, table_dir: str) -> DataFrame:
    """Inverted index: each tag with the sorted keys of live products carrying it.

    The index is written as (tag, product_key) rows clustered by tag; the
    returned view folds each tag's rows into one sorted list.
    """
    rows = tag_index_rows(current_products(spark, table_dir))
    path = new_work_dir(spark, "product_tag_index")
    write_table(rows.repartition("tag").sortWithinPartitions("tag", "product_key"), path)
    stored = spark.read.parquet(path)
    return stored.groupBy("tag").agg(
        F.array_sort(F.collect_list("product_key")).alias("product_keys"))


def product_tag_index_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """The inverted index as it is stored: one row per tag and live product, so
    no row grows with the products of a tag."""
    rows = tag_index_rows(current_products(spark, table_dir)).where("tag is not null")
    return written(spark, rows.repartition("tag", "product_key").sortWithinPartitions("tag", "product_key"),
                   "product_tag_index_rows")


PRODUCT_TAG_INDEX_ROWS_SQL = f"""WITH {_CURRENT_CTE}
SELECT DISTINCT tag, key AS product_key FROM kt WHERE tag IS NOT NULL"""

PRODUCT_TAG_INDEX_SQL = f"""WITH {_CURRENT_CTE}
SELECT tag, list_sort(list(DISTINCT key)) AS product_keys FROM kt GROUP BY tag"""


def merge_into_published(spark: SparkSession, folder: str, changes: DataFrame) -> DataFrame:
    """Merge ``changes`` into the published catalog at ``folder``, whose readers
    see the new rows from then on, and return it."""
    schema = TABLE_SCHEMAS["product_catalog"]
    merged = cl.merge_into_catalog(read_published(spark, folder, schema), changes)
    replace_parts(spark, folder, merged.select(*schema.fieldNames()))
    return read_published(spark, folder, schema)


def merge_product_changes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Upsert the changelog into the earlier catalog load; a second merge of
    the same changes into the result leaves it unchanged."""
    catalog = read_table(spark, table_dir, "product_catalog")
    changes = _changes(spark, table_dir, dedupe=False)
    table = new_work_dir(spark, "merge_product_changes")
    replace_parts(spark, table, catalog)
    return merge_into_published(spark, table, changes)


MERGE_PRODUCT_CHANGES_SQL = f"""WITH {CHANGES_CTE},
last AS (SELECT * FROM changes
         QUALIFY row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) = 1),
m AS (SELECT coalesce(c.key, l.key) AS key, c.product_id AS c_pid, c.tags AS c_tags,
             c.last_offset, c.updated_at, l.tombstone, l.productId, l.tags AS l_tags,
             l."offset" AS l_off, l.record_ts,
             l."offset" IS NOT NULL AND (c.last_offset IS NULL OR l."offset" > c.last_offset)
               AS changed
      FROM product_catalog c FULL OUTER JOIN last l ON c.key = l.key)
SELECT key,
       CASE WHEN changed THEN productId ELSE c_pid END AS product_id,
       CASE WHEN changed THEN coalesce(l_tags, []::VARCHAR[]) ELSE c_tags END AS tags,
       CASE WHEN changed THEN l_off ELSE last_offset END AS last_offset,
       CASE WHEN changed THEN record_ts ELSE updated_at END AS updated_at
FROM m WHERE NOT changed OR NOT tombstone"""


def catalog_records(catalog: DataFrame, live: DataFrame) -> DataFrame:
    """Keyed wire records (key, value, change) that bring the live products into
    line with a catalog; a deletion has no value."""
    changes = cl.catalog_changes(catalog, live)
    value = F.when(F.col("change") != "delete",
                   encode_record(PRODUCT_SCHEMA_ID, [("productId", "string"), ("tags", "array<string>")]))
    return changes.select(F.col("key").cast("binary").alias("key"), value.alias("value"), "change")


def publish_catalog_changes(spark: SparkSession, table_dir: str) -> DataFrame:
    """The catalog published to the product changelog: only the records that
    differ from the live products, written as a keyed log."""
    live = cl.current_table(_changes(spark, table_dir, dedupe=False))
    records = catalog_records(read_table(spark, table_dir, "product_catalog"), live)
    return written(spark, records, "publish_catalog_changes")
