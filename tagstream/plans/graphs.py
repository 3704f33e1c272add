"""Jobs over relations between products, sessions and customers: products
looked up together, products with similar tags, identities linked through
shared sessions, and tags suggested for untagged products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagstream.functions import metadata as md
from tagstream.operators import changelog as cl
from tagstream.operators import enrich as en
from tagstream.operators.alike_sets import most_alike
from tagstream.operators.components import connected_components
from tagstream.operators.pairs import DEFAULT_BLOCK_SIZE, pairs_within_groups
from tagstream.plans.common import product_log, session_log, written
from tagstream.plans.sql_fragments import LOOKUPS_CTE, SESSION_RECORDS_CTE, cascade_sql


def session_products(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct (session_id, product_id) of keyed lookups, empty session ids skipped."""
    rows = en.lookup_rows(session_log(spark, table_dir))
    return (rows.where(F.col("sessionId") != "")
            .select(F.col("sessionId").alias("session_id"), F.col("key").alias("product_id"))
            .distinct())


def product_co_lookups(spark: SparkSession, table_dir: str, min_sessions: int = 2,
                       block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Pairs of products looked up in the same session, with the number of
    sessions holding both, for pairs held by at least ``min_sessions``.

    A product in fewer than ``min_sessions`` sessions cannot be in such a pair,
    so it is removed before pairs are formed (exact pruning); large sessions
    are split over many tasks.
    """
    # Read twice (pruning and pairing): written once.
    sp = written(spark, session_products(spark, table_dir), "session_products")
    frequent = (sp.groupBy("product_id").agg(F.count(F.lit(1)).alias("_s"))
                .where(F.col("_s") >= min_sessions).select("product_id"))
    sp = sp.join(frequent, "product_id", "left_semi")
    pairs = pairs_within_groups(sp, "session_id", "product_id", block_size)
    return (pairs.groupBy(F.col("a").alias("product_a"), F.col("b").alias("product_b"))
            .agg(F.count(F.lit(1)).alias("sessions"))
            .where(F.col("sessions") >= min_sessions))


PRODUCT_CO_LOOKUPS_SQL = f"""WITH {LOOKUPS_CTE},
sp AS (SELECT DISTINCT session_id, product_id FROM lookups
       WHERE product_id IS NOT NULL AND session_id <> '')
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS sessions
FROM sp a JOIN sp b ON a.session_id = b.session_id AND a.product_id < b.product_id
GROUP BY ALL HAVING count(*) >= 2"""


HOT_TAG_SETS = 16_384


def similar_products(spark: SparkSession, live: DataFrame, top: int = 5,
                     hot_threshold: int = HOT_TAG_SETS) -> DataFrame:
    """For each product with tags, the ``top`` other products with the highest
    Jaccard similarity of distinct tag sets (ties by key), from a table of
    ``key, tags``.

    Products with one tag set have the same similar products, but for
    themselves, so each distinct set is compared once.  Of a set's products only
    the ``top + 1`` smallest keys can rank (the +1 covers the product itself),
    and only those of the ``top + 1`` best sets.  A tag in more than
    ``hot_threshold`` sets is work for several tasks.
    """
    products = written(spark, live.select("key", F.array_sort(F.array_distinct("tags")).alias("tags"))
                       .where(F.size("tags") > 0), "tagged-products")
    place = F.row_number().over(Window.partitionBy("tags").orderBy("key"))
    sets = written(spark, products.withColumn("_r", place).where(F.col("_r") <= top + 1)
                   .groupBy(F.col("tags").alias("items")).agg(F.array_sort(F.collect_list("key")).alias("keys"))
                   .select(F.col("keys")[0].alias("id"), "items", "keys"), "tag-sets")
    alike = most_alike(sets.select("id", "items"), top + 1, hot_threshold)
    # Best first: by falling similarity, then by key.
    others = (alike.join(sets.select(F.col("id").alias("b"), F.explode("keys").alias("other_key")), "b")
              .groupBy(F.col("a").alias("id"))
              .agg(F.array_sort(F.collect_list(F.struct((-F.col("jaccard")).alias("distance"), "other_key"))).alias("others")))
    ranked = (products.join(sets.join(others, "id").select(F.col("items").alias("tags"), F.slice(
                  "others", 1, top + 1).alias("others")), "tags")
              .select("key", F.posexplode(F.slice(F.filter(
                  "others", lambda o: o["other_key"] != F.col("key")), 1, top)).alias("place", "other")))
    return ranked.select("key", (F.col("place") + 1).cast("int").alias("rank"), "other.other_key",
                         (-F.col("other.distance")).alias("jaccard"))


def similar_products_by_tags(spark: SparkSession, table_dir: str, top: int = 5,
                             hot_threshold: int = HOT_TAG_SETS) -> DataFrame:
    """For each live product, the ``top`` other live products whose tag sets
    are most similar (Jaccard), for recommendations."""
    live = cl.current_table(cl.change_records(product_log(spark, table_dir), dedupe=False))
    return similar_products(spark, live, top, hot_threshold)


SIMILAR_PRODUCTS_BY_TAGS_SQL = """WITH changes AS (
  SELECT DISTINCT key, value IS NULL AS tombstone, value.tags AS tags, "offset"
  FROM product_changes WHERE key IS NOT NULL),
cur AS (SELECT key, list_distinct(coalesce(tags, []::VARCHAR[])) AS tags FROM changes
        QUALIFY row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) = 1 AND NOT tombstone),
kt AS (SELECT key, unnest(tags) AS tag FROM cur),
n AS (SELECT key, count(*) AS n FROM kt GROUP BY key),
c AS (SELECT a.key AS a, b.key AS b, count(*) AS c FROM kt a JOIN kt b
      ON a.tag = b.tag AND a.key <> b.key GROUP BY ALL),
j AS (SELECT c.a AS key, c.b AS other_key, c.c / (na.n + nb.n - c.c) AS jaccard
      FROM c JOIN n na ON na.key = c.a JOIN n nb ON nb.key = c.b)
SELECT key, CAST(row_number() OVER (PARTITION BY key ORDER BY jaccard DESC, other_key) AS INTEGER)
         AS rank, other_key, jaccard
FROM j QUALIFY rank <= 5"""


def identity_edges(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct (customer, session) edges: records with a customer id and a
    session id named in the metadata (before any fallback)."""
    log = session_log(spark, table_dir)
    recs = log.where(F.col("value").isNotNull() & F.col("value.customerId").isNotNull()
                     & (F.col("value.customerId") != ""))
    # Copies of a record give the same edge, so distinct edges need no
    # position de-duplication first.
    return (recs.select(F.col("value.customerId").alias("customer"),
                        md.metadata_session_id(F.col("value.metadata")).alias("session"))
            .where(F.col("session").isNotNull()).distinct())


def stitch_sessions_to_customers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Customers and session ids linked through shared sessions, grouped into
    connected components named by their smallest customer id.

    Both kinds of node go into one graph, customers marked to sort first, so
    the smallest node of a component is its smallest customer."""
    edges = identity_edges(spark, table_dir).select(F.concat(F.lit("0"), "customer").alias("a"),
                                                    F.concat(F.lit("1"), "session").alias("b"))
    nodes = connected_components(spark, edges, "stitch_sessions_to_customers")
    kind = F.when(F.col("node").startswith("0"), "customer").otherwise("session")
    return nodes.select(F.substring("node", 2, 1 << 30).alias("node"), kind.alias("kind"),
                        F.substring("component", 2, 1 << 30).alias("component"))


STITCH_SESSIONS_TO_CUSTOMERS_SQL = f"""WITH RECURSIVE {SESSION_RECORDS_CTE},
e AS (SELECT DISTINCT customerId AS c, {cascade_sql('m', 'session_id')} AS s FROM records
      WHERE NOT value_null AND customerId IS NOT NULL AND customerId <> ''),
ed AS (SELECT * FROM e WHERE s IS NOT NULL),
cc AS (SELECT DISTINCT a.c AS x, b.c AS y FROM ed a JOIN ed b ON a.s = b.s),
reach(x, y) AS (SELECT x, y FROM cc UNION SELECT r.x, cc.y FROM reach r JOIN cc ON cc.x = r.y),
comp AS (SELECT x AS c, min(y) AS component FROM reach GROUP BY x)
SELECT c AS node, 'customer' AS kind, component FROM comp
UNION ALL
SELECT s AS node, 'session' AS kind, min(component) AS component
FROM ed JOIN comp USING (c) GROUP BY s"""


def suggest_tags(live: DataFrame, session_products_df: DataFrame, top: int = 3,
                 prior_weight: float = 5.0) -> DataFrame:
    """Suggested tags for live products whose tag list is empty.

    A product's neighbours are the other products looked up in the same
    sessions; each neighbour's distinct live tags vote with the number of
    sessions the two share.  With V the product's total votes and
    w = V / (V + prior_weight), a tag scores
    ``w * votes / V + (1 - w) * share``, where share is the fraction of tagged
    live products carrying it: thin co-lookup evidence leans on how common a
    tag is, strong evidence overrides it, and products never looked up
    together with others still get the most common tags.  The ``top`` tags
    per product are kept (rank 1 is the best; ties by tag).

    ``live``: key, tags.  ``session_products_df``: distinct session_id,
    product_id.
    """
    untagged = live.where(F.size("tags") == 0).select(F.col("key").alias("target"))
    tagged_live = live.where(F.size("tags") > 0)
    tagged = tagged_live.select(F.col("key").alias("product_id"),
                                F.explode(F.array_distinct("tags")).alias("tag"))
    n_tagged = tagged_live.count()
    prior = (tagged.groupBy("tag").agg((F.count(F.lit(1)) / F.lit(max(n_tagged, 1)))
                                       .alias("share")))
    common = [r.tag for r in prior.orderBy(F.desc("share"), F.asc("tag")).limit(top).collect()]

    # Votes for (target, tag): over the target's sessions, how many other
    # products of the session carry the tag.  Targets carry no tags, so this
    # is the per-session tag count, aggregated before the join: a session
    # with many products adds one row per distinct tag, not one per product.
    in_sessions = (session_products_df.join(tagged, "product_id")
                   .groupBy("session_id", "tag").agg(F.count(F.lit(1)).alias("n")))
    targets = session_products_df.join(
        untagged.withColumnRenamed("target", "product_id"), "product_id", "left_semi"
    ).withColumnRenamed("product_id", "target")
    votes = (targets.join(in_sessions, "session_id").groupBy("target", "tag")
             .agg(F.sum("n").alias("votes")))
    fallback = untagged.select("target", F.explode(
        F.array(*[F.lit(t) for t in common]).cast("array<string>")).alias("tag"),
        F.lit(0).cast("long").alias("votes"))
    candidates = (votes.unionByName(fallback).groupBy("target", "tag")
                  .agg(F.sum("votes").alias("votes")))
    per_target = Window.partitionBy("target")
    total = F.sum("votes").over(per_target)
    weight = total / (total + F.lit(prior_weight))
    scored = (candidates.join(prior, "tag")
              .withColumn("score", F.when(total > 0, weight * F.col("votes") / total)
                          .otherwise(F.lit(0.0)) + (F.lit(1.0) - weight) * F.col("share")))
    ranked = scored.withColumn("rank", F.row_number().over(
        per_target.orderBy(F.desc("score"), F.asc("tag"))))
    return (ranked.where(F.col("rank") <= top)
            .select(F.col("target").alias("key"), F.col("rank").cast("int"), "tag",
                    F.col("votes").cast("long"), "score"))


def predict_missing_tags(spark: SparkSession, table_dir: str, top: int = 3) -> DataFrame:
    """Suggested tags for live products with empty tag lists, learned from the
    tags of products looked up in the same sessions."""
    live = cl.current_table(cl.change_records(product_log(spark, table_dir), dedupe=False))
    return suggest_tags(live, session_products(spark, table_dir), top)
