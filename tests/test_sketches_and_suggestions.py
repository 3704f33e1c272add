"""Sketch jobs against exact counts, and tag suggestions against held-out tags."""

import pytest
from pyspark.sql import functions as F

from tagstream.operators import changelog as cl
from tagstream.operators import enrich as en
from tagstream.plans import enrichment, graphs
from tagstream.plans.common import product_log, session_log


@pytest.fixture(scope="module")
def lookups(spark, sf_mid):
    return en.lookup_rows(session_log(spark, sf_mid), keep_unkeyed=True).cache()


def test_distinct_sessions_estimate_within_bounds(spark, sf_mid, lookups):
    exact = {r[0]: r[1] for r in lookups.where(F.col("key").isNotNull())
             .groupBy("key").agg(F.countDistinct("sessionId")).collect()}
    est = {r.product_id: r.sessions_estimate for r in
           enrichment.approx_distinct_sessions_per_product(spark, sf_mid).collect()}
    assert set(est) == set(exact)
    errs = [abs(est[k] - n) for k, n in exact.items()]
    assert all(e <= max(0.10 * n, 2) for e, n in zip(errs, exact.values()))
    tight = sum(e <= max(0.05 * n, 1) for e, n in zip(errs, exact.values()))
    assert tight >= 0.99 * len(exact)


def test_quantiles_within_rank_error(spark, sf_mid, lookups):
    counts = sorted(r[1] for r in lookups.groupBy("sessionId").count().collect())
    n = len(counts)
    for r in enrichment.approx_lookups_per_session_quantiles(spark, sf_mid).collect():
        v, q = r.lookups, r.quantile
        assert v in counts
        assert sum(c < v for c in counts) <= (q + 0.01) * n
        assert sum(c <= v for c in counts) >= (q - 0.01) * n


def test_heavy_hitters_within_band(spark, sf_mid, lookups):
    exact = {r[0]: r[1] for r in lookups.where(F.col("key").isNotNull())
             .groupBy("key").count().collect()}
    total = sum(exact.values())
    got = {r.product_id: r.est_lookups
           for r in enrichment.heavy_hitter_products(spark, sf_mid).collect()}
    assert {k for k, c in exact.items() if c >= 0.005 * total} <= set(got)
    assert all(exact[k] >= 0.004 * total for k in got)
    assert all(abs(got[k] - exact[k]) <= 0.001 * total for k in got)


def test_suggestions_recover_held_out_tags(spark, sf_mid):
    live = cl.current_table(cl.change_records(product_log(spark, sf_mid), dedupe=False))
    tagged = live.where(F.size("tags") > 0)
    # Hide the tags of one product in five (made-up masking for the test).
    held = tagged.where(F.pmod(F.xxhash64("key"), F.lit(5)) == 0)
    masked = tagged.join(held.select("key"), "key", "left_anti").unionByName(
        held.withColumn("tags", F.array().cast("array<string>")))
    sp = graphs.session_products(spark, sf_mid)
    top1 = graphs.suggest_tags(masked, sp, top=1)
    truth = held.select("key", F.explode(F.array_distinct("tags")).alias("true_tag"))
    scored = top1.join(truth, "key", "left").groupBy("key").agg(
        F.max(F.coalesce(F.col("tag") == F.col("true_tag"), F.lit(False))).alias("hit"))
    hits = scored.agg(F.avg(F.col("hit").cast("double"))).first()[0]
    # Baseline: always suggest the most common tag among the visible products.
    common = (masked.select(F.explode(F.array_distinct("tags")).alias("t")).groupBy("t")
              .count().orderBy(F.desc("count")).first()[0])
    base = (truth.groupBy("key").agg(F.max(F.col("true_tag") == common).alias("h"))
            .join(scored.select("key"), "key")
            .agg(F.avg(F.col("h").cast("double"))).first()[0])
    assert scored.count() == held.count()
    # Co-lookups in these tables carry little tag signal, so the blend must at
    # least match always suggesting the most common tag.
    assert hits >= base, (hits, base)


def test_suggestions_follow_planted_co_lookups(spark):
    # Made up for the test: untagged u1 is looked up with red products, u2 with
    # blue ones; "common" is the most frequent tag overall.
    live = spark.createDataFrame(
        [("r1", ["red", "common"]), ("r2", ["red"]), ("b1", ["blue"]),
         ("b2", ["blue", "common"]), ("c1", ["common"]), ("c2", ["common"]),
         ("u1", []), ("u2", []), ("u3", [])], "key string, tags array<string>")
    sp = spark.createDataFrame(
        [(f"s{i}", p) for i in range(6) for p in ("u1", "r1", "r2")]
        + [(f"t{i}", p) for i in range(6) for p in ("u2", "b1", "b2")],
        "session_id string, product_id string")
    got = {(r.key, r.rank): r.tag for r in graphs.suggest_tags(live, sp, top=2).collect()}
    assert got[("u1", 1)] == "red" and got[("u2", 1)] == "blue"
    assert got[("u3", 1)] == "common"


@pytest.mark.parametrize("threshold", [1, 3])
def test_similar_products_hot_tag_path(spark, data_dir, threshold):
    import os
    from compare import assert_same
    for folder in ("sf0.001", "odd"):
        d = os.path.join(data_dir, folder)
        assert_same(graphs.similar_products_by_tags(spark, d, hot_threshold=threshold), d,
                    graphs.SIMILAR_PRODUCTS_BY_TAGS_SQL)
