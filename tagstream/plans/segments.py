"""Customers grouped by what they look up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.operators import clustering
from tagstream.operators import enrich as en
from tagstream.operators.changelog import change_records
from tagstream.plans.common import product_log, session_log, written

SEGMENTS = 8


def customer_tag_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """(customerId, tag, lookups): per customer, their enriched lookups carrying the tag."""
    lookups = written(spark, en.lookup_rows(session_log(spark, table_dir), extra=("customerId",)), "lookups")
    versions = written(spark, en.effective_versions(change_records(product_log(spark, table_dir))), "versions")
    seen = en.lookups_with_version(lookups.where("customerId is not null"), None, versions=versions)
    return (seen.where(~F.col("seen.tombstone"))
            .select("customerId", F.explode(F.array_distinct("seen.tags")).alias("tag")).where("tag is not null")
            .groupBy("customerId", "tag").agg(F.count("*").alias("lookups")))


def interest_segments(spark: SparkSession, table_dir: str) -> tuple[DataFrame, DataFrame]:
    """(id, segment) per customer, and (segment, tag, weight) of the written centres."""
    counts = written(spark, customer_tag_counts(spark, table_dir), "customer-tags")
    profiles = clustering.unit_profiles(counts, "customerId", "tag", "lookups")
    segments, centres = clustering.segment_profiles(spark, profiles, SEGMENTS)
    leading = centres.select(F.col("feature").alias("tag"), F.posexplode("centre").alias("segment", "weight"))
    return segments, written(spark, leading.where("weight > 0"), "segment-centres").select("segment", "tag", "weight")


def customer_interest_segments(spark: SparkSession, table_dir: str) -> DataFrame:
    """Customers in eight segments by the product tags they look up.  Customers
    without any tag are left out; the segments' mean profiles are written."""
    return interest_segments(spark, table_dir)[0].select(F.col("id").alias("customerId"), "segment")
