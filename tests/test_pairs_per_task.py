"""Pairs within groups are dealt to tasks by their number."""

from pyspark.sql import functions as F

from tagstream.operators import pairs


def test_more_pairs_make_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(pairs, "PAIRS_PER_TASK", 500)
    members = spark.range(480).select((F.col("id") % 8).alias("g"), F.col("id").alias("i"))
    made = pairs.pairs_within_groups(members, "g", "i", 10).groupBy(F.spark_partition_id().alias("task")).count()
    counts = [r["count"] for r in made.collect()]
    assert sum(counts) == 8 * 60 * 59 // 2
    assert len(counts) > 20 and max(counts) < 5 * 500
