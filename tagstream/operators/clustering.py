"""Segments of sparse profiles by k-means, with no profile matrix anywhere.

Profiles are rows (id, feature, weight) of any number of ids and features, each
id's weights of length 1.  Centres are rows too, one per feature with its weight
in every segment, so a step is a join on the feature and an aggregate per id; a
very common feature or a very long profile is many rows, never one task's.

The starting centres are the heaviest features themselves, which lie at right
angles.  Steps go on until few ids are nearer to the mean of another segment,
which also is what the result then keeps to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.plans.common import written

#: Share of ids that may still be nearer to another segment's centre.
MOVING = 0.005


def unit_profiles(counts: DataFrame, key: str, feature: str, count: str) -> DataFrame:
    """(id, feature, weight) of length 1 per id from positive counts."""
    length = counts.groupBy(key).agg(F.sqrt(F.sum(F.col(count).cast("double") ** 2)).alias("_length"))
    return counts.join(length, key).select(F.col(key).alias("id"), F.col(feature).alias("feature"),
                                           (F.col(count) / F.col("_length")).alias("weight"))


def first_centres(profiles: DataFrame, k: int) -> DataFrame:
    """The ``k`` heaviest features as centres: (feature, centre array of k)."""
    heaviest = profiles.groupBy("feature").agg(F.sum("weight").alias("w")).orderBy(F.desc("w"), "feature").limit(k)
    names = [r.feature for r in heaviest.collect()]
    rows = [(name, [float(i == j) for j in range(k)]) for i, name in enumerate(names)]
    return profiles.sparkSession.createDataFrame(rows, "feature string, centre array<double>")


def nearest(profiles: DataFrame, centres: DataFrame, k: int) -> DataFrame:
    """(id, segment): the nearest centre, the lower segment on a tie.

    Squared distance is 1 + |centre|^2 - 2 * (profile . centre); segments that
    have no centre (all zero) take no ids.
    """
    squares = centres.agg(*[F.sum(F.col("centre")[j] ** 2) for j in range(k)]).first()
    along = [F.sum(F.col("weight") * F.coalesce(F.col("centre")[j], F.lit(0.0))) for j in range(k)]
    distances = F.array(*[F.lit(squares[j]) - 2 * along[j] if squares[j] else F.lit(float("inf")) for j in range(k)])
    return (profiles.join(centres, "feature", "left").groupBy("id").agg(distances.alias("_d"))
            .select("id", (F.array_position("_d", F.array_min("_d")) - 1).cast("int").alias("segment")))


def segment_means(profiles: DataFrame, segments: DataFrame, k: int) -> DataFrame:
    """Each segment's mean profile, as (feature, centre)."""
    sizes = {r.segment: r["count"] for r in segments.groupBy("segment").count().collect()}
    mean = [F.sum(F.when(F.col("segment") == j, F.col("weight")).otherwise(0.0)) / sizes.get(j, 1) for j in range(k)]
    return profiles.join(segments, "id").groupBy("feature").agg(F.array(*mean).alias("centre"))


def segment_profiles(spark: SparkSession, profiles: DataFrame, k: int,
                     moving: float = MOVING) -> tuple[DataFrame, DataFrame]:
    """(id, segment) for every id, and the segments' centres (feature, centre).

    At most a share ``moving`` of the ids is nearer to another centre than to its
    own.  Fewer than ``k`` features give fewer segments; no profiles give no rows.
    """
    profiles = written(spark, profiles, "profiles")
    segments = written(spark, nearest(profiles, first_centres(profiles, k), k), "segments")
    while True:
        centres = written(spark, segment_means(profiles, segments, k), "centres")
        closer = written(spark, nearest(profiles, centres, k), "segments")
        moved = F.count_if(F.col("a.segment") != F.col("b.segment"))
        movers, ids = segments.alias("a").join(closer.alias("b"), "id").agg(moved, F.count("*")).first()
        if movers <= moving * ids:
            return segments, centres
        segments = closer
