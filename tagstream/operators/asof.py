"""Point-in-time (as-of) join of events to a versioned table, without hot-key tasks.

Each event sees, among the versions of its key whose effective time is at or
before the event's time, the one with the highest version order (offset); a
version wins a tie with an event.  Spark has no as-of join, and the obvious
forms both fail at scale:

* an equi-join on key with a range condition compares every event with every
  version of its key (quadratic for a key with many versions), and
* a union of events and versions with one window per key puts all of a hot
  key's events into one task.

Here the window is partitioned by ``(key, time bucket)`` instead.  Every
bucket that holds events needs the version in force when the bucket starts;
that *seed* is the last version of the nearest earlier bucket that has
versions, found by a small as-of pass at bucket grain (one row per key and
bucket, bounded by the time span, not by the data volume).  The main pass
sorts each ``(key, bucket)`` group by time (seed first, versions before events
at equal times) and carries the last version forward.  Work is one shuffle of
events plus versions and an ``O(n log n)`` sort per bucket; nothing is
broadcast and no pairs are formed.

Both inputs are read twice, so callers pass written or cheap ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600

_B, _T, _KIND, _ORD, _V = "_bucket", "_time", "_kind", "_order", "_version"


def _bucket(ts: str, bucket_seconds: int):
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def asof_join(events: DataFrame, versions: DataFrame, version_cols: list[str], *,
              key: str = "key", event_time: str = "record_ts",
              version_time: str = "effective_ts", version_order: str = "offset",
              out: str = "seen", bucket_seconds: int | None = None) -> DataFrame:
    """Add ``out`` to every event: a struct of ``version_order`` and
    ``version_cols`` of the version in force at the event's time, or null when
    the key has no version by then.

    ``versions`` must hold every change of each key, deletions included (as a
    column in ``version_cols``), with a non-decreasing ``version_time`` in
    ``version_order``.  Events keep all their columns; rows are neither added
    nor removed.
    """
    bucket_seconds = bucket_seconds or DEFAULT_BUCKET_SECONDS
    packed = F.struct(F.col(version_order).alias(version_order),
                      *[F.col(c).alias(c) for c in version_cols])
    v = versions.select(
        F.col(key).alias(key), _bucket(version_time, bucket_seconds).alias(_B),
        F.col(version_time).alias(_T), F.lit(0).alias(_KIND),
        F.col(version_order).alias(_ORD), packed.alias(_V))
    v_type = v.schema[_V].dataType

    # Seeds: the last version of the nearest earlier bucket, per event bucket.
    last_in_bucket = v.groupBy(key, _B).agg(F.max_by(F.col(_V), F.col(_ORD)).alias(_V))
    event_buckets = events.select(F.col(key), _bucket(event_time, bucket_seconds).alias(_B)).distinct()
    marks = (last_in_bucket.withColumn(_KIND, F.lit(1))
             .unionByName(event_buckets.withColumn(_KIND, F.lit(0))
                          .withColumn(_V, F.lit(None).cast(v_type))))
    carried = F.last(_V, ignorenulls=True).over(
        Window.partitionBy(key).orderBy(_B, _KIND)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    seeds = (marks.withColumn("_seed", carried).where((F.col(_KIND) == 0) & F.col("_seed").isNotNull())
             .select(F.col(key), F.col(_B), F.lit(None).cast("timestamp").alias(_T),
                     F.lit(0).alias(_KIND), F.lit(None).cast("long").alias(_ORD),
                     F.col("_seed").alias(_V)))

    e = events.select("*", _bucket(event_time, bucket_seconds).alias(_B),
                      F.col(event_time).alias(_T), F.lit(1).alias(_KIND),
                      F.lit(None).cast("long").alias(_ORD), F.lit(None).cast(v_type).alias(_V))
    rows = e.unionByName(v, allowMissingColumns=True).unionByName(seeds, allowMissingColumns=True)
    in_force = F.last(_V, ignorenulls=True).over(
        Window.partitionBy(key, _B)
        .orderBy(F.col(_T).asc_nulls_first(), F.col(_KIND), F.col(_ORD).asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.withColumn(out, in_force).where(F.col(_KIND) == 1)
            .drop(_B, _T, _KIND, _ORD, _V))
