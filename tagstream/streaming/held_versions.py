"""Stream-table enrichment with the newest product versions held in a table.

Session lookups and product changes arrive as two streams, reduced to lean rows
and read together.  Every micro-batch is enriched by the time-bucketed as-of
join: the batch's own changes are versions from their effective time on, and the
version held from earlier batches applies before them.  So a hot product's
lookups are spread over tasks by hour, and no product is one task or one Python
call.  A lookup that arrives late sees the newest version received so far, and a
product change never revises earlier output.

The held table has one row per written key, deletions included, and no expiry.
It is an upsert log beside the query's checkpoint: a batch reads what the
batches before it left, so a batch that is run again after a crash gives the
same rows and replaces its own output.  A change at or below the held offset has
been applied already and is ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from tagstream.operators import enrich as en
from tagstream.operators.changelog import with_effective_time
from tagstream.session import new_work_dir
from tagstream.sources.tables import distinct_positions
from tagstream.streaming import sinks

KIND_CHANGE, KIND_LOOKUP = 0, 1

_TAGS = T.ArrayType(T.StringType())

HELD_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("offset", T.LongType()),
    T.StructField("tombstone", T.BooleanType()),
    T.StructField("tags", _TAGS),
    T.StructField("effective_ts", T.TimestampType()),
])

OUTPUT_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("sessionId", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("productId", T.StringType()),
    T.StructField("tags", _TAGS),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("record_ts", T.TimestampType()),
])

_CHANGE_COLUMNS = ["key", "tombstone", "tags", "partition", "offset", "record_ts"]
_LOOKUP_COLUMNS = ["key", "sessionId", "timestamp", "partition", "offset", "record_ts"]
#: Held versions apply before anything in the batch.
_BEFORE_ALL = "0001-01-02 00:00:00"


def both_sides(lookups: DataFrame, changes: DataFrame) -> DataFrame:
    """Lookups and product changes as rows of one stream."""
    return (changes.select(F.lit(KIND_CHANGE).alias("kind"), *_CHANGE_COLUMNS)
            .unionByName(lookups.select(F.lit(KIND_LOOKUP).alias("kind"), *_LOOKUP_COLUMNS),
                         allowMissingColumns=True))


def batch_versions(rows: DataFrame, held: DataFrame) -> DataFrame:
    """The versions that count for a batch: (key, offset, tombstone, tags,
    effective_ts, is_held), the held ones of its keys and its own new changes."""
    changes = distinct_positions(rows.where(F.col("kind") == KIND_CHANGE).select(*_CHANGE_COLUMNS))
    held = held.join(rows.select("key").distinct(), "key", "left_semi").select(
        "key", "tombstone", "tags", F.lit(None).cast("int").alias("partition"), "offset",
        F.col("effective_ts").alias("record_ts"), F.lit(True).alias("is_held"))
    new = (changes.join(held.select("key", F.col("offset").alias("_last")), "key", "left")
           .where(F.col("_last").isNull() | (F.col("offset") > F.col("_last"))).drop("_last")
           .withColumn("is_held", F.lit(False)))
    return with_effective_time(new.unionByName(held)).select(*HELD_SCHEMA.fieldNames(), "is_held")


def enrich_batch(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """The batch's lookups with the tags of the version each of them sees."""
    lookups = distinct_positions(rows.where(F.col("kind") == KIND_LOOKUP).select(*_LOOKUP_COLUMNS))
    start = F.to_timestamp(F.lit(_BEFORE_ALL))
    seen = versions.withColumn("effective_ts", F.when(F.col("is_held"), start).otherwise(F.col("effective_ts")))
    return en.enrich_asof(lookups, None, versions=seen.drop("is_held"))


def batch_writer(spark: SparkSession, versions_path: str, write_output: Callable[[DataFrame, int], None]):
    """``foreachBatch`` body: enrich a batch, hand the rows to ``write_output``
    and hold the newest version of every key that the batch changed.

    The batch is written once first, as the join reads it more than once; the
    joins then run in ``spark``, which re-plans them from measured sizes (a
    streaming session does not)."""
    work = new_work_dir(spark, "enrich-batch")
    hold = sinks.upsert_log_writer(versions_path, ["key"], ["offset"])

    def once(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{work}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work}/{name}")

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = once(batch, "rows")
        held = sinks.read_upsert_log_before(spark, versions_path, ["key"], ["offset"], batch_id, HELD_SCHEMA)
        versions = once(batch_versions(rows, held), "versions")
        write_output(enrich_batch(rows, versions), batch_id)
        newest = F.max_by(F.struct(*HELD_SCHEMA.fieldNames()[1:]), "offset").alias("v")
        hold(versions.where(~F.col("is_held")).groupBy("key").agg(newest).select("key", "v.*"), batch_id)
    return write


def enrich_stream(spark: SparkSession, lookups: DataFrame, changes: DataFrame, checkpoint: str,
                  write_output: Callable[[DataFrame, int], None]) -> DataStreamWriter:
    """Enrich a lookup stream against a change stream.

    ``lookups``: key, sessionId, timestamp, partition, offset, record_ts.
    ``changes``: key, tombstone, tags (null read as []), partition, offset,
    record_ts.  ``write_output`` gets each batch's rows (``OUTPUT_SCHEMA``).
    Progress and held versions lie under ``checkpoint``.
    """
    return (both_sides(lookups, changes).writeStream.option("checkpointLocation", f"{checkpoint}/progress")
            .foreachBatch(batch_writer(spark, f"{checkpoint}/versions", write_output)))
