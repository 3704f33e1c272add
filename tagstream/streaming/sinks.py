"""Streaming sinks and how to read them back.

* Append sinks are Parquet folders written by Spark's file sink, which commits
  each micro-batch exactly once through its own log.
* Upsert logs serve aggregations and tables kept up to date in update mode:
  each micro-batch writes its changed rows to a folder of its own, replacing
  that folder if the batch is replayed after a crash, so a replay is idempotent.
  Now and then the latest row per key is compacted into a table; readers take
  it and the batches since.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

BATCH_ID = "batch_id"
#: Batches after which an upsert log is compacted.
COMPACT_EVERY = 20


def append_to_folder(stream: DataFrame, path: str, checkpoint: str,
                     query_name: str | None = None) -> DataStreamWriter:
    """A file sink writing the stream's rows as Parquet under ``path``."""
    w = (stream.writeStream.format("parquet").outputMode("append")
         .option("path", path).option("checkpointLocation", checkpoint))
    return w.queryName(query_name) if query_name else w


def to_kafka(stream: DataFrame, topic: str, checkpoint: str,
             options: dict[str, str] | None = None,
             wait_for_all_replicas: bool = False) -> DataStreamWriter:
    """A Kafka sink for a stream of ``key``/``value`` bytes (at-least-once).

    ``wait_for_all_replicas`` sets ``acks=all`` on the producer, so a write
    counts only once every in-sync replica has it.
    """
    w = (stream.select("key", "value").writeStream.format("kafka")
         .option("topic", topic).option("checkpointLocation", checkpoint))
    for k, v in (options or {}).items():
        w = w.option(k, v)
    if wait_for_all_replicas:
        w = w.option("kafka.acks", "all")
    return w


def upsert_log_writer(path: str, keys: Sequence[str], order: Sequence[str] = (BATCH_ID,),
                      compact_every: int = COMPACT_EVERY):
    """``foreachBatch`` function writing each batch's rows to its own folder.

    Every ``compact_every`` batches the latest row per key is written as well,
    and readers start from there, so neither they nor the writer ever rank more
    than the table and ``compact_every`` batches.  A batch replayed after a
    crash rewrites only what an earlier attempt of the same batch wrote.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/changes/{BATCH_ID}={batch_id}")
        if (batch_id + 1) % compact_every == 0:
            latest = _latest(batch.sparkSession, path, keys, order, before=batch_id + 1)
            latest.write.mode("overwrite").parquet(f"{path}/tables/upto={batch_id}")
    return write


def upsert_to_log(stream: DataFrame, path: str, checkpoint: str, keys: Sequence[str],
                  output_mode: str = "update") -> DataStreamWriter:
    return (stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", checkpoint)
            .foreachBatch(upsert_log_writer(path, keys)))


def _latest(spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str],
            before: int | None = None) -> DataFrame:
    """The latest row per key, with its batch, from the newest compacted table
    and the batches since."""
    rows = spark.read.parquet(f"{path}/changes")
    before = F.lit(before if before is not None else 1 << 62)
    rows = rows.where(F.col(BATCH_ID) < before)
    try:
        tables = spark.read.parquet(f"{path}/tables")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        newest = tables.where(F.col("upto") < before - 1).agg(F.max("upto")).first()[0]
        if newest is not None:
            rows = rows.where(F.col(BATCH_ID) > newest).unionByName(tables.where(F.col("upto") == newest).drop("upto"))
    packed = F.struct(*[c for c in rows.columns if c not in keys])
    return rows.groupBy(*keys).agg(F.max_by(packed, F.struct(*order)).alias("_row")).select(*keys, "_row.*")


def read_upsert_log(spark: SparkSession, path: str, keys: Sequence[str],
                    order: Sequence[str] = (BATCH_ID,)) -> DataFrame:
    """The latest row per key of an upsert log (latest by ``order``)."""
    return _latest(spark, path, keys, order).drop(BATCH_ID)


def read_upsert_log_before(spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str],
                           batch_id: int, schema: T.StructType) -> DataFrame:
    """The latest row per key as the batches before ``batch_id`` left it; no rows
    for a log that does not exist yet."""
    try:
        return _latest(spark, path, keys, order, before=batch_id).select(*schema.fieldNames())
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def batches_to_folder(path: str) -> Callable[[DataFrame, int], None]:
    """Write each batch to a folder of its own, which a repeated batch replaces."""
    def write(rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH_ID}={batch_id}")
    return write


def batches_to_kafka(topic: str, options: dict[str, str]) -> Callable[[DataFrame, int], None]:
    """Send each batch's ``key`` and ``value`` to a topic; a repeated batch is sent again."""
    def write(rows: DataFrame, batch_id: int) -> None:
        rows.select("key", "value").write.format("kafka").options(**options).option("topic", topic).save()
    return write


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def start_query(writer: DataStreamWriter, spark: SparkSession | None = None,
                state_partitions: int | None = None) -> StreamingQuery:
    """Start ``writer``; with ``state_partitions`` the query's stateful
    operators get that many partitions.

    A stateful query keeps the partition count it starts with for the life of
    its checkpoint, taken from ``spark.sql.shuffle.partitions`` at start.  The
    setting is applied only while the query starts (the query keeps its own
    copy of the session settings) and restored afterwards; a restart from an
    existing checkpoint keeps the recorded count whatever is passed.
    """
    if spark is None or state_partitions is None:
        return writer.start()
    previous = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, previous)


def default_state_partitions(spark: SparkSession) -> int:
    """One state partition per core of the cluster."""
    return max(1, spark.sparkContext.defaultParallelism)


def run_to_completion(writer: DataStreamWriter, timeout_seconds: float | None = None,
                      spark: SparkSession | None = None,
                      state_partitions: int | None = None) -> StreamingQuery:
    """Process everything available now, then stop (``availableNow``)."""
    q = start_query(writer.trigger(availableNow=True), spark, state_partitions)
    q.awaitTermination(timeout_seconds)
    if q.isActive:
        q.stop()
    if q.exception() is not None:
        raise q.exception()
    return q
