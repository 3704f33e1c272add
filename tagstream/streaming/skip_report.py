"""How many records of each log partition a stream had to skip as corrupt.

The report is a small table with one row per log and partition.  Every batch
writes the totals of the batches before it plus its own, so the report is up to
date after each batch, goes on after a restart and counts a repeated batch once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from tagstream.sources import frames as fr
from tagstream.sources.tables import LogSource
from tagstream.streaming import sinks

REPORT = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("records", T.LongType()),
    T.StructField("skipped", T.LongType()),
    T.StructField("last_skipped_offset", T.LongType()),
])
KEYS = ["topic", "partition"]


def skip_counts(decoded: DataFrame, topic: str) -> DataFrame:
    """The report's rows for decoded records of one log."""
    corrupt = F.col("status").isin(*fr.CORRUPT_REASONS)
    return decoded.groupBy(F.lit(topic).alias("topic"), "partition").agg(
        F.count("*").alias("records"), F.count_if(corrupt).alias("skipped"),
        F.max(F.when(corrupt, F.col("offset"))).alias("last_skipped_offset"))


def report_writer(spark: SparkSession, topic: str, load_schemas: Callable[[], dict[int, list]], path: str):
    """``foreachBatch`` body: count a batch into the report of ``topic`` under ``path``."""
    folder = f"{path}/{topic}"
    hold = sinks.upsert_log_writer(folder, KEYS)

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = skip_counts(fr.decode_frames(batch, load_schemas(), fields=[], log_skips=topic), topic)
        before = sinks.read_upsert_log_before(spark, folder, KEYS, [sinks.BATCH_ID], batch_id, REPORT)
        totals = before.unionByName(counts).groupBy(*KEYS).agg(
            F.sum("records").alias("records"), F.sum("skipped").alias("skipped"),
            F.max("last_skipped_offset").alias("last_skipped_offset"))
        hold(totals, batch_id)
    return write


def report_stream(spark: SparkSession, frames: LogSource, table: str, topic: str,
                  load_schemas: Callable[[], dict[int, list]], path: str, checkpoint: str) -> DataStreamWriter:
    """Keep the report of one wire log (``table`` names its shape) while it grows."""
    return (frames.stream(spark, table).writeStream.option("checkpointLocation", f"{checkpoint}/{topic}")
            .foreachBatch(report_writer(spark, topic, load_schemas, path)))


def read_report(spark: SparkSession, path: str, topics: list[str]) -> DataFrame:
    """The report as the last finished batch of each log left it."""
    report = spark.createDataFrame([], REPORT)
    for topic in topics:
        report = report.unionByName(sinks.read_upsert_log_before(
            spark, f"{path}/{topic}", KEYS, [sinks.BATCH_ID], 1 << 62, REPORT))
    return report
