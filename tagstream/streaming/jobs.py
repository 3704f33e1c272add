"""Structured Streaming jobs.

Every job reads its logs with fixed schemas from the earliest record on first
start, keeps its progress (and any state) in its checkpoint folder, and
resumes after the last committed micro-batch on restart.  Sinks commit after
output, so a crash can repeat the last batch's rows but never lose them
(at-least-once, as the landing logs are).

Sources are ``LogSource``s: landing folders of Parquet files in the Kafka
source's column shape, or Kafka topics (``LogSource(fmt="kafka", ...)``, which
needs Spark's Kafka connector on the classpath).  Stateful jobs are started
with ``sinks.start_query`` so their state partition count is chosen, not
inherited from the session's shuffle setting.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryListener

from tagstream.functions.avro import encode_record
from tagstream.functions.timeparts import utc_hour
from tagstream.operators import changelog as cl
from tagstream.operators import enrich as en
from tagstream.operators.lookups import is_lookup_flat
from tagstream.plans.wire import (SESSION_READER, as_product_log, as_session_log,
                                  encode_enriched, resolved_products, resolved_sessions)
from tagstream.schemas import SESSION_SCHEMA_ID
from tagstream.sources import frames as fr
from tagstream.sources.tables import LogSource, flat_session_events
from tagstream.streaming import sinks
from tagstream.streaming.held_versions import OUTPUT_SCHEMA, enrich_stream

log = logging.getLogger(__name__)


def session_log_stream(spark: SparkSession, source: LogSource) -> DataFrame:
    """The decoded session log as flat typed columns (value_null, four fields,
    partition, offset, record_ts); the client timestamp stays opaque text."""
    return flat_session_events(source.stream(spark, "session_events"))


def _corrupt_observed(decoded: DataFrame, name: str) -> DataFrame:
    corrupt = F.col("status").isin(*fr.CORRUPT_REASONS)
    return decoded.observe(name, F.count(F.lit(1)).alias("records"),
                           F.count(F.when(corrupt, 1)).alias("corrupt"))


class SkippedRecords(StreamingQueryListener):
    """Logs every batch's record and corrupt-value counts while queries run (as
    a warning when values were skipped) and keeps their totals per log."""

    def __init__(self) -> None:
        self.totals: Counter[tuple[str, str]] = Counter()

    def onQueryStarted(self, event) -> None:
        """Nothing is counted yet."""

    def onQueryIdle(self, event) -> None:
        """Nothing new was counted."""

    def onQueryTerminated(self, event) -> None:
        """All batches have been reported."""

    def onQueryProgress(self, event) -> None:
        metrics = {k: v.asDict() for k, v in (event.progress.observedMetrics or {}).items()}
        for source, counts in metrics.items():
            for name, n in counts.items():
                self.totals[source, name] += n or 0
        if metrics:
            skipped = any(m.get("corrupt") for m in metrics.values())
            log.log(logging.WARNING if skipped else logging.INFO, "batch %s: %s", event.progress.batchId, metrics)


@contextmanager
def skipped_records_reported(spark: SparkSession) -> Iterator[SkippedRecords]:
    """Report skipped records of the queries that run inside the block."""
    listener = SkippedRecords()
    spark.streams.addListener(listener)
    try:
        yield listener
    finally:
        # Reports arrive through Spark's listener bus; wait for the last ones.
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        spark.streams.removeListener(listener)


def lookup_filter_stream(spark: SparkSession, frames: LogSource, schemas: dict[int, list],
                         keep_key: bool = True) -> DataFrame:
    """Lookup records of the wire session log, re-encoded under the current
    session schema (a schema-1 value comes out byte for byte the same).

    Corrupt values are counted (observed metrics ``session_frames``) and
    skipped; null values are dropped.  ``keep_key=False`` writes a null key.
    """
    decoded = _corrupt_observed(
        fr.decode_frames(frames.stream(spark, "session_frames"),
                         schemas, log_skips="session"), "session_frames")
    r = resolved_sessions(decoded).where(~F.col("value_null"))
    kept = r.where(is_lookup_flat())
    key = F.col("raw_key") if keep_key else F.lit(None).cast("binary")
    return kept.select(key.alias("key"),
                       encode_record(SESSION_SCHEMA_ID, SESSION_READER).alias("value"),
                       "partition", "offset")


def live_filter_batch_writer(load_schemas: Callable[[], dict[int, list]], out_path: str):
    """``foreachBatch`` body of the long-running lookup filter.

    The registry is read anew for every batch, so values whose schema was
    registered after the start are decoded; corrupt values are logged and skipped.  Keys
    and record headers go out unchanged.  A batch that is replayed after a
    crash rewrites only its own folder.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        r = resolved_sessions(fr.decode_frames(batch, load_schemas(), log_skips="session"))
        r = r.where(~F.col("value_null") & is_lookup_flat())
        r.select(F.col("raw_key").alias("key"), encode_record(SESSION_SCHEMA_ID, SESSION_READER).alias("value"),
                 "headers", "partition", "offset"
                 ).write.mode("overwrite").parquet(f"{out_path.rstrip('/')}/batch_id={batch_id}")
    return write


def live_filter(spark: SparkSession, frames: LogSource, load_schemas: Callable[[], dict[int, list]],
                out_path: str, checkpoint: str) -> DataStreamWriter:
    """The long-running lookup filter over a log read with its headers."""
    stream = replace(frames, headers=True).stream(spark, "session_frames")
    return (stream.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(live_filter_batch_writer(load_schemas, out_path)))


class CorruptRecordError(RuntimeError):
    """The strict filter met a value it cannot decode."""


def strict_filter_batch_writer(spark: SparkSession, schemas: dict[int, list], out_path: str,
                               kafka_options: dict[str, str] | None = None):
    """``foreachBatch`` body of the strict lookup filter.

    A batch without corrupt values is written whole (key null) and then
    committed.  A batch with one stops the job with an error naming the first
    corrupt record's partition and offset; nothing of that batch is written,
    so no record of that partition at or after it reaches the output, while
    earlier batches stay committed.  With ``kafka_options`` (servers and
    ``topic``) the batch goes to Kafka with ``acks=all``: the write returns
    only once every in-sync replica has it, before progress is committed.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = fr.decode_frames(batch, schemas)
        first_bad = (decoded.where(F.col("status").isin(*fr.CORRUPT_REASONS))
                     .select("partition", "offset", "status")
                     .orderBy("partition", "offset").limit(1).collect())
        if first_bad:
            b = first_bad[0]
            raise CorruptRecordError(
                f"corrupt value ({b.status}) at partition {b.partition} offset {b.offset}")
        r = resolved_sessions(decoded).where(~F.col("value_null") & is_lookup_flat())
        out = r.select(F.lit(None).cast("binary").alias("key"),
                       encode_record(SESSION_SCHEMA_ID, SESSION_READER).alias("value"),
                       "partition", "offset")
        if kafka_options:
            (out.select("key", "value").write.format("kafka").options(**kafka_options)
             .option("kafka.acks", "all").save())
        else:
            out.write.mode("overwrite").parquet(f"{out_path.rstrip('/')}/batch_id={batch_id}")
    return write


def run_strict_filter(spark: SparkSession, frames: LogSource, schemas: dict[int, list],
                      out_path: str, checkpoint: str,
                      kafka_options: dict[str, str] | None = None) -> StreamingQuery:
    """The strict (keyless) lookup filter, run over what is available now."""
    stream = frames.stream(spark, "session_frames")
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(strict_filter_batch_writer(spark, schemas, out_path,
                                                       kafka_options)))
    return sinks.run_to_completion(writer)


def decoded_enrich_stream(spark: SparkSession, sessions: LogSource, changes: LogSource,
                          out_path: str, checkpoint: str) -> DataStreamWriter:
    """Enrichment over the decoded session and product logs, written to
    ``out_path`` batch by batch."""
    lookups = en.lookup_rows(sessions.stream(spark, "session_events"), dedupe=False)
    changes = cl.change_records(changes.stream(spark, "product_changes"), dedupe=False)
    return enrich_stream(spark, lookups, changes, checkpoint, sinks.batches_to_folder(out_path))


def wire_enrich_stream(spark: SparkSession, session_frames: LogSource,
                       product_frames: LogSource, session_schemas: dict[int, list],
                       product_schemas: dict[int, list], output_fields: list[tuple[str, str]],
                       checkpoint: str, write_output: Callable[[DataFrame, int], None]) -> DataStreamWriter:
    """The flagship: wire session and product logs in, keyed framed enriched
    records out.  Corrupt values are counted per log and skipped (a corrupt
    product value is neither a version nor a tombstone)."""
    s = _corrupt_observed(fr.decode_frames(
        session_frames.stream(spark, "session_frames"),
        session_schemas, log_skips="session"), "session_frames")
    p = _corrupt_observed(fr.decode_frames(
        product_frames.stream(spark, "product_frames"),
        product_schemas, log_skips="product"), "product_frames")
    lookups = en.lookup_rows(as_session_log(resolved_sessions(s)), dedupe=False)
    changes = cl.change_records(as_product_log(resolved_products(p)), dedupe=False)
    return enrich_stream(spark, lookups, changes, checkpoint,
                         lambda rows, batch_id: write_output(encode_enriched(rows, output_fields), batch_id))


def current_products_stream(spark: SparkSession, changes: LogSource) -> DataFrame:
    """Per micro-batch, each key's last change (tombstones included), for an
    upsert log; ``read_current_products`` turns the log into the table."""
    return cl.change_records(changes.stream(spark, "product_changes"), dedupe=False)


def current_products_batch_writer(path: str, compact_every: int = sinks.COMPACT_EVERY):
    """``foreachBatch`` body: upsert the batch's last change per key."""
    write_log = sinks.upsert_log_writer(path, ["key"], ["offset"], compact_every)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_log(cl.latest_per_key(batch), batch_id)
    return write


def read_current_products(spark: SparkSession, path: str) -> DataFrame:
    """The maintained product table: latest change per key across batches
    (by offset), tombstoned keys removed."""
    latest = sinks.read_upsert_log(spark, path, ["key"], order=["offset"])
    return latest.where(~F.col("tombstone")).select(
        "key", "productId", cl.tags_or_empty(F.col("tags")).alias("tags"), "offset", "record_ts")


def hourly_lookup_counts(spark: SparkSession, sessions: LogSource) -> DataFrame:
    """Per product and record-time hour, the running lookup count (update mode).

    Copies of a record at the same log position count once, however much later
    they land: the state remembers every lookup's position (two numbers each,
    on disk in RocksDB).  Late records update their own hour whenever they
    arrive; no watermark drops anything.
    """
    lookups = en.lookup_rows(sessions.stream(spark, "session_events"), dedupe=False).select(
        "key", "partition", "offset", "record_ts")
    return (lookups.dropDuplicates(["partition", "offset"])
            .groupBy(utc_hour("record_ts").alias("hour"),
                         F.col("key").alias("product_id"))
            .agg(F.count(F.lit(1)).alias("lookups")))


def tag_counts_from_enriched(spark: SparkSession, enriched_path: str) -> DataFrame:
    """Running lookups per tag over an enriched-output folder read as a stream
    (a tag repeated inside one row counts once)."""
    rows = spark.readStream.schema(OUTPUT_SCHEMA).parquet(enriched_path)
    return (rows.select(F.explode(F.array_distinct("tags")).alias("tag"))
            .groupBy("tag").agg(F.count(F.lit(1)).alias("lookups")))
