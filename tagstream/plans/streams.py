"""Streaming jobs over the landed tables read as streams from the earliest
record.  Each run gets fresh sink and checkpoint folders under the shared work
root, processes everything available (``availableNow``) and returns what the
sink committed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.plans.sql_fragments import LOOKUPS_CTE
from tagstream.plans.wire import TOPICS
from tagstream.schemas import PRODUCT_SUBJECT, SESSION_SUBJECT
from tagstream.session import new_work_dir
from tagstream.sources import frames as fr
from tagstream.sources.tables import landed
from tagstream.streaming import jobs, sinks, skip_report

log = logging.getLogger(__name__)


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    root = new_work_dir(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def read_session_log(spark: SparkSession, table_dir: str) -> DataFrame:
    """The session log read as a stream into flat typed columns."""
    out, ck = _folders(spark, "read_session_log")
    stream = jobs.session_log_stream(spark, landed(table_dir, "session_events"))
    sinks.run_to_completion(sinks.append_to_folder(stream, out, ck))
    return spark.read.parquet(out)


def filter_lookups_keyed(spark: SparkSession, table_dir: str) -> DataFrame:
    """Lookup records of the wire session log, key kept, corrupt values skipped."""
    out, ck = _folders(spark, "filter_lookups_keyed")
    schemas = fr.load_registry(spark, table_dir, SESSION_SUBJECT)
    stream = jobs.lookup_filter_stream(spark, landed(table_dir, "session_frames"), schemas)
    with jobs.skipped_records_reported(spark):
        sinks.run_to_completion(sinks.append_to_folder(stream, out, ck))
    return spark.read.parquet(out)


def enrich_lookups_stream(spark: SparkSession, table_dir: str) -> DataFrame:
    """The flagship stream: wire session and product logs in, keyed framed
    enriched lookups out."""
    from tagstream.plans.wire import enriched_fields
    out, ck = _folders(spark, "enrich_lookups_stream")
    writer = jobs.wire_enrich_stream(
        spark, landed(table_dir, "session_frames"), landed(table_dir, "product_frames"),
        fr.load_registry(spark, table_dir, SESSION_SUBJECT),
        fr.load_registry(spark, table_dir, PRODUCT_SUBJECT),
        enriched_fields(spark, table_dir), ck, sinks.batches_to_folder(out))
    with jobs.skipped_records_reported(spark):
        sinks.run_to_completion(writer)
    return spark.read.parquet(out).drop(sinks.BATCH_ID)


def streaming_current_products(spark: SparkSession, table_dir: str) -> DataFrame:
    """The product table kept up to date from the changelog read as a stream."""
    out, ck = _folders(spark, "streaming_current_products")
    stream = jobs.current_products_stream(spark, landed(table_dir, "product_changes"))
    writer = (stream.writeStream.option("checkpointLocation", ck)
              .foreachBatch(jobs.current_products_batch_writer(out)))
    sinks.run_to_completion(writer)
    return jobs.read_current_products(spark, out)


def hourly_lookup_counts_stream(spark: SparkSession, table_dir: str) -> DataFrame:
    """Lookups per product and record-time hour, maintained from the session stream."""
    out, ck = _folders(spark, "hourly_lookup_counts_stream")
    counts = jobs.hourly_lookup_counts(spark, landed(table_dir, "session_events"))
    sinks.run_to_completion(sinks.upsert_to_log(counts, out, ck, ["hour", "product_id"]), spark=spark,
                            state_partitions=sinks.default_state_partitions(spark))
    return sinks.read_upsert_log(spark, out, ["hour", "product_id"]).select(
        "hour", "product_id", F.col("lookups").cast("long"))


def skipped_records_live(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per wire log and partition, its records, those skipped as corrupt and where
    the last of them stood, kept up to date while both logs are read as streams."""
    report, ck = _folders(spark, "skipped_records_live")
    for topic, (table, subject) in TOPICS.items():
        sinks.run_to_completion(skip_report.report_stream(
            spark, landed(table_dir, table), table, topic,
            lambda subject=subject: fr.load_registry(spark, table_dir, subject), report, ck))
    return skip_report.read_report(spark, report, list(TOPICS))


HOURLY_LOOKUP_COUNTS_STREAM_SQL = f"""WITH {LOOKUPS_CTE}
SELECT date_trunc('hour', record_ts) AS hour, product_id, count(*) AS lookups
FROM lookups WHERE product_id IS NOT NULL GROUP BY ALL"""


READ_SESSION_LOG_SQL = """SELECT key, value IS NULL AS value_null, value.customerId AS customerId,
       value.eventType AS eventType, value.timestamp AS "timestamp", value.metadata AS metadata,
       partition, "offset", "timestamp" AS record_ts
FROM session_events"""
