"""Jobs over the raw wire logs: decoding with the writer schema of each frame,
resolving schema versions, quarantining corrupt records, re-encoding, and the
batch replay of the enrichment from bytes to bytes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tagstream.functions.avro import encode_record
from tagstream.operators import changelog as cl
from tagstream.operators import enrich as en
from tagstream.plans.common import written
from tagstream.schemas import (ENRICHED_SCHEMA_ID, ENRICHED_SUBJECT, PRODUCT_SUBJECT,
                               SESSION_SCHEMA_ID, SESSION_SUBJECT)
from tagstream.sources import frames as fr
from tagstream.sources.tables import read_table

log = logging.getLogger(__name__)

SESSION_READER = [("customerId", "string"), ("eventType", "string"),
                  ("timestamp", "string"), ("metadata", "string")]
PRODUCT_READER = [("productId", "string"), ("tags", "array<string>")]
PRODUCT_DEFAULTS = {"tags": cl.empty_tags}

TOPICS = {"session": ("session_frames", SESSION_SUBJECT),
          "product": ("product_frames", PRODUCT_SUBJECT)}


def decoded_log(spark: SparkSession, table_dir: str, topic: str,
                keep_raw: bool = False) -> DataFrame:
    table, subject = TOPICS[topic]
    schemas = fr.load_registry(spark, table_dir, subject)
    return fr.decode_frames(read_table(spark, table_dir, table), schemas, keep_raw)


def _good(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("status").isin(fr.OK, fr.NULL_VALUE))


def decode_session_frames(spark: SparkSession, table_dir: str) -> DataFrame:
    """Well-formed session records decoded with their writer schema's own fields."""
    d = _good(decoded_log(spark, table_dir, "session"))
    return d.select("key", "schema_id", "channel", "customerId", "eventType", "timestamp",
                    "metadata", "partition", "offset", "record_ts")


def decode_product_frames(spark: SparkSession, table_dir: str) -> DataFrame:
    """Well-formed product records and tombstones, with their writer's own fields."""
    d = _good(decoded_log(spark, table_dir, "product"))
    return d.select("key", "schema_id", "productId", "brand", "tags",
                    (F.col("status") == fr.NULL_VALUE).alias("tombstone"),
                    "partition", "offset", "record_ts")


def resolved_sessions(decoded: DataFrame) -> DataFrame:
    return fr.resolve_to_reader(_good(decoded), SESSION_READER).withColumn(
        "value_null", F.col("status") == fr.NULL_VALUE)


def resolved_products(decoded: DataFrame) -> DataFrame:
    return fr.resolve_to_reader(_good(decoded), PRODUCT_READER, PRODUCT_DEFAULTS).withColumn(
        "tombstone", F.col("status") == fr.NULL_VALUE)


def resolve_session_versions(spark: SparkSession, table_dir: str) -> DataFrame:
    """The session wire log in the current reader schema, whatever the writer version."""
    r = resolved_sessions(decoded_log(spark, table_dir, "session"))
    return r.select("key", "value_null", "customerId", "eventType", "timestamp", "metadata",
                    "partition", "offset", "record_ts")


def resolve_product_versions(spark: SparkSession, table_dir: str) -> DataFrame:
    """The product wire log in the current reader schema; tags default to []."""
    r = resolved_products(decoded_log(spark, table_dir, "product"))
    return r.select("key", "productId", "tags", "tombstone", "partition", "offset", "record_ts")


def as_session_log(resolved: DataFrame) -> DataFrame:
    """Resolved session records in the decoded-log shape (value struct)."""
    value = F.when(~F.col("value_null"), F.struct(*[c for c, _ in SESSION_READER]))
    return resolved.select("key", value.alias("value"), "partition", "offset",
                           F.col("record_ts").alias("timestamp"))


def as_product_log(resolved: DataFrame) -> DataFrame:
    """Resolved product records in the decoded-log shape (null value = tombstone)."""
    value = F.when(~F.col("tombstone"), F.struct("productId", "tags"))
    return resolved.select("key", value.alias("value"), "partition", "offset",
                           F.col("record_ts").alias("timestamp"))


def corrupt_records(decoded: DataFrame, topic: str) -> DataFrame:
    return decoded.where(F.col("status").isin(*fr.CORRUPT_REASONS)).select(
        F.lit(topic).alias("topic"), "partition", "offset", F.col("status").alias("reason"),
        "value_length", F.col("raw_key").alias("key"), F.col("raw_value").alias("value"))


def quarantine_corrupt_frames(spark: SparkSession, table_dir: str) -> DataFrame:
    """Wire records of both logs that cannot be decoded, with the reason,
    written to a quarantine folder partitioned by topic."""
    bad = None
    for topic in TOPICS:
        c = corrupt_records(decoded_log(spark, table_dir, topic, keep_raw=True), topic)
        bad = c if bad is None else bad.unionByName(c)
    return written(spark, bad, "quarantine_corrupt_frames", ["topic"]).select("topic", "partition", "offset", "reason",
                                           "value_length", "key", "value")


def corrupt_frame_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Records per topic and decoding outcome (null value, corrupt reason, or schema id)."""
    out = None
    for topic in TOPICS:
        d = decoded_log(spark, table_dir, topic)
        outcome = F.when(F.col("status") == fr.OK,
                         F.concat(F.lit("schema_"), F.col("schema_id").cast("string"))
                         ).otherwise(F.col("status"))
        s = d.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("records")) \
             .select(F.lit(topic).alias("topic"), "outcome", "records")
        out = s if out is None else out.unionByName(s)
    return out


def reencode_session_frames(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every good session record rewritten under the current session schema."""
    r = resolved_sessions(decoded_log(spark, table_dir, "session")).where(~F.col("value_null"))
    return r.select(F.col("raw_key").alias("key"),
                    encode_record(SESSION_SCHEMA_ID, SESSION_READER).alias("value"),
                    "partition", "offset")


def enriched_fields(spark: SparkSession, table_dir: str) -> list[tuple[str, str]]:
    return fr.load_registry(spark, table_dir, ENRICHED_SUBJECT)[ENRICHED_SCHEMA_ID]


def encode_enriched(enriched: DataFrame, fields: list[tuple[str, str]]) -> DataFrame:
    """Keyed wire records of enriched lookups: key = product id bytes, value =
    the framed output record."""
    return enriched.select(F.col("productId").cast("binary").alias("key"),
                           encode_record(ENRICHED_SCHEMA_ID, fields).alias("value"),
                           "sessionId", "timestamp", "productId", "tags", "partition", "offset")


def encode_enriched_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """The as-of enriched lookups as keyed wire records under the output schema."""
    from tagstream.plans.enrichment import enriched_lookups
    enc = encode_enriched(enriched_lookups(spark, table_dir), enriched_fields(spark, table_dir))
    return enc.select("key", "value", "partition", "offset")


def current_products_from_frames(spark: SparkSession, table_dir: str) -> DataFrame:
    """The live product table from the wire changelog; corrupt records change nothing."""
    changes = cl.change_records(as_product_log(
        resolved_products(decoded_log(spark, table_dir, "product"))), dedupe=False)
    return cl.current_table(changes)


def _counted(decoded: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Attach an observation counting the log's records by outcome."""
    obs = Observation(name)
    corrupt = F.col("status").isin(*fr.CORRUPT_REASONS)
    return decoded.observe(obs, F.count(F.lit(1)).alias("records"),
                           F.count(F.when(corrupt, 1)).alias("corrupt")), obs


def replay_enrichment(session_decoded: DataFrame, product_decoded: DataFrame,
                      fields: list[tuple[str, str]]) -> DataFrame:
    """Bytes-to-bytes as-of enrichment over decoded wire logs.

    Corrupt session values give nothing; corrupt product values are neither
    versions nor tombstones; null product values are tombstones.  The wire
    logs promise no copies, so the position de-duplication is skipped.
    """
    lookups = en.lookup_rows(as_session_log(resolved_sessions(session_decoded)), dedupe=False)
    changes = cl.change_records(as_product_log(resolved_products(product_decoded)),
                                dedupe=False)
    # The join reads both inputs twice; written once, no value is decoded again.
    spark = session_decoded.sparkSession
    lookups = written(spark, lookups, "replay-lookups")
    versions = written(spark, en.effective_versions(changes), "replay-versions")
    return encode_enriched(en.enrich_asof(lookups, None, versions=versions), fields)


def run_replay(spark: SparkSession, table_dir: str) -> tuple[DataFrame, dict[str, dict[str, int]]]:
    """Replay the enrichment, write its framed records and log what each log held.

    Returns the written records and, per log, its numbers of records and of
    corrupt values."""
    sessions, s_obs = _counted(decoded_log(spark, table_dir, "session"), "session_frames")
    products, p_obs = _counted(decoded_log(spark, table_dir, "product"), "product_frames")
    out = replay_enrichment(sessions, products, enriched_fields(spark, table_dir))
    records = written(spark, out, "enrich_lookups_replay")
    counts = {"session": s_obs.get, "product": p_obs.get}
    for name, seen in counts.items():
        log.info("%s log: %s", name, seen)
    return records, counts


def enrich_lookups_replay(spark: SparkSession, table_dir: str) -> DataFrame:
    """Batch replay of the enrichment over the wire logs, written as framed records."""
    return run_replay(spark, table_dir)[0]


def enrich_lookups_replay_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Records and corrupt values per log, as one run of the replay counted them."""
    _, counts = run_replay(spark, table_dir)
    return spark.createDataFrame([(topic, c["records"], c["corrupt"]) for topic, c in counts.items()],
                                 "topic string, records long, corrupt long")
