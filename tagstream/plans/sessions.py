"""Jobs over the decoded session log: the lookup filter, metadata extraction,
record hygiene (copies, re-sends, late arrivals, schema checks) and activity
profiles."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagstream.functions import metadata as md
from tagstream.functions.text import strip_control
from tagstream.operators import lookups as lk
from tagstream.operators.ordered_scan import previous_row, running_max
from tagstream.plans.common import session_log, written
from tagstream.plans.sql_fragments import (LOOKUPS_CTE, SESSION_RECORDS_CTE,
                                           bare_rule_sql, cascade_sql, json_rule_sql,
                                           kv_rule_sql)
from tagstream.schemas import TABLE_SCHEMAS
from tagstream.session import new_work_dir
from tagstream.sources.published import read_published, replace_parts
from tagstream.sources.tables import distinct_positions, flat_session_events

LOOKUP_COLUMNS = ["key", "customerId", "eventType", "timestamp", "metadata",
                  "partition", "offset", "record_ts"]


def lookup_events(spark: SparkSession, table_dir: str) -> DataFrame:
    """Session records that are product lookups, values unchanged."""
    return lk.filter_event_type(session_log(spark, table_dir), columns=LOOKUP_COLUMNS)


LOOKUP_EVENTS_SQL = f"""WITH {SESSION_RECORDS_CTE}
SELECT key, customerId, eventType, "timestamp", metadata, partition, "offset", record_ts
FROM records WHERE is_lookup"""


def rekey_lookups_by_product(spark: SparkSession, table_dir: str) -> DataFrame:
    """Lookups keyed by the product id in their metadata; lookups without one dropped."""
    return lk.rekey_by_product(lookup_events(spark, table_dir)).select(*LOOKUP_COLUMNS)


REKEY_LOOKUPS_BY_PRODUCT_SQL = f"""WITH {LOOKUPS_CTE}
SELECT product_id AS key, customerId, eventType, "timestamp", metadata, partition, "offset",
       record_ts
FROM lookups WHERE product_id IS NOT NULL"""


def _per_record(spark: SparkSession, table_dir: str, value, name: str) -> DataFrame:
    """One derived value per log position.

    The value is computed on the map side and only (partition, offset, value)
    is de-duplicated: copies of a record give the same value, so the metadata
    text itself never travels through the shuffle.
    """
    flat = flat_session_events(session_log(spark, table_dir))
    return distinct_positions(flat.select("partition", "offset", value.alias(name)))


def _trimmed():
    return md.trimmed_metadata(F.col("metadata"))


def metadata_json_field(spark: SparkSession, table_dir: str) -> DataFrame:
    """First JSON-style ``"product_id": value`` in each record's metadata."""
    return _per_record(spark, table_dir, md.json_field(_trimmed(), "product_id"), "json_value")


def metadata_kv_field(spark: SparkSession, table_dir: str) -> DataFrame:
    """First ``product_id=value`` / ``product_id:value`` entry in each record's metadata."""
    return _per_record(spark, table_dir, md.kv_field(_trimmed(), "product_id"), "kv_value")


def metadata_bare_value(spark: SparkSession, table_dir: str) -> DataFrame:
    """The trimmed metadata when it holds neither '=' nor ':'."""
    return _per_record(spark, table_dir, md.bare_value(_trimmed()), "bare_value")


def extract_product_ids(spark: SparkSession, table_dir: str) -> DataFrame:
    """Product id of every session record by the three-rule cascade."""
    return _per_record(spark, table_dir, md.product_id(F.col("metadata")), "product_id")


def derive_session_ids(spark: SparkSession, table_dir: str) -> DataFrame:
    """Session id of every record: metadata, else customer id, else ''."""
    sid = F.when(F.col("value_null"), F.lit("")).otherwise(F.coalesce(
        md.metadata_session_id(F.col("metadata")), F.col("customerId"), F.lit("")))
    return _per_record(spark, table_dir, sid, "session_id")


METADATA_JSON_FIELD_SQL = f"""WITH {SESSION_RECORDS_CTE}
SELECT partition, "offset", {json_rule_sql('m', 'product_id')} AS json_value FROM records"""

METADATA_KV_FIELD_SQL = f"""WITH {SESSION_RECORDS_CTE}
SELECT partition, "offset", {kv_rule_sql('m', 'product_id')} AS kv_value FROM records"""

METADATA_BARE_VALUE_SQL = f"""WITH {SESSION_RECORDS_CTE}
SELECT partition, "offset", {bare_rule_sql('m')} AS bare_value FROM records"""

EXTRACT_PRODUCT_IDS_SQL = f"""WITH {SESSION_RECORDS_CTE}
SELECT partition, "offset", {cascade_sql('m', 'product_id')} AS product_id FROM records"""

DERIVE_SESSION_IDS_SQL = f"""WITH {SESSION_RECORDS_CTE}
SELECT partition, "offset",
       CASE WHEN value_null THEN '' ELSE coalesce({cascade_sql('m', 'session_id')}, customerId, '')
       END AS session_id
FROM records"""


def event_type_variants(spark: SparkSession, table_dir: str) -> DataFrame:
    """Records per exact event-type spelling, and whether it counts as a lookup."""
    recs = lk.session_records(session_log(spark, table_dir),
                              ["eventType", "value_null", "partition", "offset"])
    return (recs.withColumn("is_lookup", lk.is_lookup_flat())
            .groupBy(F.col("eventType").alias("event_type"))
            .agg(F.max("is_lookup").alias("is_lookup"), F.count(F.lit(1)).alias("records")))


EVENT_TYPE_VARIANTS_SQL = f"""WITH {SESSION_RECORDS_CTE}
SELECT eventType AS event_type, bool_or(is_lookup) AS is_lookup, count(*) AS records
FROM records GROUP BY eventType"""


def metadata_format_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Records per metadata shape, lookup flag and whether a product id was found."""
    flat = flat_session_events(session_log(spark, table_dir))
    m = strip_control(F.col("metadata"))
    fmt = (F.when(F.col("metadata").isNull(), "missing")
           .when(m == "", "blank")
           .when(m.startswith("{"), "json")
           .when(m.startswith("/"), "path")
           .when(m.contains("=") | m.contains(":"), "pairs")
           .otherwise("bare"))
    # Shapes are derived map-side; only the small derived row is de-duplicated.
    recs = distinct_positions(flat.select(
        "partition", "offset", fmt.alias("format"), lk.is_lookup_flat().alias("is_lookup"),
        md.product_id(F.col("metadata")).isNotNull().alias("has_product_id")))
    return (recs.groupBy("format", "is_lookup", "has_product_id")
            .agg(F.count(F.lit(1)).alias("records")))


METADATA_FORMAT_PROFILE_SQL = f"""WITH {SESSION_RECORDS_CTE}
SELECT CASE WHEN metadata IS NULL THEN 'missing' WHEN m = '' THEN 'blank'
            WHEN starts_with(m, '{{') THEN 'json' WHEN starts_with(m, '/') THEN 'path'
            WHEN strpos(m, '=') > 0 OR strpos(m, ':') > 0 THEN 'pairs' ELSE 'bare' END AS format,
       is_lookup, {cascade_sql('m', 'product_id')} IS NOT NULL AS has_product_id,
       count(*) AS records
FROM records GROUP BY ALL"""


def dedupe_copied_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """The session table with same-position copies removed, written as a table."""
    recs = lk.session_records(session_log(spark, table_dir), lk.FLAT_COLUMNS)
    return written(spark, recs, "dedupe_copied_records")


DEDUPE_COPIED_RECORDS_SQL = f"""WITH {SESSION_RECORDS_CTE}
SELECT key, value_null, customerId, eventType, "timestamp", metadata, partition, "offset",
       record_ts FROM records"""


def validation_reason() -> "F.Column":
    """Why a flat session record breaks the record schema (all fields required)."""
    return (F.when(F.col("value_null"), "null_value")
            .when(F.col("customerId").isNull(), "null_customerId")
            .when(F.col("eventType").isNull(), "null_eventType")
            .when(F.col("timestamp").isNull(), "null_timestamp")
            .when(F.col("metadata").isNull(), "null_metadata"))


def validated_records(records: DataFrame) -> DataFrame:
    """Records with ``outcome`` clean or quarantine, the latter with a ``reason``.
    Written with ``outcome`` as partition, it is a clean table and a quarantine
    folder from one pass over the input."""
    return records.withColumn("reason", validation_reason()).withColumn(
        "outcome", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))


def validate_session_events(spark: SparkSession, table_dir: str) -> DataFrame:
    """Records breaking the record schema, with the reason; valid ones go to a clean table."""
    recs = lk.session_records(session_log(spark, table_dir), lk.FLAT_COLUMNS)
    checked = written(spark, validated_records(recs), "validate_session_events", ["outcome"])
    return checked.where("outcome = 'quarantine'").select("partition", "offset", "reason", "record_ts")


VALIDATE_SESSION_EVENTS_SQL = f"""WITH {SESSION_RECORDS_CTE}
SELECT partition, "offset",
       CASE WHEN value_null THEN 'null_value' WHEN customerId IS NULL THEN 'null_customerId'
            WHEN eventType IS NULL THEN 'null_eventType'
            WHEN "timestamp" IS NULL THEN 'null_timestamp' ELSE 'null_metadata' END AS reason,
       record_ts
FROM records
WHERE value_null OR customerId IS NULL OR eventType IS NULL OR "timestamp" IS NULL
   OR metadata IS NULL"""


def redelivered_events(spark: SparkSession, table_dir: str) -> DataFrame:
    """Records sent more than once: same key and value at different offsets."""
    recs = lk.session_records(
        session_log(spark, table_dir),
        ["key", "customerId", "eventType", "timestamp", "metadata", "partition", "offset"],
        where=F.col("key").isNotNull() & ~F.col("value_null"))
    return (recs.groupBy("key", "customerId", "eventType", "timestamp", "metadata")
            .agg(F.min("partition").alias("partition"), F.count(F.lit(1)).alias("copies"),
                 F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))
            .where(F.col("copies") > 1))


REDELIVERED_EVENTS_SQL = f"""WITH {SESSION_RECORDS_CTE}
SELECT key, customerId, eventType, "timestamp", metadata, min(partition) AS partition,
       count(*) AS copies, min("offset") AS first_offset, max("offset") AS last_offset
FROM records WHERE key IS NOT NULL AND NOT value_null
GROUP BY key, customerId, eventType, "timestamp", metadata HAVING count(*) > 1"""


def late_events(spark: SparkSession, table_dir: str,
                segment_size: int | None = None) -> DataFrame:
    """Records that arrived after records with later record times in their
    partition, and by how many seconds.

    The running max runs per log partition in offset segments, so a log with
    few, huge partitions is still spread over many tasks.
    """
    recs = distinct_positions(flat_session_events(session_log(spark, table_dir))
                              .select("partition", "offset", "record_ts"))
    seen = running_max(recs, ["partition"], "offset", "record_ts", "seen",
                       inclusive=False, segment_size=segment_size)
    lateness = (F.unix_micros("seen") - F.unix_micros("record_ts")) / F.lit(1_000_000.0)
    return (seen.select("partition", "offset", "record_ts", lateness.alias("lateness_seconds"))
            .where(F.col("lateness_seconds") > 0))


LATE_EVENTS_SQL = """WITH r AS (SELECT DISTINCT partition, "offset", "timestamp" AS record_ts
                                FROM session_events),
s AS (SELECT *, max(record_ts) OVER (PARTITION BY partition ORDER BY "offset"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM r)
SELECT partition, "offset", record_ts,
       (epoch_us(seen) - epoch_us(record_ts)) / 1000000.0 AS lateness_seconds
FROM s WHERE seen > record_ts"""


def customer_activity_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per customer: records, lookups, distinct sessions and time range."""
    flat = (flat_session_events(session_log(spark, table_dir))
            .where(~F.col("value_null") & F.col("customerId").isNotNull()))
    sid = F.coalesce(md.metadata_session_id(F.col("metadata")), F.col("customerId"), F.lit(""))
    recs = distinct_positions(flat.select(
        "customerId", sid.alias("session_id"), lk.is_lookup_flat().alias("is_lookup"),
        "partition", "offset", "record_ts"))
    return recs.groupBy("customerId").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("is_lookup"), 1)).alias("lookups"),
        F.countDistinct("session_id").alias("distinct_sessions"),
        F.min("record_ts").alias("first_ts"), F.max("record_ts").alias("last_ts"))


CUSTOMER_ACTIVITY_SUMMARY_SQL = f"""WITH {SESSION_RECORDS_CTE}
SELECT customerId, count(*) AS records, count(*) FILTER (WHERE is_lookup) AS lookups,
       count(DISTINCT coalesce({cascade_sql('m', 'session_id')}, customerId, ''))
         AS distinct_sessions,
       min(record_ts) AS first_ts, max(record_ts) AS last_ts
FROM records WHERE NOT value_null AND customerId IS NOT NULL GROUP BY customerId"""


def replay_start_offsets(session_records: DataFrame, instant: str) -> DataFrame:
    """Per log partition, the first offset whose record time is at or after
    ``instant``.  One row per partition; partitions without such a record are
    absent.  This is what a Kafka reader takes as per-partition starting
    offsets."""
    return (session_records.where(F.col("record_ts") >= F.to_timestamp(F.lit(instant)))
            .groupBy("partition").agg(F.min("offset").alias("start_offset")))


def start_positions(starts: DataFrame) -> dict[int, int]:
    """The start offset per log partition, on the driver (one entry per log
    partition: a bounded set, the same one a Kafka reader is given)."""
    return {int(r.partition): int(r.start_offset) for r in starts.collect()}


def kafka_starting_offsets(topic: str, positions: dict[int, int]) -> str:
    """``startingOffsets`` JSON for Spark's Kafka source.  Partitions without
    a start are left out of the replay by the caller's ``assign``."""
    import json
    return json.dumps({topic: {str(p): o for p, o in sorted(positions.items())}})


def replay_from_offsets(session_log_df: DataFrame, positions: dict[int, int]) -> DataFrame:
    """Lookups at or after each partition's start offset (position decides,
    not time).  The positions become one literal predicate, so the Parquet
    scan skips row groups before the start and partitions without a start."""
    if not positions:
        return lk.filter_event_type(session_log_df.where(F.lit(False)), columns=LOOKUP_COLUMNS)
    conds = [(F.col("partition") == F.lit(part)) & (F.col("offset") >= F.lit(start))
             for part, start in sorted(positions.items())]
    # Combine as a balanced tree: depth log2(partitions), not one level each.
    while len(conds) > 1:
        conds = [conds[i] | conds[i + 1] if i + 1 < len(conds) else conds[i]
                 for i in range(0, len(conds), 2)]
    return lk.filter_event_type(session_log_df.where(conds[0]), columns=LOOKUP_COLUMNS)


REPLAY_INSTANT = "2026-03-16T00:00:00Z"


def replay_from_timestamp(spark: SparkSession, table_dir: str,
                          instant: str = REPLAY_INSTANT) -> DataFrame:
    """Lookups from each partition's first offset at or after ``instant`` onward."""
    log = session_log(spark, table_dir)
    starts = replay_start_offsets(log.select("partition", "offset",
                                             F.col("timestamp").alias("record_ts")), instant)
    return replay_from_offsets(log, start_positions(starts))


REPLAY_FROM_TIMESTAMP_SQL = f"""WITH {SESSION_RECORDS_CTE},
starts AS (SELECT partition, min("offset") AS start_offset FROM records
           WHERE record_ts >= TIMESTAMPTZ '2026-03-16 00:00:00+00' GROUP BY partition)
SELECT key, customerId, eventType, "timestamp", metadata, r.partition, "offset", record_ts
FROM records r JOIN starts s ON r.partition = s.partition
WHERE is_lookup AND r."offset" >= s.start_offset"""



VISIT_PAUSE_MINUTES = 30
DAY_MICROS = 86_400_000_000


def customer_visits(spark: SparkSession, table_dir: str,
                    pause_minutes: int = VISIT_PAUSE_MINUTES) -> DataFrame:
    """Each customer's records split into visits wherever they paused for more
    than ``pause_minutes``.

    Visits are found on the distinct record times, a day of a customer at a
    time, so a customer who never pauses is spread over many tasks."""
    recs = lk.session_records(session_log(spark, table_dir), lk.FLAT_COLUMNS).where(
        ~F.col("value_null") & F.col("customerId").isNotNull())
    found = F.when(lk.is_lookup_flat(), md.product_id(F.col("metadata")))
    recs = (recs.groupBy("customerId", F.unix_micros("record_ts").alias("at"), found.alias("product"))
            .agg(F.count("*").alias("records"), F.count_if(lk.is_lookup_flat()).alias("lookups")))
    recs = written(spark, recs, "customer_records")
    times = recs.select("customerId", "at").distinct()
    times = previous_row(times, ["customerId"], "at", ["at"], "before", DAY_MICROS)
    begins = F.when(F.col("before").isNull() | (F.col("at") - F.col("before.at") > pause_minutes * 60_000_000),
                    F.col("at"))
    times = running_max(times.withColumn("begins", begins), ["customerId"], "at", "begins", "visit",
                        segment_size=DAY_MICROS).select("customerId", "at", "visit")
    per_product = (recs.join(times, ["customerId", "at"]).groupBy("customerId", "visit", "product")
                   .agg(F.max("at").alias("last"), F.sum("records").alias("records"), F.sum("lookups").alias("lookups")))
    return (per_product.groupBy("customerId", "visit")
            .agg(F.timestamp_micros(F.max("last")).alias("visit_end"), F.sum("records").alias("records"),
                 F.sum("lookups").alias("lookups"), F.count("product").alias("distinct_products"))
            .select("customerId", F.timestamp_micros("visit").alias("visit_start"), "visit_end", "records",
                    "lookups", "distinct_products"))


CUSTOMER_VISITS_SQL = f"""WITH {LOOKUPS_CTE},
r AS (SELECT r.customerId, r.record_ts, r.is_lookup, l.product_id,
             lag(r.record_ts) OVER (PARTITION BY r.customerId ORDER BY r.record_ts) AS before
      FROM records r LEFT JOIN lookups l ON l.partition = r.partition AND l."offset" = r."offset"
      WHERE NOT r.value_null AND r.customerId IS NOT NULL),
v AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR record_ts - before > INTERVAL 30 MINUTE)
                OVER (PARTITION BY customerId ORDER BY record_ts) AS visit FROM r)
SELECT customerId, min(record_ts) AS visit_start, max(record_ts) AS visit_end, count(*) AS records,
       count(*) FILTER (WHERE is_lookup) AS lookups, count(DISTINCT product_id) AS distinct_products
FROM v GROUP BY customerId, visit"""


def without_customers(log: DataFrame, customers: list[str]) -> DataFrame:
    """The rows of a session log in whose key and texts no listed id occurs."""
    texts = ["key", "value.customerId", "value.eventType", "value.timestamp", "value.metadata"]
    traces = [F.coalesce(F.contains(F.col(t), F.lit(c)), F.lit(False)) for t in texts for c in customers]
    return log.where(~reduce(or_, traces, F.lit(False)))


ERASED_CUSTOMERS = ["C9990000001", "C0000000001"]


def erase_customers(spark: SparkSession, table_dir: str,
                    customers: list[str] = ERASED_CUSTOMERS) -> DataFrame:
    """The session log published anew without any trace of the given customers."""
    schema = TABLE_SCHEMAS["session_events"]
    table = new_work_dir(spark, "erase_customers")
    replace_parts(spark, table, without_customers(session_log(spark, table_dir), customers))
    return flat_session_events(read_published(spark, table, schema))


ERASE_CUSTOMERS_SQL = """SELECT key, value IS NULL AS value_null, value.customerId AS customerId,
       value.eventType AS eventType, value.timestamp AS "timestamp", value.metadata AS metadata,
       partition, "offset", "timestamp" AS record_ts
FROM session_events
WHERE NOT regexp_matches(concat_ws(chr(10), key, value.customerId, value.eventType, value.timestamp,
                                   value.metadata), 'C9990000001|C0000000001')"""


PEAK_MICROS = 600_000_000


def customer_peak_rates(spark: SparkSession, table_dir: str, span_micros: int = PEAK_MICROS) -> DataFrame:
    """Per customer, the most records within any ten minutes and when that began.

    Every record also counts for stretches that began in the ten minutes of the
    clock before its own, so each of these is a window by itself and a crawler is
    spread over many tasks."""
    recs = lk.session_records(session_log(spark, table_dir), lk.FLAT_COLUMNS).where(
        ~F.col("value_null") & F.col("customerId").isNotNull())
    recs = recs.groupBy("customerId", F.unix_micros("record_ts").alias("at")).agg(F.count("*").alias("records"))
    own = F.floor(F.col("at") / span_micros)
    recs = recs.withColumn("own", own).withColumn("slot", F.explode(F.array(own, own - 1)))
    ahead = Window.partitionBy("customerId", "slot").orderBy("at").rangeBetween(0, span_micros - 1)
    starts = recs.withColumn("n", F.sum("records").over(ahead)).where("own = slot")
    return (starts.groupBy("customerId").agg(F.max(F.struct("n", (-F.col("at")).alias("back"))).alias("peak"))
            .select("customerId", F.col("peak.n").alias("peak_records"),
                    F.timestamp_micros(-F.col("peak.back")).alias("peak_start")))


CUSTOMER_PEAK_RATES_SQL = f"""WITH {SESSION_RECORDS_CTE},
counted AS (
  SELECT customerId, record_ts, count(*) OVER (
           PARTITION BY customerId ORDER BY record_ts
           RANGE BETWEEN CURRENT ROW AND INTERVAL 599999999 MICROSECONDS FOLLOWING) AS n
  FROM records WHERE NOT value_null AND customerId IS NOT NULL)
SELECT customerId, n AS peak_records, record_ts AS peak_start FROM counted
QUALIFY row_number() OVER (PARTITION BY customerId ORDER BY n DESC, record_ts) = 1"""
