"""Fixed record and log schemas.  Nothing is ever inferred from data."""

from __future__ import annotations

from pyspark.sql import types as T

# Event type that marks a product lookup, and the metadata field names the
# jobs extract, as the session producers write them.
LOOKUP_EVENT_TYPE = "lookup_product"
PRODUCT_ID_FIELD = "product_id"
SESSION_ID_FIELD = "session_id"

# Schema ids in the frame header: the current session reader schema, the product
# record (productId, tags) and the output record (sessionId, timestamp, productId, tags).
SESSION_SCHEMA_ID = 1
PRODUCT_SCHEMA_ID = 12
ENRICHED_SCHEMA_ID = 21

# Registry subjects of the three record kinds.
SESSION_SUBJECT = "session-events-value"
PRODUCT_SUBJECT = "product-info-value"
ENRICHED_SUBJECT = "product-tags-value"

STR = T.StringType()
TAGS = T.ArrayType(T.StringType())

SESSION_VALUE = T.StructType([
    T.StructField("customerId", STR),
    T.StructField("eventType", STR),
    T.StructField("timestamp", STR),
    T.StructField("metadata", STR),
])

PRODUCT_VALUE = T.StructType([
    T.StructField("productId", STR),
    T.StructField("tags", TAGS),
])

ENRICHED_VALUE = T.StructType([
    T.StructField("sessionId", STR),
    T.StructField("timestamp", STR),
    T.StructField("productId", STR),
    T.StructField("tags", TAGS),
])

_LOG_POSITION = [
    T.StructField("partition", T.IntegerType(), False),
    T.StructField("offset", T.LongType(), False),
    T.StructField("timestamp", T.TimestampType(), False),
]

# A decoded log: string key, typed value (null = no value / tombstone) and the
# record position and record time.  The top-level ``timestamp`` is the record
# time; ``value.timestamp`` is the client's opaque text.
SESSION_EVENTS = T.StructType(
    [T.StructField("key", STR), T.StructField("value", SESSION_VALUE)] + _LOG_POSITION)
PRODUCT_CHANGES = T.StructType(
    [T.StructField("key", STR), T.StructField("value", PRODUCT_VALUE)] + _LOG_POSITION)

# A raw log as it arrives on the wire: key and value bytes.  A subset of the
# Kafka source schema, so a topic and a Parquet landing folder are
# interchangeable.
FRAMES = T.StructType(
    [T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType())]
    + _LOG_POSITION)

# Record headers: named bytes in order; names may repeat, bytes may be null.
HEADERS = T.StructField("headers", T.ArrayType(T.StructType([
    T.StructField("key", STR), T.StructField("value", T.BinaryType())])))

PRODUCT_CATALOG = T.StructType([
    T.StructField("key", STR, False),
    T.StructField("product_id", STR),
    T.StructField("tags", TAGS),
    T.StructField("last_offset", T.LongType(), False),
    T.StructField("updated_at", T.TimestampType(), False),
])

WRITER_SCHEMAS = T.StructType([
    T.StructField("schema_id", T.LongType(), False),
    T.StructField("subject", STR, False),
    T.StructField("version", T.IntegerType(), False),
    T.StructField("schema", STR, False),
])

TABLE_SCHEMAS = {
    "session_events": SESSION_EVENTS,
    "session_frames": FRAMES,
    "product_changes": PRODUCT_CHANGES,
    "product_frames": FRAMES,
    "product_catalog": PRODUCT_CATALOG,
    "writer_schemas": WRITER_SCHEMAS,
}
