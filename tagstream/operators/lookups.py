"""Session-record operators: position de-duplication, the lookup filter,
product-id re-keying and session ids.

All are narrow, JVM-side projections and filters over the session log, except
``session_records`` which de-duplicates positions (one shuffle).  Filters and
projections are applied before that shuffle so only the needed columns of the
needed rows move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstream.functions import metadata as md
from tagstream.functions.text import is_event_type
from tagstream.schemas import LOOKUP_EVENT_TYPE
from tagstream.sources.tables import distinct_positions, flat_session_events

FLAT_COLUMNS = ["key", "value_null", "customerId", "eventType", "timestamp",
                "metadata", "partition", "offset", "record_ts"]


def is_lookup_flat(event_type: str = LOOKUP_EVENT_TYPE) -> Column:
    """Lookup test over flat session columns (false for null value or type)."""
    return F.coalesce(~F.col("value_null") & is_event_type(F.col("eventType"), event_type),
                      F.lit(False))


def session_records(session_log: DataFrame, columns: list[str] | None = None,
                    where: Column | None = None) -> DataFrame:
    """Flat session records, one per log position.

    ``where`` (over flat columns) is applied before de-duplication; copies of a
    record agree in every column, so both pass or both fail.  ``columns``
    prunes what travels through the de-duplication shuffle; it must include
    ``partition`` and ``offset``.
    """
    flat = flat_session_events(session_log)
    if where is not None:
        flat = flat.where(where)
    if columns is not None:
        flat = flat.select(*columns)
    return distinct_positions(flat)


def filter_event_type(session_log: DataFrame, event_type: str = LOOKUP_EVENT_TYPE,
                      columns: list[str] | None = None) -> DataFrame:
    """Records whose stripped event type equals ``event_type`` ignoring case.

    Values are returned exactly as stored, not trimmed.
    """
    cols = columns or [c for c in FLAT_COLUMNS if c != "value_null"]
    return session_records(session_log, cols, where=is_lookup_flat(event_type))


def with_product_id(records: DataFrame, out: str = "product_id") -> DataFrame:
    """Add the product id extracted from ``metadata`` (null when none)."""
    return records.withColumn(out, md.product_id(F.col("metadata")))


def with_session_id(records: DataFrame, out: str = "session_id") -> DataFrame:
    """Add the session id: metadata, else customerId, else '' (null value -> '')."""
    sid = F.coalesce(md.metadata_session_id(F.col("metadata")), F.col("customerId"), F.lit(""))
    if "value_null" in records.columns:
        sid = F.when(F.col("value_null"), F.lit("")).otherwise(sid)
    return records.withColumn(out, sid)


def rekey_by_product(lookups: DataFrame) -> DataFrame:
    """Key each lookup by the product id in its metadata; drop lookups without one.

    Zero or one row out per row in.  The id is computed once: the
    ``explode(array(..))`` generator materialises it, so the filter on it does
    not make Catalyst inline the regex cascade a second time.
    """
    keyed = lookups.select(
        *[c for c in lookups.columns if c != "key"],
        F.explode(F.array(md.product_id(F.col("metadata")))).alias("key"))
    return keyed.where(F.col("key").isNotNull())
