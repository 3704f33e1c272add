"""DuckDB SQL pieces for the check queries that test the jobs.

The check queries restate each job's result in plain SQL over the landed
tables (registered as views under their table names).  DuckDB's regex engine
(RE2) differs from java.util.regex in three ways that matter here, so they are
spelled out: ``\\s`` lacks the vertical tab, ``(?i)`` folds Unicode case (the
Kelvin sign would match ``k``), and there is no ``\\p{javaWhitespace}``.
"""

from __future__ import annotations

# Java's \s: space, tab, line feed, vertical tab, form feed, carriage return.
JAVA_SPACE = "[\\t\\n\\x0B\\f\\r ]"
# Java's Character.isWhitespace as a character class.
JAVA_WHITESPACE = ("[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{1680}\\x{2000}-\\x{2006}"
                   "\\x{2008}-\\x{200A}\\x{2028}\\x{2029}\\x{205F}\\x{3000}]")


def strip_sql(expr: str) -> str:
    """Remove U+0000..U+0020 at both ends."""
    return f"regexp_replace({expr}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def blank_sql(expr: str) -> str:
    return f"regexp_full_match({expr}, '{JAVA_WHITESPACE}*')"


def _ascii_nocase(word: str) -> str:
    return "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in word)


def _rule(m: str, pattern: str) -> str:
    v = f"regexp_extract({m}, '{pattern}', 1)"
    return f"(CASE WHEN {blank_sql(v)} THEN NULL ELSE {strip_sql(v)} END)"


def json_rule_sql(m: str, field: str) -> str:
    return _rule(m, f'"{field}"{JAVA_SPACE}*:{JAVA_SPACE}*"?([^",}}]+)')


def kv_rule_sql(m: str, field: str) -> str:
    return _rule(m, f"(?:^|[&;,\\t\\n\\x0B\\f\\r ]){_ascii_nocase(field)}{JAVA_SPACE}*[:=]"
                    f"{JAVA_SPACE}*([^&;,\\t\\n\\x0B\\f\\r ]+)")


def bare_rule_sql(m: str) -> str:
    return f"(CASE WHEN {m} <> '' AND strpos({m}, '=') = 0 AND strpos({m}, ':') = 0 THEN {m} END)"


def cascade_sql(m: str, field: str) -> str:
    """The three-rule cascade over already-stripped metadata ``m``."""
    return f"coalesce({json_rule_sql(m, field)}, {kv_rule_sql(m, field)}, {bare_rule_sql(m)})"


def is_lookup_sql(value: str = "value") -> str:
    t = strip_sql(f"{value}.eventType")
    return (f"coalesce({value} IS NOT NULL AND lower({t}) = 'lookup_product' "
            f"AND length({t}) = 14, false)")


# Session records, one per position, flat, with stripped metadata ``m``.
SESSION_RECORDS_CTE = f"""
records AS (
  SELECT DISTINCT key, value IS NULL AS value_null, value.customerId AS customerId,
         value.eventType AS eventType, value.timestamp AS "timestamp",
         value.metadata AS metadata, partition, "offset", "timestamp" AS record_ts,
         {is_lookup_sql()} AS is_lookup,
         {strip_sql('value.metadata')} AS m
  FROM session_events)"""

# Lookups with product id and session id.
LOOKUPS_CTE = f"""{SESSION_RECORDS_CTE},
lookups AS (
  SELECT *, {cascade_sql('m', 'product_id')} AS product_id,
         coalesce({cascade_sql('m', 'session_id')}, customerId, '') AS session_id
  FROM records WHERE is_lookup)"""

# Product changes, one per position, with effective time and the next
# change's effective time.
CHANGES_CTE = """
changes AS (
  SELECT DISTINCT key, value IS NULL AS tombstone, value.productId AS productId,
         value.tags AS tags, partition, "offset", "timestamp" AS record_ts
  FROM product_changes WHERE key IS NOT NULL),
versions AS (
  SELECT *, max(record_ts) OVER (PARTITION BY key ORDER BY "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS eff
  FROM changes)"""

# Keyed lookups joined to the change in force at their record time.
ASOF_CTE = f"""{LOOKUPS_CTE},{CHANGES_CTE},
seen AS (
  SELECT l.partition, l."offset", max(v."offset") AS seen_offset
  FROM lookups l JOIN versions v ON v.key = l.product_id AND v.eff <= l.record_ts
  GROUP BY l.partition, l."offset"),
enriched AS (
  SELECT l.product_id AS key, l.session_id AS sessionId,
         coalesce(l."timestamp", '') AS "timestamp", l.product_id AS productId,
         coalesce(v.tags, []::VARCHAR[]) AS tags, l.partition, l."offset", l.record_ts
  FROM lookups l
  JOIN seen s ON s.partition = l.partition AND s."offset" = l."offset"
  JOIN versions v ON v.key = l.product_id AND v."offset" = s.seen_offset
  WHERE NOT v.tombstone)"""
