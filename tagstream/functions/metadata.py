"""Values out of free-text session metadata, by pattern matching.

Metadata arrives as flat or nested JSON, ``k=v`` / ``k:v`` pairs separated by
``&``, ``;``, ``,`` or white space, URL paths, search text or a bare id.  A
field's value is found by a fixed three-rule cascade over the trimmed text:

1. JSON-style: the first ``"F"\\s*:\\s*"?([^",}]+)`` anywhere (case-sensitive).
2. Key/value: the first ``(?i)(?:^|[&;,\\s])F\\s*[:=]\\s*([^&;,\\s]+)``.
3. Bare value: text containing neither ``=`` nor ``:`` is itself the value,
   whichever field was asked for.

Only the first match of each pattern counts; a blank capture makes that rule
fail and the next one is tried.  A capture is trimmed, never unescaped.  This is
deliberately not JSON or URL parsing: ``{"product_id":null}`` yields the text
``null`` and ``{"a":{"product_id":"7"}}`` yields ``7``.

Spark's ``regexp_extract`` runs ``java.util.regex`` with leftmost-first
backtracking, so the patterns behave exactly as written (``\\s`` is ASCII white
space, ``(?i)`` is ASCII case folding).  All of it compiles to JVM code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagstream.functions.text import is_blank, strip_control
from tagstream.schemas import PRODUCT_ID_FIELD, SESSION_ID_FIELD


def _quote(field: str) -> str:
    """The field name as a regex literal (\\Q..\\E, like Pattern.quote)."""
    return "\\Q" + field.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def json_field_pattern(field: str) -> str:
    return '"' + _quote(field) + '"\\s*:\\s*"?([^",}]+)'


def kv_field_pattern(field: str) -> str:
    return "(?i)(?:^|[&;,\\s])" + _quote(field) + "\\s*[:=]\\s*([^&;,\\s]+)"


def trimmed_metadata(metadata: Column) -> Column:
    """Metadata with U+0000..U+0020 removed at both ends (null stays null)."""
    return strip_control(metadata)


def _first_capture(m: Column, pattern: str) -> Column:
    # regexp_extract gives "" when nothing matches; "" is blank, so no match and
    # a blank capture both become null.
    v = F.regexp_extract(m, pattern, 1)
    return F.when(~is_blank(v), strip_control(v))


def json_field(m: Column, field: str) -> Column:
    """Rule 1 over already-trimmed metadata ``m``."""
    return _first_capture(m, json_field_pattern(field))


def kv_field(m: Column, field: str) -> Column:
    """Rule 2 over already-trimmed metadata ``m``."""
    return _first_capture(m, kv_field_pattern(field))


def bare_value(m: Column) -> Column:
    """Rule 3 over already-trimmed metadata ``m``."""
    return F.when((m != F.lit("")) & ~m.contains("=") & ~m.contains(":"), m)


def metadata_value(metadata: Column, field: str) -> Column:
    """The cascade JSON, then key/value, then bare value for ``field``."""
    m = trimmed_metadata(metadata)
    return F.coalesce(json_field(m, field), kv_field(m, field), bare_value(m))


def product_id(metadata: Column) -> Column:
    return metadata_value(metadata, PRODUCT_ID_FIELD)


def metadata_session_id(metadata: Column) -> Column:
    """The session id named in the metadata, before any fallback."""
    return metadata_value(metadata, SESSION_ID_FIELD)


def session_id(value: Column) -> Column:
    """Session id of a session record: metadata, else customerId, else ''.

    ``value`` is the session value struct; a null value gives ''.
    """
    return F.coalesce(metadata_session_id(value.getField("metadata")),
                      value.getField("customerId"), F.lit(""))

