"""Text tests shared by the filters and extractors, as built-in Spark expressions.

The session producers trim with the classic "drop every character up to and
including U+0020" rule and test blankness with the Unicode white-space rule that
excludes no-break spaces.  Spark's one-argument ``trim`` only removes spaces,
so both rules are spelled out here.  Everything stays JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagstream.schemas import LOOKUP_EVENT_TYPE

# The 33 characters U+0000 to U+0020 that trimming removes at both ends.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# Blank: empty, or only white space in the sense of java.lang.Character
# (U+0009-U+000D, U+001C-U+001F and space separators other than the no-break
# ones U+00A0, U+2007, U+202F).  \A and \z anchor at the true ends; ``$`` would
# also match before a trailing line terminator such as U+0085.
BLANK_PATTERN = r"\A\p{javaWhitespace}*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_control(c: Column | str) -> Column:
    """Remove U+0000..U+0020 from both ends; null stays null."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def is_blank(c: Column | str) -> Column:
    """True for empty or white-space-only text, null for null."""
    return _col(c).rlike(BLANK_PATTERN)


def is_event_type(event_type: Column | str, wanted: str = LOOKUP_EVENT_TYPE) -> Column:
    """The lookup test: the stripped type equals ``wanted`` ignoring case.

    Case is compared per character (a character matches when equal, equal in
    upper case, or equal in lower case after upper-casing), so the Kelvin sign
    matches ``k``.  Lower-casing both sides gives the same answer as long as
    ``wanted`` is ASCII; the length check rules out characters whose lower-case
    form has another length.  Null types give false.
    """
    stripped = strip_control(event_type)
    target = wanted.lower()
    return F.coalesce(
        (F.lower(stripped) == F.lit(target)) & (F.length(stripped) == F.lit(len(wanted))),
        F.lit(False))


def is_lookup(value: Column | str = "value") -> Column:
    """A session record is a product lookup: value and eventType present and matching."""
    v = _col(value)
    return F.coalesce(v.isNotNull() & is_event_type(v.getField("eventType")), F.lit(False))
