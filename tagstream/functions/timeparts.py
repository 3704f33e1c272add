"""UTC calendar parts of record times, whatever the session time zone.

``to_date`` and ``date_trunc`` follow ``spark.sql.session.timeZone``; record
days and hours here are UTC by definition, so they are computed from the
instant itself (microseconds since the epoch).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000
_HOUR_US = 3_600_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(us / F.lit(_DAY_US)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The timestamp truncated to its UTC hour."""
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(F.floor(us / F.lit(_HOUR_US)) * F.lit(_HOUR_US))
