"""Ordered scans within a group (running max, previous row, next row) that do
not put a whole group into one task.

A plain ``Window.partitionBy(group).orderBy(offset)`` sends every row of a group
to one task.  Groups here are product keys, customers or log partitions, and one
of them can hold a large share of all rows.  So each group is cut into segments
of consecutive order values (``floor(order / segment_size)``).  One window scans
each segment; one summary row per segment (its maximum, first and last row) is
scanned per group and carries the values across segments.  The result equals the
plain window.  All scans that a job needs come from one window and one summary.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENT = "_segment"

# Segment width in order units (log offsets).  A segment is one task-sized
# piece of a group; 2**20 offsets is comfortably small for one task and large
# enough that ordinary groups fit in one segment.
DEFAULT_SEGMENT_SIZE = 1 << 20


@dataclass(frozen=True)
class RunningMax:
    """The largest ``value`` of the group's rows up to this one, or before it."""
    value: str
    inclusive: bool = True


@dataclass(frozen=True)
class Neighbour:
    """A struct of ``columns`` of the group's next or previous row; null at its end."""
    columns: tuple[str, ...]
    following: bool

    @property
    def packed(self) -> Column:
        return F.struct(*[F.col(c).alias(c) for c in self.columns])


def ordered_scan(df: DataFrame, by: Sequence[str], order: str,
                 outputs: dict[str, RunningMax | Neighbour],
                 segment_size: int | None = None) -> DataFrame:
    """``df`` with a column for each of ``outputs``.

    ``order`` is an integer column, unique within a group; the ``by`` columns
    hold no nulls.  ``df`` is read twice.
    """
    by = list(by)
    cut = df.withColumn(SEGMENT, F.floor(F.col(order) / F.lit(segment_size or DEFAULT_SEGMENT_SIZE)).cast("long"))
    rows = Window.partitionBy(*by, SEGMENT).orderBy(order)
    segments = Window.partitionBy(*by).orderBy(SEGMENT)
    local, summed, carried, joined = {}, [], [], {}
    for name, scan in outputs.items():
        if isinstance(scan, RunningMax):
            local[f"_local_{name}"] = F.max(scan.value).over(
                rows.rowsBetween(Window.unboundedPreceding, 0 if scan.inclusive else -1))
            summed.append(F.max(scan.value).alias(name))
            carried.append(F.max(name).over(segments.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_carry_{name}"))
            joined[name] = F.greatest(f"_local_{name}", f"_carry_{name}")
        else:
            end, step = (F.min_by, F.lead) if scan.following else (F.max_by, F.lag)
            local[f"_local_{name}"] = step(scan.packed).over(rows)
            summed.append(end(scan.packed, F.col(order)).alias(name))
            carried.append(step(name).over(segments).alias(f"_carry_{name}"))
            joined[name] = F.coalesce(f"_local_{name}", f"_carry_{name}")
    summary = cut.groupBy(*by, SEGMENT).agg(*summed).select(*by, SEGMENT, *carried)
    return (cut.withColumns(local).join(summary, [*by, SEGMENT], "left")
            .select(*df.columns, *[c.alias(n) for n, c in joined.items()]))


def running_max(df: DataFrame, by: Sequence[str], order: str, value: str, out: str,
                inclusive: bool = True, segment_size: int | None = None) -> DataFrame:
    """``out`` = max of ``value`` over the group's rows ordered at or before
    this row (``inclusive``) or strictly before it."""
    return ordered_scan(df, by, order, {out: RunningMax(value, inclusive)}, segment_size)


def previous_row(df: DataFrame, by: Sequence[str], order: str, cols: Sequence[str],
                 out: str, segment_size: int | None = None) -> DataFrame:
    """``out`` = struct of ``cols`` from the group's previous row in order,
    or null for the group's first row."""
    return ordered_scan(df, by, order, {out: Neighbour(tuple(cols), False)}, segment_size)


def next_row(df: DataFrame, by: Sequence[str], order: str, cols: Sequence[str],
             out: str, segment_size: int | None = None) -> DataFrame:
    """``out`` = struct of ``cols`` from the group's next row in order, or null
    for the group's last row."""
    return ordered_scan(df, by, order, {out: Neighbour(tuple(cols), True)}, segment_size)
