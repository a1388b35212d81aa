"""Overlap of time intervals within a group, without pairing rows and without one task per group.

A stop overlaps another stop of its shift when they share a stretch of
positive length.  Sorted by (start, end, id), stop *i* overlaps an earlier
stop exactly when the largest end among earlier stops is after its start, and
a later one exactly when the smallest start among later positive-length stops
is before its end.  Both are prefix/suffix scans.

The scans are distributed: a group is cut into slices of fixed length by start
time, so a very large group is split over many tasks.  Each slice is scanned
alone; a carry per (group, slice) — one row per slice a group spans — brings in
what earlier and later slices hold.  The slice follows from the row itself, so
every plan and every rerun agrees on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def overlap_flags(rows: DataFrame, group: str, start: str, end: str, row_id: str,
                  slice_seconds: int = 600) -> DataFrame:
    """Add ``overlaps_other``: the row shares a positive-length stretch with another row of its group."""
    order = [start, end, row_id]
    positive = F.col(end) > F.col(start)
    # Rows without a start sort first, so they form the first slice.
    slice_ = F.floor(F.unix_seconds(start) / slice_seconds)
    sliced = rows.withColumn("_slice", F.coalesce(slice_, F.lit(-1 << 62)))

    local = Window.partitionBy(group, "_slice").orderBy(*order)
    before = local.rowsBetween(Window.unboundedPreceding, -1)
    after = local.rowsBetween(1, Window.unboundedFollowing)
    scanned = sliced.withColumn("_prev_end", F.max(end).over(before)).withColumn(
        "_next_start", F.min(F.when(positive, F.col(start))).over(after))

    per_slice = sliced.groupBy(group, "_slice").agg(
        F.max(end).alias("_slice_end"),
        F.min(F.when(positive, F.col(start))).alias("_slice_start"))
    # One row per slice of a group: bounded by the length of the group.
    across = Window.partitionBy(group).orderBy("_slice")
    carries = per_slice.select(
        group, "_slice",
        F.max("_slice_end").over(across.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry_end"),
        F.min("_slice_start").over(across.rowsBetween(1, Window.unboundedFollowing))
        .alias("_carry_start"))

    joined = scanned.join(carries, [group, "_slice"], "left")
    prev_end = F.greatest("_prev_end", "_carry_end")
    next_start = F.least("_next_start", "_carry_start")
    flag = positive & (F.coalesce(prev_end > F.col(start), F.lit(False))
                       | F.coalesce(next_start < F.col(end), F.lit(False)))
    return joined.withColumn("overlaps_other", flag).drop(
        "_slice", "_prev_end", "_next_start", "_carry_end", "_carry_start")


def covered_micros(rows: DataFrame, group: str, start: str, end: str, marked: str,
                   slice_seconds: int = 600) -> DataFrame:
    """Per group: ``covered_us``, the time under at least one row, and ``marked_us``, that under a ``marked`` one.

    Ordered by start, a row adds what reaches past the largest end before it.  Rows must end after they start.
    """
    sliced = rows.withColumn("_slice", F.floor(F.unix_seconds(start) / slice_seconds))
    before = Window.partitionBy(group, "_slice").orderBy(start, end).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    ends = {"_any": F.col(end), "_marked": F.when(F.col(marked), F.col(end))}
    scanned = sliced.withColumns({name: F.max(value).over(before) for name, value in ends.items()})
    per_slice = sliced.groupBy(group, "_slice").agg(*(F.max(value).alias(name) for name, value in ends.items()))
    carries = per_slice.select(group, "_slice", *(F.max(name).over(across).alias(f"{name}_carry") for name in ends))

    def added(name: str):
        reached = F.greatest(start, name, f"{name}_carry")
        return F.greatest(F.unix_micros(end) - F.unix_micros(reached), F.lit(0))

    return scanned.join(carries, [group, "_slice"]).groupBy(group).agg(
        F.sum(added("_any")).alias("covered_us"),
        F.coalesce(F.sum(F.when(F.col(marked), added("_marked"))), F.lit(0)).alias("marked_us"))
