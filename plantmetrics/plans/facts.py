"""Named jobs for the shift roll-ups and the three facts.

Each job takes a session and the folder holding the plant's tables and
returns a lazy DataFrame over admitted staging.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantmetrics.operators import facts, summaries
from plantmetrics.operators.admission import of_admitted_shifts
from plantmetrics.plans.context import Plant


def oee_by_shift(spark: SparkSession, root: str) -> DataFrame:
    """Availability, performance, quality and OEE with durations and counts per shift and product."""
    return Plant(spark, root).oee


def shift_base(spark: SparkSession, root: str) -> DataFrame:
    """Admitted shifts on known machines with date key and exact length."""
    p = Plant(spark, root)
    return facts.shift_base(p.admitted.shifts, p.codes.machines)


def time_budget(spark: SparkSession, root: str) -> DataFrame:
    """Planned production time and operating time per shift on a known machine."""
    p = Plant(spark, root)
    base = facts.shift_base_micros(p.admitted.shifts, p.codes.machines).select(
        "shift_log_id", "length_us")
    return facts.time_budget(base, p.admitted.stops)


def downtime_summary(spark: SparkSession, root: str) -> DataFrame:
    """Planned and unplanned stop seconds per admitted shift with stops."""
    p = Plant(spark, root)
    return of_admitted_shifts(summaries.downtime_summary(p.admitted.stops), p.admitted.shifts)


def production_summary(spark: SparkSession, root: str) -> DataFrame:
    """Largest cycle time and cavities, strokes and pieces per shift and product."""
    p = Plant(spark, root)
    return of_admitted_shifts(summaries.production_summary(p.admitted.runs), p.admitted.shifts)


def quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Good and scrap pieces per shift and product."""
    p = Plant(spark, root)
    return of_admitted_shifts(summaries.quality_summary(p.admitted.counts), p.admitted.shifts)


def downtime_fact(spark: SparkSession, root: str) -> DataFrame:
    """Event-level downtime fact: one row per stop of positive length on known codes."""
    return Plant(spark, root).downtime


def scrap_fact(spark: SparkSession, root: str) -> DataFrame:
    """Event-level scrap fact: one row per quality entry with scrap on known codes."""
    return Plant(spark, root).scrap
