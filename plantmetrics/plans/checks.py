"""Named data-quality and audit jobs over the raw or admitted staging logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from plantmetrics.operators import checks as C
from plantmetrics.operators import facts
from plantmetrics.operators.admission import admitted_shifts, rule_admitted
from plantmetrics.sources.tables import Staging
from plantmetrics.plans.context import Plant

CALENDAR_START = dt.date(2026, 1, 1)
CALENDAR_END = dt.date(2026, 12, 31)

_RAW = ("shift_log", "downtime_events", "production_log", "quality_log", "machine_master",
        "product_master", "downtime_reasons", "scrap_reasons")


def _raw(p: Plant) -> dict[str, DataFrame]:
    return {t: p.table(t) for t in _RAW}


def check_rows(spark: SparkSession, root: str) -> DataFrame:
    """Violations of each staging row rule, per log."""
    return C.check_rows(Plant(spark, root).staging)


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Repeated keys, codes, shift triples and OEE grains."""
    p = Plant(spark, root)
    shifts = admitted_shifts(p.staging.shift_log, ["shift_log_id", "shift_date", "machine_code",
                                                   "shift_type"])
    return C.check_unique(_raw(p), shifts, p.oee)


def check_references(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking a reference to their shift or to a master code."""
    return C.check_references(_raw(Plant(spark, root)))


def staging_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Admitted rows per staging log."""
    a = Plant(spark, root).admitted
    return C.staging_row_counts(Staging(
        shift_log=a.shifts, downtime_events=a.stops, production_log=a.runs, quality_log=a.counts))


def shift_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every admitted shift's length and stop seconds recomputed from raw stops."""
    p = Plant(spark, root)
    return C.shift_audit(p.admitted.shifts, p.admitted.stops)


def orphan_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality entries with no production run for the same shift and product."""
    p = Plant(spark, root)
    return C.orphan_quality(p.admitted.shifts, p.admitted.counts, p.admitted.runs)


def stop_overlap_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stops overlapping another stop of their shift or reaching outside it."""
    p = Plant(spark, root)
    return C.stop_overlap_audit(p.admitted.shifts, p.admitted.stops)


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows loaded more than a day after their shift ended, per log and month."""
    p = Plant(spark, root)
    st = p.staging

    def loaded(table: str, id_col: str) -> DataFrame:
        return rule_admitted(st.get(table), table, [id_col, "shift_log_id", "created_at"])

    # Children are restricted to admitted shifts by the join that dates them.
    return C.late_arrival_report(Staging(
        shift_log=admitted_shifts(st.shift_log, ["shift_log_id", "shift_date", "shift_end_time",
                                                 "created_at"]),
        downtime_events=loaded("downtime_events", "downtime_event_id"),
        production_log=loaded("production_log", "production_log_id"),
        quality_log=loaded("quality_log", "quality_log_id"),
    ))


def downtime_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Shifts whose logged stops are not all in the downtime fact, and why."""
    p = Plant(spark, root)
    base = facts.shift_base_micros(p.admitted.shifts, p.codes.machines)
    return C.downtime_reconciliation(base, p.admitted.stops, p.codes.reasons)


def planned_flag_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Stops whose planned flag disagrees with their reason's flag, per reason."""
    p = Plant(spark, root)
    return C.planned_flag_mismatch(p.admitted.shifts, p.admitted.stops, p.reasons)


def missing_shift_logs(spark: SparkSession, root: str, start: dt.date = CALENDAR_START,
                       end: dt.date = CALENDAR_END) -> DataFrame:
    """Scheduled shift slots against logged ones per machine and month."""
    p = Plant(spark, root)
    base = facts.shift_base_micros(p.admitted.shifts, p.codes.machines)
    return C.missing_shift_logs(p.codes.machines, base, start, end)

