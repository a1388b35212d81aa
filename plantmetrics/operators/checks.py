"""Data-quality checks: rule violations, repeated keys, broken references and audits.

Parquet tables carry no constraints, so each constraint of the warehouse is a
query that returns its violations.  The loaders run them before writing.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantmetrics.functions.exact import micros_between, micros_to_seconds
from plantmetrics.operators.admission import collapse_copies, row_rules
from plantmetrics.operators.id_blocks import blocks_with_repeats, blocks_with_unmatched, in_blocks
from plantmetrics.operators.intervals import overlap_flags
from plantmetrics.operators.summaries import downtime_micros
from plantmetrics.sources.schemas import LOG_IDS, STAGING_LOGS
from plantmetrics.sources.tables import Staging


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def rule_columns(table: str, df: DataFrame) -> list[str]:
    """Columns the row rules read (long free text is left out)."""
    return [c for c in df.columns if c not in ("remarks", "created_at")]


def check_rows(staging: Staging) -> DataFrame:
    """Violations per log and rule; copies count once; zero counts included."""
    out = []
    for table, df in staging.items():
        rules = row_rules(table)
        rows = collapse_copies(df, table, rule_columns(table, df))
        counts = rows.agg(*(F.count_if(b).alias(n) for n, b in rules))
        stacked = counts.select(F.explode(F.array(*(
            F.struct(F.lit(n).alias("rule_name"), F.col(n).alias("violations"))
            for n, _ in rules))).alias("r"))
        out.append(stacked.select(F.lit(table).alias("table_name"), "r.rule_name",
                                  F.col("r.violations").cast("long").alias("violations")))
    return _union(out)


def repeated_keys(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """One row: how many key values occur on more than one row and how many rows carry them."""
    per = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return per.agg(
        F.count(F.lit(1)).alias("repeated_values"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows_involved"),
    ).select(F.lit(table).alias("table_name"), F.lit("+".join(keys)).alias("key_name"),
             "repeated_values", "rows_involved")


def check_unique(raw: dict[str, DataFrame], admitted_shifts: DataFrame,
                 oee_rows: DataFrame) -> DataFrame:
    """Repeated primary keys and natural codes (raw), shift triples (admitted) and OEE grains.

    Bitmaps find the blocks of ids that hold a repeated one; only rows of those
    blocks are grouped by id, so a log without repeats is never shuffled by id.
    """
    codes = {
        "machine_master": "machine_code",
        "product_master": "product_code",
        "downtime_reasons": "reason_code",
        "scrap_reasons": "scrap_reason_code",
    }
    ids = {t: raw[t].select(key) for t, key in LOG_IDS.items()}
    blocks = blocks_with_repeats(ids)
    checks = [repeated_keys(in_blocks(df, LOG_IDS[t], blocks[t]), t, [LOG_IDS[t]]) for t, df in ids.items()]
    checks += [repeated_keys(raw[t].select(k), t, [k]) for t, k in codes.items()]
    checks.append(repeated_keys(admitted_shifts, "shift_log",
                                ["shift_date", "machine_code", "shift_type"]))
    checks.append(repeated_keys(oee_rows, "oee_by_shift",
                                ["date_key", "machine_code", "product_code", "shift_type"]))
    return _union(checks)


def broken_references(child: DataFrame, child_id: str, column: str, parent: DataFrame,
                      parent_column: str, name: str) -> DataFrame:
    """One row: distinct child ids whose non-null ``column`` matches no parent value exactly."""
    values = parent.select(F.col(parent_column).alias(column)).where(
        F.col(column).isNotNull()).distinct()
    refs = child.select(child_id, column).where(F.col(column).isNotNull())
    # Copies share their value, so they collapse after the join, when few rows are left.
    missing = refs.join(values, column, "left_anti").select(child_id).distinct()
    return missing.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(name).alias("reference"), "violations")


def check_references(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking a reference from a log to its shift or to a master code.

    Bitmaps find the blocks of shift ids where a log names a missing shift; only
    rows of those blocks are compared one by one, so a sound log is never
    shuffled by shift.
    """
    refs = [
        ("shift_log", "machine_code", "machine_master", "machine_code"),
        ("production_log", "product_code", "product_master", "product_code"),
        ("quality_log", "product_code", "product_master", "product_code"),
        ("downtime_events", "downtime_reason_code", "downtime_reasons", "reason_code"),
        ("quality_log", "scrap_reason_code", "scrap_reasons", "scrap_reason_code"),
    ]
    shift = "shift_log_id"
    shifts = raw["shift_log"].select(shift)
    blocks = blocks_with_unmatched({t: raw[t].select(shift) for t in STAGING_LOGS if t != "shift_log"}, shifts)
    return _union([
        broken_references(in_blocks(raw[t], shift, found), LOG_IDS[t], shift, in_blocks(shifts, shift, found), shift, f"{t}.{shift}")
        for t, found in blocks.items()
    ] + [
        broken_references(raw[c], LOG_IDS[c], col, raw[p], pcol, f"{c}.{col}")
        for c, col, p, pcol in refs
    ])


def staging_row_counts(staging: Staging) -> DataFrame:
    """Rows per staging log; stops, runs and counts only of shifts in ``shift_log``.

    Rows are counted per shift before the join, so a shift with very many
    stops adds one partial row per task.
    """
    shifts = staging.shift_log.select("shift_log_id")
    out = []
    for t, df in staging.items():
        if t == "shift_log":
            rows = df.agg(F.count(F.lit(1)).alias("row_count"))
        else:
            per_shift = df.groupBy("shift_log_id").agg(F.count(F.lit(1)).alias("_n"))
            rows = per_shift.join(shifts, "shift_log_id", "left_semi").agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"))
        out.append(rows.select(F.lit(t).alias("table_name"), "row_count"))
    return _union(out)


def shift_audit(shifts: DataFrame, stops: DataFrame) -> DataFrame:
    """Each admitted shift's length and stop seconds recomputed from its admitted stops.

    Stops are rolled up per shift before the join, so a shift with very many
    stops adds one partial row per task.
    """
    down = downtime_micros(stops)
    joined = shifts.select("shift_log_id", "shift_start_time", "shift_end_time").join(
        down, "shift_log_id", "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "shift_log_id",
        micros_to_seconds(micros_between("shift_start_time", "shift_end_time"))
        .alias("shift_length_sec"),
        micros_to_seconds(F.coalesce("planned_us", zero)).alias("planned_downtime_sec"),
        micros_to_seconds(F.coalesce("unplanned_us", zero)).alias("unplanned_downtime_sec"),
        F.coalesce("stop_count", zero).alias("stop_count"),
    )


def orphan_quality(shifts: DataFrame, counts: DataFrame, runs: DataFrame) -> DataFrame:
    """Admitted quality rows without an admitted run of the same shift and product.

    Quality rows are first counted per shift and product, so the joins see one
    row per pair however many entries a pair has.
    """
    pairs = runs.select("shift_log_id", "product_code").distinct()
    per_pair = counts.groupBy("shift_log_id", "product_code").agg(F.count(F.lit(1)).alias("_n"))
    admitted = per_pair.join(shifts.select("shift_log_id"), "shift_log_id", "left_semi")
    return admitted.join(pairs, ["shift_log_id", "product_code"], "left_anti").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("orphan_rows"))


def stop_overlap_audit(shifts: DataFrame, stops: DataFrame) -> DataFrame:
    """Stops overlapping another stop of their shift, or reaching outside the shift."""
    flagged = overlap_flags(stops.select("downtime_event_id", "shift_log_id", "start_time",
                                         "end_time"),
                            "shift_log_id", "start_time", "end_time", "downtime_event_id")
    bounds = shifts.select("shift_log_id", "shift_start_time", "shift_end_time")
    out = flagged.join(bounds, "shift_log_id").select(
        "downtime_event_id", "shift_log_id", "overlaps_other",
        ((F.col("start_time") < F.col("shift_start_time"))
         | (F.col("end_time") > F.col("shift_end_time"))).alias("outside_shift"))
    return out.where(F.col("overlaps_other") | F.col("outside_shift"))


def late_arrival_report(admitted: Staging, late_after_hours: int = 24) -> DataFrame:
    """Per log and month of the shift: rows, rows loaded late and rows without a load time."""
    shifts = admitted.shift_log.select(
        "shift_log_id", F.year("shift_date").alias("year"), F.month("shift_date").alias("month"),
        "shift_end_time")
    limit = F.timestamp_add("HOUR", F.lit(late_after_hours), F.col("shift_end_time"))

    def per_month(table: str, rows: DataFrame) -> DataFrame:
        if table == "shift_log":
            tagged = rows.select("created_at", F.year("shift_date").alias("year"),
                                 F.month("shift_date").alias("month"), "shift_end_time")
        else:
            tagged = rows.select("shift_log_id", "created_at").join(shifts, "shift_log_id")
        return tagged.groupBy("year", "month").agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col("created_at") > limit).alias("late_rows"),
            F.count_if(F.col("created_at").isNull()).alias("unknown_load_time"),
        ).select(F.lit(table).alias("table_name"), "year", "month", "row_count", "late_rows",
                 "unknown_load_time")

    return _union([per_month(t, df) for t, df in admitted.items()])


def downtime_reconciliation(base: DataFrame, stops: DataFrame, reason_codes: DataFrame) -> DataFrame:
    """Per shift on a known machine: logged stops against downtime fact rows, with the reasons."""
    known = reason_codes.select("downtime_reason_code", F.lit(True).alias("_known"))
    tagged = stops.select("shift_log_id", "downtime_reason_code", "start_time", "end_time").join(
        known, "downtime_reason_code", "left")
    zero_len = F.col("end_time") == F.col("start_time")
    unknown = F.col("_known").isNull()
    per = tagged.groupBy("shift_log_id").agg(
        F.count(F.lit(1)).alias("logged_stops"),
        F.count_if(zero_len).alias("zero_length_stops"),
        F.count_if(unknown).alias("unknown_reason_stops"),
        F.count_if(~zero_len & ~unknown).alias("fact_stops"))
    return per.join(base.select("shift_log_id"), "shift_log_id", "left_semi").where(
        F.col("fact_stops") < F.col("logged_stops")).select(
        "shift_log_id", "logged_stops", "zero_length_stops", "unknown_reason_stops", "fact_stops")


def planned_flag_mismatch(shifts: DataFrame, stops: DataFrame, reasons: DataFrame) -> DataFrame:
    """Per known reason: stops, stops whose planned flag differs from the reason's, and those flagged planned."""
    per_shift = stops.groupBy("shift_log_id", "downtime_reason_code", "is_planned").agg(
        F.count(F.lit(1)).alias("_n")).join(shifts.select("shift_log_id"), "shift_log_id",
                                            "left_semi")
    per = per_shift.groupBy("downtime_reason_code", "is_planned").agg(F.sum("_n").alias("_n"))
    dim = reasons.select(F.col("reason_code").alias("downtime_reason_code"),
                         F.col("is_planned").alias("_reason_planned"))
    differs = F.col("is_planned") != F.col("_reason_planned")
    return per.join(dim, "downtime_reason_code").groupBy(
        F.col("downtime_reason_code").alias("reason_code")).agg(
        F.sum("_n").cast("long").alias("stop_count"),
        F.coalesce(F.sum(F.when(differs, F.col("_n"))), F.lit(0)).cast("long")
        .alias("mismatched_stops"),
        F.coalesce(F.sum(F.when(differs & F.col("is_planned"), F.col("_n"))), F.lit(0))
        .cast("long").alias("mismatched_planned"))


def missing_shift_logs(machine_codes: DataFrame, base: DataFrame, start: dt.date,
                       end: dt.date, shifts_per_day: int = 3) -> DataFrame:
    """Per machine and month of the calendar: scheduled, logged and missing shift slots.

    Logged slots are counted from the shifts themselves (distinct date and type
    inside the calendar), so the schedule never has to be joined row by row.
    """
    in_range = (F.col("shift_date") >= F.lit(start)) & (F.col("shift_date") <= F.lit(end))
    logged = base.where(in_range).select(
        "machine_code", "shift_date", "shift_type").distinct().groupBy(
        "machine_code", F.year("shift_date").alias("year"),
        F.month("shift_date").alias("month")).agg(F.count(F.lit(1)).alias("logged_shifts"))
    months = F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))
    days = machine_codes.select("machine_code").distinct().select(
        "machine_code", F.explode(months).alias("d")).groupBy(
        "machine_code", F.year("d").alias("year"), F.month("d").alias("month")).agg(
        (F.count(F.lit(1)) * shifts_per_day).alias("scheduled_shifts"))
    out = days.join(logged, ["machine_code", "year", "month"], "left")
    logged_n = F.coalesce("logged_shifts", F.lit(0)).cast("long")
    return out.select("machine_code", F.col("year").cast("int"), F.col("month").cast("int"),
                      F.col("scheduled_shifts").cast("long"), logged_n.alias("logged_shifts"),
                      (F.col("scheduled_shifts") - logged_n).cast("long").alias("missing_shifts"))


__all__ = [
    "check_rows", "check_unique", "check_references", "staging_row_counts", "shift_audit",
    "orphan_quality", "stop_overlap_audit", "late_arrival_report", "downtime_reconciliation",
    "planned_flag_mismatch", "missing_shift_logs", "STAGING_LOGS",
]
