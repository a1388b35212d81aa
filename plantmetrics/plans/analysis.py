"""Named analysis jobs: deeper questions that the standing reports raise."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantmetrics.functions.exact import micros_between, micros_to_seconds
from plantmetrics.operators import analysis as A
from plantmetrics.operators import facts
from plantmetrics.operators.admission import rule_admitted
from plantmetrics.operators.summaries import downtime_summary
from plantmetrics.plans.context import Plant
from plantmetrics.sources.tables import Staging

INITIATIVE_START = dt.date(2026, 3, 1)
FORECAST_START = dt.date(2026, 12, 1)


def audit_chosen_shift(spark: SparkSession, root: str, shift_log_id: int = 1) -> DataFrame:
    """Length and stop seconds of one shift, straight from its raw stops, for when its OEE is questioned."""
    staging, chosen = Plant(spark, root).staging, F.col("shift_log_id") == shift_log_id
    # Only the chosen shift's rows leave the scans.
    shift = rule_admitted(staging.shift_log.where(chosen), "shift_log", facts.FACT_INPUTS["shift_log"])
    stops = rule_admitted(staging.downtime_events.where(chosen), "downtime_events", facts.FACT_INPUTS["downtime_events"])
    seconds = [F.coalesce(f"{kind}_downtime_sec", F.lit(0)).cast("decimal(18,6)").alias(f"{kind}_dt_sec") for kind in ("planned", "unplanned")]
    return shift.join(downtime_summary(stops), "shift_log_id", "left").select(
        "shift_log_id", "machine_code", "shift_type", "shift_date",
        micros_to_seconds(micros_between("shift_start_time", "shift_end_time")).alias("shift_duration_sec"), *seconds)


def dashboard_cube(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's figures for every setting of its plant, month and machine slicers."""
    p = Plant(spark, root)
    return A.dashboard_cube(p.oee, p.downtime, p.scrap, p.machines)


def initiative_effect(spark: SparkSession, root: str, start: dt.date = INITIATIVE_START) -> DataFrame:
    """Each machine's average OEE before and after a maintenance initiative, and whether the change exceeds chance."""
    return A.initiative_effect(Plant(spark, root).oee, start)


def scrap_control_chart(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a product's scrap rate on a machine left its normal range."""
    return A.scrap_control_chart(Plant(spark, root).oee)


def changeover_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Set-up time by product sequence, for planning the order of runs."""
    p = Plant(spark, root)
    machines = p.admitted.unplaced_shifts.join(p.codes.machines, "machine_code").select("shift_log_id", "machine_code")
    runs = rule_admitted(p.staging.production_log, "production_log", ["production_log_id", "shift_log_id", "product_code", "start_time"])
    setups = p.reasons.where("category = 'Setup'").select("reason_code")
    stops = facts.downtime_fact(p.admitted, p.codes, also=("start_time",)).join(setups, "reason_code", "left_semi")
    return A.changeover_matrix(runs.join(machines, "shift_log_id"), stops)


def unplanned_downtime_forecast(spark: SparkSession, root: str, start: dt.date = FORECAST_START) -> DataFrame:
    """Expected unplanned minutes of coming shifts, to plan maintenance where stops are likely."""
    p = Plant(spark, root)
    return A.downtime_forecast(facts.shift_budget(p.admitted, p.codes), start)


def overlap_free_availability(spark: SparkSession, root: str) -> DataFrame:
    """Availability per shift when overlapping stops count once, beside the reported figure."""
    p = Plant(spark, root)
    return A.overlap_free_availability(facts.shift_budget(p.admitted, p.codes), p.admitted.unplaced_shifts, p.admitted.stops)


def unknown_code_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Codes the masters don't know, the rows each keeps out of the facts, and the code probably meant."""
    p = Plant(spark, root)
    m, a = p.masters, p.admitted
    machines, products = m.machine_master.select("machine_code"), m.product_master.select("product_code")
    reasons, defects = m.downtime_reasons.select("reason_code"), m.scrap_reasons.select("scrap_reason_code")
    references = [("shift_log", a.shifts, "machine_code", machines), ("production_log", a.runs, "product_code", products),
                  ("quality_log", a.counts, "product_code", products), ("downtime_events", a.stops, "downtime_reason_code", reasons),
                  ("quality_log", a.counts, "scrap_reason_code", defects)]
    return reduce(DataFrame.unionByName, (
        A.unknown_codes(rows, column, a.shifts, master.toDF("code"), f"{log}.{column}") for log, rows, column, master in references))


def published_by_close(staging: Staging) -> Staging:
    """The log rows loaded before their month closed: 00:00 UTC on the second day after the month of their shift.

    Rows without a load time count as loaded in time; children of a shift that came late are left out.
    """
    close = F.unix_date(F.add_months(F.trunc("shift_date", "month"), 1)) + 1
    in_time = F.col("created_at").isNull() | (F.unix_micros("created_at") < F.col("_close") * F.lit(86_400_000_000))
    shifts = staging.shift_log.withColumn("_close", close).where(in_time)
    months = shifts.select("shift_log_id", "_close").distinct()
    rest = (df.join(months, "shift_log_id").where(in_time).select(*df.columns)
            for df in (staging.downtime_events, staging.production_log, staging.quality_log))
    return Staging(shifts.drop("_close"), *rest)


def oee_restatement(spark: SparkSession, root: str) -> DataFrame:
    """How far each month's average OEE moved after month close, once late rows had arrived."""
    p = Plant(spark, root)
    first = facts.oee_by_shift(facts.prepare(published_by_close(p.staging)), p.codes)
    return A.restatement(first, p.oee)


def stop_chains(spark: SparkSession, root: str, within: dt.timedelta = dt.timedelta(hours=2)) -> DataFrame:
    """Unplanned stops that seem to trigger others, for root causes that single-reason reports hide."""
    p = Plant(spark, root)
    return A.stop_chains(facts.downtime_fact(p.admitted, p.codes, also=("start_time", "end_time")).where(~F.col("is_planned")), within)
