"""The OEE fact and the event-level downtime and scrap facts.

Inputs are staging logs whose rows already pass their row rules with copies
collapsed (see :mod:`plantmetrics.operators.admission`); the joins to admitted
shifts here complete the admission, so the results are over admitted staging.

OEE per shift and product (all durations in exact microseconds):

* L = shift length; P, U = summed planned and unplanned stop lengths;
* T = L - P (may be negative), O = max(0, T - U);
* C = largest cycle time of the product's runs, pieces = Σ strokes × cavities;
* I = min(pieces × C, O);
* availability r(O, T), performance r(I, O), quality r(good, good + scrap),
  OEE r(I × good, T × (good + scrap)), where r rounds the exact quotient half
  up to 4 places and is 0 when the divisor is not positive.

OEE is formed from the unrounded factors in one division, so it is not the
product of the three stored ratios.  Each product of a multi-product shift is
charged the whole shift's time, as the warehouse always has.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantmetrics.functions.exact import (
    date_key,
    micros_between,
    micros_to_seconds,
    minutes2,
    ratio4,
    round_seconds2,
    wide,
)
from plantmetrics.operators.admission import admitted_shifts, collapse_copies, collapse_few_copies, passes_rules, rule_admitted
from plantmetrics.operators.keys import bounded_broadcasts
from plantmetrics.operators.summaries import downtime_micros, production_summary, quality_summary
from plantmetrics.sources.schemas import LOG_IDS, STAGING_LOGS
from plantmetrics.sources.tables import Masters, Staging


@dataclass(frozen=True)
class Admitted:
    """Staging logs ready for the facts: shifts fully admitted, children rule-checked.

    Children are restricted to admitted shifts by the joins that use them,
    after they are rolled up, so the restriction never moves raw child rows.
    """

    shifts: DataFrame
    stops: DataFrame
    runs: DataFrame
    counts: DataFrame
    # The same shifts, but not partitioned by id: a join then deals out both of its sides anew,
    # which adaptive execution needs to split a shift with very many events.
    unplaced_shifts: DataFrame | None = None


# Columns the facts read from each log; the rest (remarks, load times) is never scanned.
FACT_INPUTS = {
    "shift_log": ["shift_log_id", "shift_date", "shift_type", "machine_code",
                  "shift_start_time", "shift_end_time", "operator_id"],
    "downtime_events": ["downtime_event_id", "shift_log_id", "start_time", "end_time",
                        "is_planned", "downtime_reason_code"],
    "production_log": ["production_log_id", "shift_log_id", "product_code",
                       "ideal_cycle_time_sec", "cavities", "total_strokes"],
    "quality_log": ["quality_log_id", "shift_log_id", "product_code", "good_pieces",
                    "scrap_pieces", "scrap_reason_code"],
}


def prepare_large(staging: Staging, large: tuple[str, ...] = STAGING_LOGS) -> Admitted:
    """:func:`prepare` for jobs over whole logs: in the ``large`` ones, only rows near a copy are moved to collapse copies."""
    logs = {t: rule_admitted(df, t, FACT_INPUTS[t], collapse_few_copies if t in large else collapse_copies) for t, df in staging.items()}
    return Admitted(shifts=logs["shift_log"], stops=logs["downtime_events"], runs=logs["production_log"], counts=logs["quality_log"])


def prepare(staging: Staging, columns: dict[str, list[str]] | None = None) -> Admitted:
    """Apply copy collapsing and row rules to each log of ``staging``, keeping ``columns``."""
    cols = FACT_INPUTS if columns is None else columns
    return Admitted(
        shifts=admitted_shifts(staging.shift_log, cols.get("shift_log")),
        stops=rule_admitted(staging.downtime_events, "downtime_events",
                            cols.get("downtime_events")),
        runs=rule_admitted(staging.production_log, "production_log", cols.get("production_log")),
        counts=rule_admitted(staging.quality_log, "quality_log", cols.get("quality_log")),
        unplaced_shifts=staging.shift_log.where(passes_rules("shift_log")).select(*FACT_INPUTS["shift_log"]).distinct(),
    )


def prepare_by_shift(staging: Staging, tasks: int) -> Admitted:
    """:func:`prepare` for facts that are built one after another from the rows of some shifts: each log is dealt out by shift.

    Copies of a row name the same shift, so they are collapsed where their shift is, and the roll-ups
    and joins by shift that follow move no row again.
    """

    def placed(table: str) -> DataFrame:
        rows = staging.get(table).where(passes_rules(table)).select(*FACT_INPUTS[table]).repartition(tasks, "shift_log_id")
        keys = list(dict.fromkeys(["shift_log_id", LOG_IDS[table]]))
        return rows.groupBy(*keys).agg(*(F.any_value(c).alias(c) for c in rows.columns if c not in keys))

    return Admitted(*(placed(t) for t in STAGING_LOGS))


@dataclass(frozen=True)
class CodeSets:
    """Codes known to the warehouse, one row per code, size-checked for broadcast."""

    machines: DataFrame
    products: DataFrame
    reasons: DataFrame
    defects: DataFrame


def code_sets(masters: Masters) -> CodeSets:
    """Distinct natural codes of each master feed.  Codes compare exactly.

    A feed's row count bounds its number of codes, so the raw feeds are what
    is counted before the code sets are broadcast.
    """
    feeds = [(masters.machine_master, "machine_code", "machine_code"),
             (masters.product_master, "product_code", "product_code"),
             (masters.downtime_reasons, "reason_code", "downtime_reason_code"),
             (masters.scrap_reasons, "scrap_reason_code", "scrap_reason_code")]
    sets = [df.select(F.col(src).alias(dst)).where(F.col(dst).isNotNull()).distinct()
            for df, src, dst in feeds]
    machines, products, reasons, defects = bounded_broadcasts(
        sets, bounds=[df.select(src) for df, src, _ in feeds])
    return CodeSets(machines=machines, products=products, reasons=reasons, defects=defects)


def shift_base_micros(shifts: DataFrame, machines: DataFrame) -> DataFrame:
    """Admitted shifts on known machines with ``date_key`` and ``length_us``."""
    return shifts.join(machines, "machine_code").select(
        "shift_log_id", "shift_date", date_key("shift_date").alias("date_key"),
        "machine_code", "shift_type",
        "shift_start_time", "shift_end_time", "operator_id",
        micros_between("shift_start_time", "shift_end_time").alias("length_us"),
    )


def shift_base(shifts: DataFrame, machines: DataFrame) -> DataFrame:
    """Per shift on a known machine: id, date, date key, machine, type and exact length."""
    return shift_base_micros(shifts, machines).select(
        "shift_log_id", "shift_date", "date_key", "machine_code", "shift_type",
        micros_to_seconds("length_us").alias("shift_length_sec"),
    )


def _budget_micros(base: DataFrame, stops: DataFrame) -> DataFrame:
    down = downtime_micros(stops)
    joined = base.join(down, "shift_log_id", "left")
    planned = F.coalesce("planned_us", F.lit(0).cast("long"))
    unplanned = F.coalesce("unplanned_us", F.lit(0).cast("long"))
    t = F.col("length_us") - planned
    return joined.select(
        *base.columns,
        planned.alias("planned_us"), unplanned.alias("unplanned_us"),
        t.alias("t_us"), F.greatest(F.lit(0).cast("long"), t - unplanned).alias("o_us"),
        F.coalesce("unplanned_stops", F.lit(0).cast("long")).alias("unplanned_stops"),
    )


def shift_budget(data: Admitted, codes: CodeSets) -> DataFrame:
    """Per admitted shift on a known machine: date key, machine, type, ``t_us``, ``o_us``,
    ``planned_us``, ``unplanned_us`` and ``unplanned_stops``, whether or not it produced."""
    base = shift_base_micros(data.shifts, codes.machines).select(
        "shift_log_id", "date_key", "machine_code", "shift_type", "length_us")
    return _budget_micros(base, data.stops)


def time_budget(base_us: DataFrame, stops: DataFrame) -> DataFrame:
    """Per shift: planned and unplanned stop seconds, planned production and operating time."""
    return _budget_micros(base_us, stops).select(
        "shift_log_id",
        micros_to_seconds("planned_us").alias("planned_downtime_sec"),
        micros_to_seconds("unplanned_us").alias("unplanned_downtime_sec"),
        micros_to_seconds("t_us").alias("planned_production_time_sec"),
        micros_to_seconds("o_us").alias("operating_time_sec"),
    )


OEE_COLUMNS = [
    "date_key", "machine_code", "product_code", "shift_type", "shift_log_id",
    "planned_production_time_sec", "operating_time_sec", "planned_downtime_sec",
    "unplanned_downtime_sec", "total_strokes", "total_pieces", "good_pieces", "scrap_pieces",
    "ideal_cycle_time_sec", "availability_pct", "performance_pct", "quality_pct", "oee_pct",
]

OEE_MEASURES = OEE_COLUMNS[5:]


def oee_terms(data: Admitted, codes: CodeSets) -> DataFrame:
    """Per shift and product with production, on known codes: the exact terms of the OEE ratios.

    ``t_us``, ``o_us``, ``planned_us``, ``unplanned_us`` are microseconds;
    ``ideal_us`` is I, the ideal run time of the pieces capped at ``o_us``, as
    ``decimal(38,0)`` microseconds; ``good`` and ``counted`` are piece counts.
    """
    base = shift_base_micros(data.shifts, codes.machines).select(
        "shift_log_id", "date_key", "machine_code", "shift_type", "length_us")
    budget = _budget_micros(base, data.stops)
    # Runs and counts are both rolled up by (shift, product), so they join
    # without a shuffle; the result then meets the per-shift budget, which is
    # already partitioned by shift.
    prod = production_summary(data.runs).join(codes.products, "product_code")
    qual = quality_summary(data.counts)
    made = prod.join(qual, ["shift_log_id", "product_code"], "left")
    rows = budget.join(made, "shift_log_id")

    good = F.coalesce("good_pieces", F.lit(0).cast("long"))
    scrap = F.coalesce("scrap_pieces", F.lit(0).cast("long"))
    # Ideal run time of the pieces in microseconds: cycle seconds have 2 places.
    ideal_us = wide("total_pieces") * wide(F.col("ideal_cycle_time_sec") * 100) * F.lit(10000)
    return rows.select(
        "date_key", "machine_code", "product_code", "shift_type", "shift_log_id",
        "t_us", "o_us", "planned_us", "unplanned_us", "total_strokes", "total_pieces",
        "ideal_cycle_time_sec", good.alias("good"), scrap.alias("scrap"),
        (good + scrap).alias("counted"), F.least(ideal_us, wide("o_us")).alias("ideal_us"),
    )


def oee_by_shift(data: Admitted, codes: CodeSets) -> DataFrame:
    """The OEE fact rows: one per shift and product with production, on known codes."""
    terms = oee_terms(data, codes)
    o = wide("o_us")
    t = wide("t_us")
    i = F.col("ideal_us")
    good, counted = wide("good"), wide("counted")
    return terms.select(
        "date_key", "machine_code", "product_code", "shift_type", "shift_log_id",
        round_seconds2("t_us").alias("planned_production_time_sec"),
        round_seconds2("o_us").alias("operating_time_sec"),
        round_seconds2("planned_us").alias("planned_downtime_sec"),
        round_seconds2("unplanned_us").alias("unplanned_downtime_sec"),
        F.col("total_strokes").cast("int").alias("total_strokes"),
        F.col("total_pieces").cast("int").alias("total_pieces"),
        F.col("good").cast("int").alias("good_pieces"),
        F.col("scrap").cast("int").alias("scrap_pieces"),
        F.col("ideal_cycle_time_sec").cast("decimal(8,2)").alias("ideal_cycle_time_sec"),
        ratio4(o, t).alias("availability_pct"),
        ratio4(i, o).alias("performance_pct"),
        ratio4(good, counted).alias("quality_pct"),
        ratio4(i * good, t * counted).alias("oee_pct"),
    )


DOWNTIME_FACT_COLUMNS = ["date_key", "machine_code", "reason_code", "shift_type",
                         "downtime_duration_min", "is_planned"]


def _joinable(data: Admitted) -> DataFrame:
    return data.shifts if data.unplaced_shifts is None else data.unplaced_shifts


def downtime_fact(data: Admitted, codes: CodeSets, keep_ids: bool = False, also: tuple[str, ...] = ()) -> DataFrame:
    """One row per admitted stop of positive length on a known machine and reason.

    A bag: equal rows are all kept.  Stops of shifts without production count.
    The planned flag is the stop's own.  ``also`` names further columns of the stop to keep.
    """
    stops = data.stops.where(F.col("end_time") > F.col("start_time")).join(
        codes.reasons, "downtime_reason_code", "left_semi")
    base = shift_base_micros(_joinable(data), codes.machines).select(
        "shift_log_id", "date_key", "machine_code", "shift_type")
    extra = [*(["downtime_event_id", "shift_log_id"] if keep_ids else []), *also]
    # Minutes are formed before the join, so that it moves them instead of two times.
    timed = stops.select(
        *dict.fromkeys([*extra, "shift_log_id"]), F.col("downtime_reason_code").alias("reason_code"),
        minutes2(micros_between("start_time", "end_time")).alias("downtime_duration_min"), "is_planned")
    return timed.join(base, "shift_log_id").select(*extra, *DOWNTIME_FACT_COLUMNS)


SCRAP_FACT_COLUMNS = ["date_key", "machine_code", "product_code", "scrap_reason_code",
                      "shift_type", "scrap_pieces"]


def scrap_fact(data: Admitted, codes: CodeSets, keep_ids: bool = False) -> DataFrame:
    """One row per admitted quality entry with scrap, on known machine, product and defect.

    Entries whose product had no run in that shift still count; a null or
    unknown defect code drops the entry.  A bag: equal rows are all kept.
    """
    counts = data.counts.where(F.col("scrap_pieces") > 0).join(
        codes.defects, "scrap_reason_code", "left_semi").join(
        codes.products, "product_code", "left_semi")
    base = shift_base_micros(_joinable(data), codes.machines).select(
        "shift_log_id", "date_key", "machine_code", "shift_type")
    extra = ["quality_log_id", "shift_log_id"] if keep_ids else []
    return counts.join(base, "shift_log_id").select(
        *extra, *SCRAP_FACT_COLUMNS)
