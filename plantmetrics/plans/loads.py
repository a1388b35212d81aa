"""Named load jobs: ingest staging, seed dimensions, refresh and purge facts.

Each job writes into a new warehouse inside the session's checkpoint
directory (the cluster's shared folder) and returns what it published.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantmetrics.operators import dimensions as dims
from plantmetrics.operators import facts
from plantmetrics.operators import loads as L
from plantmetrics.operators import monthly
from plantmetrics.plans.context import Plant
from plantmetrics.sources.warehouse import Warehouse, new_run_id

CALENDAR_START = dt.date(2026, 1, 1)
CALENDAR_END = dt.date(2026, 12, 31)


def ingest_staging_logs(spark: SparkSession, root: str) -> DataFrame:
    """Admit the raw logs, write admitted and refused rows, and count them per log."""
    wh = Warehouse.scratch(spark, "ingest")
    return L.ingest_staging(wh, Plant(spark, root).staging).counts


def load_machine_day_batches(spark: SparkSession, root: str) -> DataFrame:
    """Store the raw logs in batches of one machine and day, refusing each batch that holds a bad row."""
    batches = L.load_batches(Warehouse.scratch(spark, "batches"), Plant(spark, root).staging)
    return batches.select("machine_code", "shift_date", F.col("shift_log").alias("shift_rows"), F.col("downtime_events").alias("stop_rows"),
                          F.col("production_log").alias("run_rows"), F.col("quality_log").alias("quality_rows"), "broken_rows", "stored")


def seed_dimensions(spark: SparkSession, root: str, start: dt.date = CALENDAR_START,
                    end: dt.date = CALENDAR_END) -> DataFrame:
    """Build and write the five dimensions; rows per dimension."""
    wh = Warehouse.scratch(spark, "dimensions")
    counts = L.seed_dimensions(wh, Plant(spark, root).masters, start, end)
    return spark.createDataFrame(list(counts.items()), "dimension_name string, row_count long")


def _publish_dimension(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    wh = Warehouse.scratch(spark, "dimensions")
    rid = new_run_id()
    n = wh.write(L.DIMENSIONS, rid, name, df)
    wh.commit(L.DIMENSIONS, rid, {name: n})
    return wh.read(L.DIMENSIONS, name)


def machine_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the machine dimension."""
    return _publish_dimension(
        spark, "machine", dims.machine_dimension(Plant(spark, root).masters.machine_master))


def product_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the product dimension."""
    return _publish_dimension(
        spark, "product", dims.product_dimension(Plant(spark, root).masters.product_master))


def downtime_reason_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the stop reason dimension."""
    return _publish_dimension(
        spark, "downtime_reason",
        dims.downtime_reason_dimension(Plant(spark, root).masters.downtime_reasons))


def scrap_reason_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the defect dimension."""
    return _publish_dimension(
        spark, "scrap_reason",
        dims.scrap_reason_dimension(Plant(spark, root).masters.scrap_reasons))


def shift_calendar(spark: SparkSession, root: str, start: dt.date = CALENDAR_START,
                   end: dt.date = CALENDAR_END) -> DataFrame:
    """Scheduled shifts of every registered machine over the calendar."""
    return dims.shift_calendar(Plant(spark, root).masters.machine_master, start, end)


def date_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Date dimension over the days from the first to the last admitted shift date."""
    shifts = Plant(spark, root).admitted.shifts
    return dims.date_dimension_spanning(shifts, "shift_date")


def _fact_counts(spark: SparkSession, run: L.FactRun, names: list[str],
                 with_totals: bool) -> DataFrame:
    rows = []
    for name in names:
        total = run.totals.get(name)
        rows.append((name, run.counts[name], None if total is None else Decimal(total)))
    schema = "fact_name string, row_count long, total decimal(20,2)"
    df = spark.createDataFrame(rows, schema)
    return df if with_totals else df.drop("total")


def _load(spark: SparkSession, root: str, wh: Warehouse) -> facts.CodeSets:
    p = Plant(spark, root)
    L.ingest_staging(wh, p.staging)
    return p.codes


def run_full_etl(spark: SparkSession, root: str, start: dt.date = CALENDAR_START,
                 end: dt.date = CALENDAR_END) -> DataFrame:
    """Full refresh: ingest, seed dimensions, upsert the OEE fact, replace the event facts."""
    wh = Warehouse.scratch(spark, "etl")
    p = Plant(spark, root)
    L.ingest_staging(wh, p.staging)
    L.seed_dimensions(wh, p.masters, start, end)
    run = L.refresh_facts(wh, L.staged_inputs(wh), L.stored_codes(wh), start, end)
    return _fact_counts(spark, run, ["oee", "downtime", "scrap"], with_totals=False)


def upsert_oee_fact(spark: SparkSession, root: str, start: dt.date = CALENDAR_START,
                    end: dt.date = CALENDAR_END) -> DataFrame:
    """Publish the OEE fact, then upsert the same staging into it again, as a scheduled rerun does.

    Every grain matches on the rerun, so each row keeps its ``fact_id`` and
    lineage while its measures and ``created_at`` are rewritten.  Returns the
    fact as published by the rerun.
    """
    wh = Warehouse.scratch(spark, "upsert")
    codes = _load(spark, root, wh)
    for _ in range(2):
        L.refresh_facts(wh, L.staged_inputs(wh), codes, start, end)
    return wh.read(L.FACTS, "oee")


def refresh_event_facts(spark: SparkSession, root: str, start: dt.date = CALENDAR_START,
                        end: dt.date = CALENDAR_END) -> DataFrame:
    """Rebuild and publish both event facts; rows and totals per fact."""
    wh = Warehouse.scratch(spark, "events")
    codes = _load(spark, root, wh)
    run = L.refresh_facts(wh, L.staged_inputs(wh), codes, start, end, include_oee=False)
    return _fact_counts(spark, run, ["downtime", "scrap"], with_totals=True)


def purge_shifts(spark: SparkSession, root: str, shift_date: dt.date = dt.date(2026, 3, 15),
                 start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Purge the shifts of one date from staging, then rebuild the event facts.

    The OEE fact published before the purge is carried over untouched.
    Returns admitted rows per log before and after the purge.
    """
    wh = Warehouse.scratch(spark, "purge")
    codes = _load(spark, root, wh)
    L.refresh_facts(wh, L.staged_inputs(wh), codes, start, end)
    before = L.admitted_staging(wh)
    doomed = before.shift_log.where(F.col("shift_date") == F.lit(shift_date)).select(
        "shift_log_id")
    counts_before = {t: df.count() for t, df in before.items()}
    L.purge_shifts(wh, doomed)
    after = L.admitted_staging(wh)
    L.refresh_facts(wh, L.staged_inputs(wh), codes, start, end, include_oee=False)
    rows = [(t, counts_before[t], df.count()) for t, df in after.items()]
    return spark.createDataFrame(rows, "table_name string, rows_before long, rows_after long")


def refresh_after_purge(spark: SparkSession, root: str, shift_date: dt.date = dt.date(2026, 3, 15)) -> DataFrame:
    """Publish the facts by month, purge the shifts of one date, then refresh: rows per fact and month and which were rewritten.

    Neither step reads or writes the logs of other months.
    """
    wh = monthly.create(Warehouse.scratch(spark, "purged"))
    codes = _load(spark, root, wh)
    monthly.refresh_staged(wh, codes)
    L.purge_shifts(wh, L.admitted_log(wh, "shift_log").where(F.col("shift_date") == F.lit(shift_date)).select("shift_log_id"))
    return monthly.refresh_staged(wh, codes)
