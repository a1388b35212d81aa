"""Facts stored by month and checked deliveries, on the hand-built plant."""

from __future__ import annotations

import dataclasses
import datetime as dt

import golden
import pytest
from plantmetrics.operators import dimensions, facts, monthly, reports
from plantmetrics.operators.delivery import append_delivery, stored_log
from plantmetrics.operators.loads import LoadError, ingest_staging, purge_shifts, staged_inputs
from plantmetrics.sources.schemas import SCHEMAS, STAGING_LOGS
from plantmetrics.sources.tables import Staging
from plantmetrics.sources.warehouse import Warehouse
from pyspark.sql import functions as F

FEBRUARY, MARCH = 202602, 202603
START = dt.datetime(2026, 2, 1, 15, tzinfo=golden.UTC)


@pytest.fixture(scope="module")
def codes(spark):
    return facts.code_sets(golden.masters(spark))


def rewritten(result) -> set:
    return {(r["fact_name"], r["month"]) for r in result.collect() if r["rewritten"]}


def same_rows(a, b) -> bool:
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_only_changed_months_are_written(spark, codes):
    wh = monthly.create(Warehouse.scratch(spark))
    first = facts.prepare(golden.staging(spark))
    every = {(fact, month) for fact in ("oee", "downtime", "scrap") for month in (FEBRUARY, MARCH)}
    assert rewritten(monthly.refresh_months(wh, first, codes)) == every
    run, ids = wh.latest(monthly.MONTHLY), monthly.read_fact(wh, "oee").select("fact_id", *monthly.GRAIN)
    assert ids.select("fact_id").distinct().count() == len(golden.EXPECTED_OEE)

    # The same rows again, in another order, publish nothing.
    again = golden.staging(spark, stops=golden.stop_rows()[::-1])
    assert rewritten(monthly.refresh_months(wh, facts.prepare(again), codes)) == set() and wh.latest(monthly.MONTHLY) == run

    # A late stop of a February shift.
    late = golden.stop_rows() + [(99, 2, START, START + dt.timedelta(minutes=5), False, "CHANGE_MOLD", None, golden.LOADED)]
    march = set(monthly.read_fact(wh, "downtime", [MARCH]).inputFiles())
    data = facts.prepare(golden.staging(spark, stops=late))
    assert rewritten(monthly.refresh_months(wh, data, codes)) == {("oee", FEBRUARY), ("downtime", FEBRUARY)}
    assert set(monthly.read_fact(wh, "downtime", [MARCH]).inputFiles()) == march
    assert not march & set(monthly.read_fact(wh, "downtime", [FEBRUARY]).inputFiles())
    for name, built in monthly.build(data, codes).items():
        assert same_rows(built, monthly.read_fact(wh, name))
    assert same_rows(ids, monthly.read_fact(wh, "oee"))

    # Reports from the stored sums equal a full recount.
    fact, sums = monthly.build(data, codes)["oee"], monthly.read_fact(wh, monthly.SUMS)
    masters = golden.masters(spark)
    tiers = spark.createDataFrame([("M1", "A")], "machine_code string, tier_name string")
    machines = dimensions.machine_codes_first(masters.machine_master)
    for report in (reports.kpi_summary, reports.oee_by_machine, reports.oee_monthly_trend, lambda f: reports.averages(f, ["shift_type"]),
                   lambda f: reports.averages(f, ["product_code"]), lambda f: reports.machine_tiers(f, tiers),
                   lambda f: reports.hierarchy_rollup(f, machines)):
        assert same_rows(report(fact), report(sums)) and report(sums).count() > 0

    # Without its stops a month has no rows left in that fact.
    none = facts.prepare(golden.staging(spark, stops=[r for r in late if r[1] > 3]))
    monthly.refresh_months(wh, none, codes)
    assert monthly.read_fact(wh, "downtime", [FEBRUARY]) is None and monthly.read_fact(wh, "downtime").count() > 0


def test_refresh_after_a_purge_reads_its_month_only(spark, codes, monkeypatch):
    wh = monthly.create(Warehouse.scratch(spark))
    ingest_staging(wh, golden.staging(spark))
    assert len(rewritten(monthly.refresh_staged(wh, codes))) == 6
    read = []

    def reading(*args, months=None):
        read.append(months)
        return staged_inputs(*args, months=months)

    monkeypatch.setattr(monthly, "staged_inputs", reading)
    purge_shifts(wh, spark.createDataFrame([(1,)], "shift_log_id long"))
    result = monthly.refresh_staged(wh, codes)
    assert rewritten(result) == {(fact, FEBRUARY) for fact in ("oee", "downtime", "scrap")}
    assert {r["month"] for r in result.collect()} == {FEBRUARY, MARCH}
    for name, built in monthly.build(staged_inputs(wh), codes).items():
        assert same_rows(built, monthly.read_fact(wh, name))
    assert rewritten(monthly.refresh_staged(wh, codes)) == set()

    # A product that left the feeds may have rows in any month.
    fewer = dataclasses.replace(codes, products=codes.products.where("product_code <> 'PA'"))
    monthly.refresh_staged(wh, fewer)
    assert read == [[FEBRUARY], [], None]
    assert same_rows(monthly.build(staged_inputs(wh), fewer)["oee"], monthly.read_fact(wh, "oee"))


def test_repeated_grain_publishes_nothing(spark, codes):
    wh = monthly.create(Warehouse.scratch(spark))
    shifts = golden.shift_rows(extra=[(11, dt.date(2026, 2, 1), "SHIFT_1", "M1")])
    runs = golden.run_rows(extra=[(12, 11, "PA", "18.00", 1, 10)], start_of=lambda _: START)
    with pytest.raises(LoadError, match="repeat a grain"):
        monthly.refresh_months(wh, facts.prepare(golden.staging(spark, shifts=shifts, runs=runs)), codes)
    assert wh.latest(monthly.MONTHLY) is None and monthly.read_fact(wh, "oee") is None


def test_delivery_is_checked_and_counts_once(spark, tmp_path):
    root = str(tmp_path)
    whole = golden.staging(spark)
    for table in STAGING_LOGS:
        whole.get(table).where("shift_log_id <= 5").write.parquet(f"{root}/{table}")
    before = {t: stored_log(spark, root, t).collect() for t in STAGING_LOGS}
    stops = golden.stop_rows()
    # Made up: a known stop with another reason, one that ends before it starts, one of an unknown shift, and a copy.
    known = (*stops[0][:5], "CHANGE_MOLD", None, golden.LOADED)
    broken = (50, 10, START, START - dt.timedelta(hours=1), False, "CHANGE_MOLD", None, golden.LOADED)
    orphan = (51, 77, START, START, False, "CHANGE_MOLD", None, golden.LOADED)
    sent = spark.createDataFrame([known, broken, orphan, *stops[1:], stops[-1]], SCHEMAS["downtime_events"])
    delivery = Staging(whole.shift_log, sent, whole.production_log, whole.quality_log)

    got = {r["table_name"]: tuple(r)[1:] for r in append_delivery(spark, root, delivery).collect()}
    # delivered, known, broken, orphan, appended, stored afterwards
    assert got == {"shift_log": (10, 5, 0, 0, 5, 10), "downtime_events": (16, 10, 1, 1, 4, 14),
                   "production_log": (11, 7, 0, 0, 4, 11), "quality_log": (11, 6, 0, 0, 5, 11)}
    for table in STAGING_LOGS:
        assert set(before[table]) <= set(stored_log(spark, root, table).collect())
    again = append_delivery(spark, root, delivery)
    assert again.agg(F.sum("appended_ids")).first()[0] == 0
    empty = append_delivery(spark, root, Staging(*(whole.get(t).where("false") for t in STAGING_LOGS)))
    assert empty.agg(F.sum("delivered_ids")).first()[0] == 0


def test_a_refresh_builds_each_fact_once(spark, monkeypatch):
    built = []
    build = facts.downtime_fact
    monkeypatch.setattr(facts, "downtime_fact", lambda *args, **options: built.append(args) or build(*args, **options))
    wh = monthly.create(Warehouse.scratch(spark, "once"))
    monthly.refresh_months(wh, facts.prepare(golden.staging(spark)), facts.code_sets(golden.masters(spark)))
    assert len(built) == 1 and not monthly.read_fact(wh, "downtime").isEmpty()
