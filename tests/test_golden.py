"""The hand-built plant: every fact, check and report against exact expected values."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import golden
from plantmetrics.operators import checks as C
from plantmetrics.operators import dimensions as dims
from plantmetrics.operators import facts
from plantmetrics.operators import reports as R
from plantmetrics.operators.admission import admit


@pytest.fixture(scope="module")
def plant(spark):
    data = facts.prepare(golden.staging(spark))
    codes = facts.code_sets(golden.masters(spark))
    return data, codes


def test_oee_rows(plant):
    data, codes = plant
    rows = {(r.shift_log_id, r.product_code): r for r in facts.oee_by_shift(data, codes).collect()}
    assert set(rows) == {(e[0], e[1]) for e in golden.EXPECTED_OEE}
    for sid, prod, key, planned, op, pieces, a, p, q, o in golden.EXPECTED_OEE:
        r = rows[(sid, prod)]
        assert r.date_key == key
        assert r.planned_production_time_sec == Decimal(planned)
        assert r.operating_time_sec == Decimal(op)
        assert r.total_pieces == pieces
        assert (r.availability_pct, r.performance_pct, r.quality_pct, r.oee_pct) == (
            Decimal(a), Decimal(p), Decimal(q), Decimal(o))


def test_oee_is_not_product_of_rounded_factors(plant):
    data, codes = plant
    r = [x for x in facts.oee_by_shift(data, codes).collect() if x.shift_log_id == 2][0]
    assert r.oee_pct == Decimal("0.8800")
    assert (r.availability_pct * r.performance_pct * r.quality_pct).quantize(
        Decimal("0.0001")) != r.oee_pct


def test_downtime_fact(plant):
    data, codes = plant
    rows = facts.downtime_fact(data, codes, keep_ids=True).collect()
    assert sorted(r.downtime_event_id for r in rows) == [1, 2, 3, 4, 5, 6, 7, 8, 11, 12, 14]
    sub_second = [r for r in rows if r.downtime_event_id == 14][0]
    assert sub_second.downtime_duration_min == Decimal("0.00")
    planned_mould = [r for r in rows if r.downtime_event_id == 11][0]
    assert planned_mould.is_planned is True


def test_scrap_fact(plant):
    data, codes = plant
    rows = facts.scrap_fact(data, codes, keep_ids=True).collect()
    assert sorted(r.quality_log_id for r in rows) == [1, 2, 3, 4, 6, 8]
    assert sum(r.scrap_pieces for r in rows) == 135


def test_row_counts_with_one_dominant_shift(spark):
    admitted = admit(golden.staging(spark))
    ids = spark.range(5000).select(F.when(F.col("id") < 4990, 1).when(F.col("id") < 4995, 3).otherwise(-7).cast("long").alias("shift_log_id"))
    crowded = replace(admitted, downtime_events=ids, quality_log=ids.where("false"))
    counts = {r.table_name: r.row_count for r in C.staging_row_counts(crowded).collect()}
    assert counts == {"shift_log": 10, "downtime_events": 4995, "production_log": 11, "quality_log": 0}


def test_checks(spark, plant):
    data, _ = plant
    admitted = admit(golden.staging(spark))
    counts = {r.table_name: r.row_count for r in C.staging_row_counts(admitted).collect()}
    assert counts == {"shift_log": 10, "downtime_events": 14, "production_log": 11,
                      "quality_log": 11}
    audit = {r.shift_log_id: r for r in C.shift_audit(data.shifts, data.stops).collect()}
    assert audit[1].shift_length_sec == Decimal("28800")
    assert audit[1].planned_downtime_sec == Decimal("1800")
    assert audit[1].unplanned_downtime_sec == Decimal("3600")
    assert audit[3].stop_count == 0
    assert C.orphan_quality(data.shifts, data.counts, data.runs).first().orphan_rows == 1


def test_overlaps(spark, plant):
    data, _ = plant
    flagged = {r.downtime_event_id: r for r in C.stop_overlap_audit(
        data.shifts, data.stops).collect()}
    # Stop 6 (shift 4) sits inside the shift and alone: not listed.
    assert 6 not in flagged
    # Stop 8 runs 1:00-5:00 into shift 5 and covers the break (stop 7).
    assert flagged[8].overlaps_other and flagged[7].overlaps_other
    # Stop 11 is longer than its shift.
    assert flagged[11].outside_shift and not flagged[11].overlaps_other
    # A zero-length stop never overlaps.
    assert 10 not in flagged


def test_reports(plant):
    data, codes = plant
    oee = facts.oee_by_shift(data, codes)
    kpi = R.kpi_summary(oee).first()
    assert (kpi.avg_availability, kpi.avg_performance, kpi.avg_quality, kpi.avg_oee) == (
        Decimal("0.7583"), Decimal("0.6290"), Decimal("0.8534"), Decimal("0.4532"))
    by_machine = {r.machine_code: r for r in R.oee_by_machine(oee).collect()}
    assert by_machine["M1"].avg_oee == Decimal("0.6629")
    assert by_machine["M2"].avg_oee == Decimal("0.2435")
    assert by_machine["M1"].oee_rank == 1
    trend = R.oee_monthly_trend(oee).orderBy("month").collect()
    assert [r.avg_oee for r in trend] == [Decimal("0.5547"), Decimal("0.3923")]
    assert trend[0].change_from_previous is None
    assert trend[1].change_from_first == Decimal("-0.1624")


def test_paretos(plant):
    data, codes = plant
    down = R.downtime_pareto(facts.downtime_fact(data, codes)).orderBy("pareto_rank").collect()
    assert [(r.reason_code, r.minutes, r.cumulative_share) for r in down] == [
        ("BREAKDOWN_MECH", Decimal("300.00"), Decimal("0.7500")),
        ("CHANGE_MOLD", Decimal("50.00"), Decimal("0.8750")),
        ("WAIT_MATERIAL", Decimal("50.00"), Decimal("1.0000")),
        ("BREAKDOWN_ELEC", Decimal("0.00"), Decimal("1.0000")),
    ]
    scrap = R.scrap_pareto(facts.scrap_fact(data, codes)).orderBy("pareto_rank").collect()
    assert [(r.scrap_reason_code, r.pieces, r.cumulative_share) for r in scrap] == [
        ("FLASH", 84, Decimal("0.6222")),
        ("SHORT_SHOT", 39, Decimal("0.9111")),
        ("BLACK_SPOT", 7, Decimal("0.9630")),
        ("WARPAGE", 5, Decimal("1.0000")),
    ]


def test_date_dimension(spark):
    d = dims.date_dimension(spark, *golden.CALENDAR)
    assert d.count() == 181
    r = d.where(F.col("full_date") == F.lit(dt.date(2026, 2, 1))).first()
    assert (r.date_key, r.quarter_name, r.month_name, r.month_year, r.week_of_year,
            r.day_of_week, r.day_name, r.is_weekend) == (
        20260201, "Q1", "February", "02-2026", 5, 7, "Sunday", True)


def test_hierarchy_rollup(spark, plant):
    data, codes = plant
    machines = dims.machine_codes_first(golden.masters(spark).machine_master)
    rows = R.hierarchy_rollup(facts.oee_by_shift(data, codes), machines).collect()
    levels = sorted(r.level for r in rows)
    assert levels == ["line", "machine", "machine", "plant", "total", "workshop"]
    total = [r for r in rows if r.level == "total"][0]
    assert total.avg_oee == Decimal("0.4532") and total.row_count == 8
    assert total.plant_name is None and total.machine_code is None


def test_improvement_priorities(plant):
    data, codes = plant
    oee = facts.oee_by_shift(data, codes)
    rows = R.improvement_priorities(R.oee_by_machine(oee), facts.downtime_fact(data, codes),
                                    k=5).collect()
    assert [(r.priority_rank, r.machine_code) for r in rows] == [(1, "M2"), (2, "M1")]
    m2 = rows[0]
    assert m2.gap == Decimal("0.6065")
    assert m2.top_reason_code == "BREAKDOWN_MECH" and m2.top_reason_minutes == Decimal("240.00")
    assert m2.weakest_factor == "performance"
