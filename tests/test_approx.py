"""Approximate reports against their exact values."""

from __future__ import annotations

import math

import golden
from conftest import duck, sample_dir
from plantmetrics.plans import reports
from plantmetrics.plans.reference_sql import reference_sql


def exact_positions(values, q):
    return math.ceil(q * len(values))


def check_quantiles(groups, got, names, qs):
    for key, vals in groups.items():
        vals = sorted(vals)
        n = len(vals)
        row = got[key]
        for name, q in zip(names, qs):
            v = getattr(row, name)
            assert v in vals
            target = exact_positions(vals, q)
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert min(abs(p - target) for p in positions) <= 0.01 * n


def test_stop_quantiles(spark):
    folder = sample_dir("sf0.01")
    got = {r.reason_code: r for r in reports.approx_stop_duration_quantiles(spark, folder).collect()}
    rows = duck(folder).sql(reference_sql("downtime_fact")).fetchall()
    groups = {}
    for _, _, reason, _, minutes, _ in rows:
        groups.setdefault(reason, []).append(minutes)
    assert {k: len(v) for k, v in groups.items()} == {k: r.stop_count for k, r in got.items()}
    check_quantiles(groups, got, ["p50_min", "p90_min", "p99_min"], [0.5, 0.9, 0.99])


def test_distinct_operators(spark):
    folder = sample_dir("sf0.01")
    got = {(r.machine_code, r.year, r.month): r for r in
           reports.approx_distinct_operators(spark, folder).collect()}
    con = duck(folder)
    base = con.sql(reference_sql("shift_base")).fetchall()
    operator_of = dict(con.sql(
        "SELECT DISTINCT shift_log_id, operator_id FROM shift_log").fetchall())
    ops, shifts = {}, {}
    for sid, d, _, m, _, _ in base:
        key = (m, d.year, d.month)
        shifts[key] = shifts.get(key, 0) + 1
        if operator_of[sid] is not None:
            ops.setdefault(key, set()).add(operator_of[sid])
    assert set(got) == set(shifts)
    for key, r in got.items():
        exact_n = len(ops.get(key, ()))
        assert r.shift_count == shifts[key]
        assert abs(r.operators - exact_n) <= (1 if exact_n < 20 else 0.05 * exact_n)


def test_operators_with_empty_and_missing_ids(spark, tmp_path):
    shifts = [(*row[:6], operator, row[7]) for row, operator in zip(golden.shift_rows()[:3], ("", "OP1", None))]
    for table, df in (*golden.staging(spark, shifts=shifts).items(), *vars(golden.masters(spark)).items()):
        df.write.parquet(f"{tmp_path}/{table}.parquet")
    found = reports.approx_distinct_operators(spark, str(tmp_path))
    assert "hll_sketch_agg" in found._jdf.queryExecution().optimizedPlan().toString()
    assert [tuple(r) for r in found.collect()] == [("M1", 2026, 2, 3, 2)]
