"""Analyses without reference SQL: hand-worked values and plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import defaultdict
from decimal import Decimal
from math import sqrt

import golden
import pytest
from conftest import sample_dir
from plantmetrics.operators import analysis as A
from plantmetrics.operators import facts
from plantmetrics.plans import analysis as jobs
from plantmetrics.plans import facts as fact_jobs
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def oee(spark):
    return fact_jobs.oee_by_shift(spark, sample_dir("sf0.01")).cache()


def test_initiative_effect(oee):
    sides = defaultdict(lambda: ([], []))
    for r in oee.collect():
        sides[r.machine_code][r.date_key >= 20260301].append(r.oee_pct)
    want = {m for m, (b, a) in sides.items() if a and b}
    got = {r.machine_code: r for r in A.initiative_effect(oee, jobs.INITIATIVE_START).collect()}
    assert got.keys() == want and want
    for machine, r in got.items():
        b, a = sides[machine]
        assert (r.rows_before, r.rows_after) == (len(b), len(a))
        spread = 0 if min(len(a), len(b)) < 2 else statistics.variance(b) / len(b) + statistics.variance(a) / len(a)
        if spread:
            assert r.t_value == pytest.approx(float(statistics.mean(a) - statistics.mean(b)) / sqrt(spread))
        else:
            assert r.t_value is None


def test_scrap_control_chart(oee):
    days = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for r in oee.collect():
        day = days[r.machine_code, r.product_code][r.date_key]
        day[0] += r.good_pieces + r.scrap_pieces
        day[1] += r.scrap_pieces
    got = {(r.machine_code, r.product_code, r.date_key): r for r in A.scrap_control_chart(oee).collect()}
    n = 0
    for key, series in days.items():
        rates = {d: s / c for d, (c, s) in sorted(series.items()) if c}
        n += len(rates)
        steps = [abs(b - a) for a, b in zip(list(rates.values()), list(rates.values())[1:])]
        for d, rate in rates.items():
            r = got[*key, d]
            assert r.scrap_rate == pytest.approx(rate)
            if steps:
                top = min(1, statistics.mean(rates.values()) + 2.66 * statistics.mean(steps))
                assert r.upper_limit == pytest.approx(top)
            else:
                assert r.upper_limit is None and not r.out_of_control
    assert n == len(got) and any(r.out_of_control for r in got.values())


def test_forecast_beats_or_meets_machine_means(spark):
    folder = sample_dir("sf0.01")
    rows = jobs.unplanned_downtime_forecast(spark, folder).collect()
    budget = facts.shift_budget(*_inputs(spark, folder)).collect()
    history, coming = defaultdict(list), {}
    for r in budget:
        if r.date_key < 20261201:
            history[r.machine_code].append(r.unplanned_us / 6e7)
        else:
            coming[r.shift_log_id] = r.machine_code
    overall = statistics.mean(x for h in history.values() for x in h)
    means = {m: statistics.mean(h) for m, h in history.items()}
    assert {r.shift_log_id for r in rows} == coming.keys()

    def error(of):
        return sqrt(statistics.mean((of(r) - float(r.actual_min)) ** 2 for r in rows))

    assert error(lambda r: r.predicted_min) <= 1.05 * error(lambda r: means.get(coming[r.shift_log_id], overall))


def _inputs(spark, folder):
    from plantmetrics.plans.context import Plant
    p = Plant(spark, folder)
    return p.admitted, p.codes


def test_restatement_by_a_late_quality_entry(spark):
    """All rows were loaded in time but the quality entry of shift 1, so its first OEE was 0."""
    st = golden.staging(spark)
    late = F.when(F.col("quality_log_id") == 1, F.lit(dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)))
    rows = {t: df.withColumn("created_at", late if t == "quality_log" else F.lit(None).cast("timestamp")) for t, df in st.items()}
    codes = facts.code_sets(golden.masters(spark))
    first, final = (facts.oee_by_shift(facts.prepare(s), codes) for s in (jobs.published_by_close(type(st)(**rows)), st))
    got = {r.month: r for r in A.restatement(first, final).collect()}
    assert (got[2].first_avg_oee, got[2].final_avg_oee, got[2].restatement) == (Decimal("0.2933"), Decimal("0.5547"), Decimal("0.2614"))
    assert (got[2].changed_rows, got[3].changed_rows, got[3].restatement) == (1, 0, 0)


def test_stop_chains_at_the_edges_of_the_window(spark):
    def stop(machine, reason, start, end):
        noon = dt.datetime(2026, 2, 1, 12, tzinfo=dt.timezone.utc)
        return machine, reason, noon + dt.timedelta(minutes=start), noon + dt.timedelta(minutes=end)

    # On M1 one jam is followed at once and one after exactly two hours; on M2 the leak comes a minute too late.
    stops = [stop("M1", "JAM", 0, 10), stop("M1", "LEAK", 10, 15), stop("M1", "LEAK", 20, 25), stop("M1", "JAM", 200, 230), stop("M1", "LEAK", 350, 360),
             stop("M2", "JAM", 0, 10), stop("M2", "LEAK", 131, 140), stop("M3", "LEAK", 11, 12)]
    frame = spark.createDataFrame(stops, "machine_code string, reason_code string, start_time timestamp, end_time timestamp")
    got = {tuple(r)[:4]: tuple(map(float, tuple(r)[4:])) for r in A.stop_chains(frame, dt.timedelta(hours=2)).collect()}
    assert got == {("JAM", "LEAK", 3, 2): (0.6667, 0.375, 1.7778), ("LEAK", "LEAK", 5, 1): (0.2, 0.375, 0.5333)}
    assert A.stop_chains(frame.where("false"), dt.timedelta(hours=2)).isEmpty()
