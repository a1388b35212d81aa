"""Reports without reference SQL, against brute force over the collected OEE fact."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

from conftest import sample_dir
from plantmetrics.operators import facts
from plantmetrics.plans import facts as fact_jobs
from plantmetrics.plans import reports
from plantmetrics.plans.context import Plant

TARGET = Decimal("0.8500")


def mean4(values) -> Decimal:
    q = Fraction(sum(Fraction(v) for v in values), len(values))
    n = (2 * q.numerator * 10**4 + q.denominator) // (2 * q.denominator)
    return Decimal(n).scaleb(-4)


def test_machine_target_gap_brute_force(spark):
    folder = sample_dir("sf0.01")
    rows = fact_jobs.oee_by_shift(spark, folder).select(
        "machine_code", "date_key", "oee_pct").collect()
    by_machine, by_month = defaultdict(list), defaultdict(list)
    for r in rows:
        by_machine[r.machine_code].append(r.oee_pct)
        by_month[(r.machine_code, r.date_key // 100)].append(r.oee_pct)
    got = {r.machine_code: r for r in reports.machine_target_gap(spark, folder).collect()}
    assert set(got) == set(by_machine)
    for m, values in by_machine.items():
        g = got[m]
        avg = mean4(values)
        below = sum(1 for v in values if v < TARGET)
        months = [mean4(v) for (mm, _), v in by_month.items() if mm == m]
        assert g.avg_oee == avg
        assert g.gap == TARGET - avg
        assert g.rows_below_target == below
        assert g.share_below_target == mean4([1] * below + [0] * (len(values) - below))
        assert g.months_with_rows == len(months)
        assert g.months_below_target == sum(1 for a in months if a < TARGET)


def half_up(q: Fraction, places: int) -> Decimal:
    scaled = q * 10**places
    n = (2 * scaled.numerator + scaled.denominator) // (2 * scaled.denominator)
    return Decimal(n).scaleb(-places)


def test_loss_breakdown_brute_force(spark):
    folder = sample_dir("sf0.01")
    p = Plant(spark, folder)
    terms = facts.oee_terms(p.admitted, p.codes).select(
        "machine_code", "t_us", "o_us", "ideal_us", "good", "counted").collect()
    sums = defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in terms:
        t, o, i = max(r.t_us, 0), r.o_us, int(r.ideal_us)
        eff = 0
        if r.counted:
            eff = int(half_up(Fraction(i * r.good, r.counted), 0))
        s = sums[r.machine_code]
        for k, v in enumerate((t, t - o, o - i, i - eff, eff)):
            s[k] += v
    got = {r.machine_code: r for r in reports.oee_loss_breakdown(spark, folder).collect()}
    assert set(got) == set(sums)
    for m, (t, a, pf, q, e) in sums.items():
        g = got[m]
        assert a + pf + q + e == t
        assert g.planned_minutes == half_up(Fraction(t, 60_000_000), 2)
        assert g.availability_loss_minutes == half_up(Fraction(a, 60_000_000), 2)
        assert g.performance_loss_minutes == half_up(Fraction(pf, 60_000_000), 2)
        assert g.quality_loss_minutes == half_up(Fraction(q, 60_000_000), 2)
        assert g.effective_minutes == half_up(Fraction(e, 60_000_000), 2)
        if t:
            assert g.effective_share == half_up(Fraction(e, t), 4)
            assert g.availability_loss_share == half_up(Fraction(a, t), 4)

