"""Exact ratios and roundings against Python's exact fractions."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plantmetrics.functions.exact import mean4, minutes2, ratio4, round_seconds2


def half_up(q: Fraction, places: int) -> Decimal:
    scaled = q * 10**places
    n = (2 * scaled.numerator + scaled.denominator) // (2 * scaled.denominator)
    return Decimal(n).scaleb(-places)


@st.composite
def ratio_operands(draw):
    """A divisor (possibly not positive) and a numerator no larger than it, as in every ratio."""
    d = draw(st.integers(-10**6, 10**18))
    n = draw(st.integers(0, max(d, 0)))
    return n, d


@settings(max_examples=25, deadline=None)
@given(st.lists(ratio_operands(), min_size=1, max_size=40))
def test_ratio4_matches_fractions(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(ratio4(F.col("n"), F.col("d"))).collect()]
    want = [half_up(Fraction(n, d), 4) if d > 0 else Decimal("0.0000") for n, d in pairs]
    assert got == want


def test_ratio4_ties_round_up(spark):
    df = spark.createDataFrame([(19753, 20000), (1, 8), (5, 100000), (15, 100000)], "n long, d long")
    got = [r[0] for r in df.select(ratio4(F.col("n"), F.col("d"))).collect()]
    assert got == [Decimal("0.9877"), Decimal("0.1250"), Decimal("0.0001"), Decimal("0.0002")]


def test_minutes_and_seconds(spark):
    df = spark.createDataFrame([(200_000,), (300_000,), (60_000_000,), (2_699_999,)], "us long")
    got = [r[0] for r in df.select(minutes2("us")).collect()]
    assert got == [Decimal("0.00"), Decimal("0.01"), Decimal("1.00"), Decimal("0.04")]
    secs = spark.createDataFrame([(-3_600_005_000,), (28_799_800_000,), (5_000,)], "us long")
    got = [r[0] for r in secs.select(round_seconds2("us")).collect()]
    assert got == [Decimal("-3600.01"), Decimal("28799.80"), Decimal("0.01")]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(0, 10000), min_size=1, max_size=60))
def test_mean4_is_exact(spark, units):
    values = [Decimal(u).scaleb(-4) for u in units]
    df = spark.createDataFrame([(v,) for v in values], "x decimal(6,4)")
    got = df.agg(mean4("x")).first()[0]
    want = (sum(values) / len(values)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    assert got == want
