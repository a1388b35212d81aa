"""The distributed overlap scan against a brute-force pairwise check."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from plantmetrics.operators.intervals import overlap_flags

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def brute(rows):
    out = {}
    for i, g, s, e in rows:
        out[i] = any(j != i and h == g and max(s, s2) < min(e, e2) for j, h, s2, e2 in rows)
    return out


def run(spark, rows, seconds):
    df = spark.createDataFrame(
        [(i, g, T0 + dt.timedelta(seconds=s), T0 + dt.timedelta(seconds=e)) for i, g, s, e in rows],
        "id long, grp long, s timestamp, e timestamp")
    got = overlap_flags(df, "grp", "s", "e", "id", slice_seconds=seconds).collect()
    return {r.id: r.overlaps_other for r in got}


interval = st.tuples(st.integers(0, 3), st.integers(0, 50), st.integers(0, 20))


@settings(max_examples=20, deadline=None)
@given(st.lists(interval, min_size=1, max_size=60), st.integers(1, 7))
def test_matches_pairs(spark, items, slices):
    rows = [(i, g, s, s + length) for i, (g, s, length) in enumerate(items)]
    assert run(spark, rows, slices) == brute(rows)


def test_hot_group_split_over_slices(spark):
    # One group holds most rows and spans many slices of its time.
    rows = [(i, 0, 10 * i, 10 * i + 10) for i in range(300)]
    rows += [(300, 0, 2995, 3005), (301, 1, 0, 5), (302, 0, 500, 500)]
    assert run(spark, rows, 6) == brute(rows)


def test_no_row_is_lost_without_shuffle_reuse(spark):
    rows = spark.range(120_000).selectExpr(
        "id", "id % 7 AS grp", "timestamp_seconds(id) AS s", "timestamp_seconds(id + 7) AS e", "'x' AS extra")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        flagged = overlap_flags(rows, "grp", "s", "e", "id")
        assert flagged.count() == 120_000 and flagged.where("overlaps_other").isEmpty()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")
