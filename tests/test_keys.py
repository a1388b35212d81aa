"""Surrogate keys and insert-only dimensions."""

from __future__ import annotations

import datetime as dt

import golden
from plantmetrics.operators import dimensions as dims
from plantmetrics.operators.keys import dense_keys


def test_dense_keys_are_distinct_and_above(spark):
    df = spark.range(0, 1000, numPartitions=7)
    keys = [r.k for r in dense_keys(df, "k", above=41).collect()]
    assert sorted(keys) == list(range(42, 1042))


def test_existing_keys_never_change(spark):
    reg = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    later = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    first = golden.masters(spark).machine_master
    before = {r.machine_code: r for r in dims.machine_dimension(first).collect()}
    again = golden.masters(spark, machines=[
        ("M1", "Renamed press", "L9", "W9", None, None, later),
        ("M2", "Press two", "L1", "W1", "Site", False, reg),
        ("M3", " New press ", "L2", "W1", None, None, later),
        ("M3", "A second name", "L2", "W1", None, None, later),
    ]).machine_master
    existing = dims.machine_dimension(first)
    after = {r.machine_code: r for r in dims.machine_dimension(again, existing).collect()}
    assert after["M1"].machine_key == before["M1"].machine_key
    assert after["M1"].machine_name == "Press one"
    assert after["M3"].machine_key > max(r.machine_key for r in before.values())
    assert after["M3"].machine_name == " New press "
    assert after["M3"].plant_name == "Main Plant" and after["M3"].is_active is True


def test_shift_calendar_night_shift(spark):
    machines = golden.masters(spark).machine_master
    cal = dims.shift_calendar(machines, dt.date(2026, 1, 1), dt.date(2026, 1, 2)).collect()
    assert len(cal) == 2 * 2 * 3
    night = [r for r in cal if r.shift_type == "SHIFT_3" and r.shift_date == dt.date(2026, 1, 2)][0]
    assert night.shift_start_time.hour == 22 and night.shift_end_time.day == 3
