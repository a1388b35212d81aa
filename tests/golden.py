"""A ten-shift plant built by hand, with expected results computed with exact fractions.

Every row is made up for the tests.  The shifts cover the awkward cases: a
performance cap, a shift crossing a month end, two runs of one product, an
overlapping, an unmapped and a zero-length stop, a planned stop longer than
its shift, a shift without production, an unknown machine, an unknown
product, a rounding tie, a sub-second stop and a missing defect code.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from plantmetrics.sources.schemas import SCHEMAS
from plantmetrics.sources.tables import Masters, Staging

UTC = dt.timezone.utc
LOADED = dt.datetime(2026, 8, 1, tzinfo=UTC)
CALENDAR = (dt.date(2026, 2, 1), dt.date(2026, 7, 31))

# id, date, type, machine
SHIFTS = [
    (1, dt.date(2026, 2, 1), "SHIFT_1", "M1"),
    (2, dt.date(2026, 2, 1), "SHIFT_2", "M1"),
    (3, dt.date(2026, 2, 28), "SHIFT_3", "M1"),
    (4, dt.date(2026, 3, 1), "SHIFT_1", "M2"),
    (5, dt.date(2026, 3, 1), "SHIFT_2", "M2"),
    (6, dt.date(2026, 3, 1), "SHIFT_3", "M2"),
    (7, dt.date(2026, 3, 2), "SHIFT_1", "M1"),
    (8, dt.date(2026, 3, 2), "SHIFT_1", "MX"),
    (9, dt.date(2026, 3, 2), "SHIFT_2", "M1"),
    (10, dt.date(2026, 3, 2), "SHIFT_3", "M1"),
]
START_HOUR = {"SHIFT_1": 6, "SHIFT_2": 14, "SHIFT_3": 22}

# id, shift, offset seconds, length seconds, planned, reason
STOPS = [
    (1, 1, 14400, 1800, True, "LUNCH_BREAK"),
    (2, 1, 3600, 3600, False, "BREAKDOWN_MECH"),
    (3, 2, 14400, 1800, True, "LUNCH_BREAK"),
    (4, 2, 3600, 3000, False, "CHANGE_MOLD"),
    (5, 4, 14400, 1800, True, "LUNCH_BREAK"),
    (6, 4, 3600, 1800, False, "WAIT_MATERIAL"),
    (7, 5, 14400, 1800, True, "LUNCH_BREAK"),
    (8, 5, 3600, 14400, False, "BREAKDOWN_MECH"),
    (9, 5, 20000, 600, False, "UNMAPPED"),
    (10, 5, 21000, 0, False, "BREAKDOWN_ELEC"),
    (11, 6, 0, 32400, True, "CHANGE_MOLD"),
    (12, 7, 3600, 1200, False, "WAIT_MATERIAL"),
    (13, 8, 3600, 600, False, "BREAKDOWN_MECH"),
    (14, 10, 3600, Decimal("0.2"), False, "BREAKDOWN_ELEC"),
]

# id, shift, product, cycle, cavities, strokes
RUNS = [
    (1, 1, "PA", "18.00", 1, 1200),
    (2, 2, "PB", "12.00", 2, 1960),
    (3, 3, "PA", "18.00", 1, 1000),
    (4, 4, "PA", "18.00", 1, 300),
    (5, 4, "PA", "20.00", 2, 100),
    (6, 4, "PC", "8.50", 4, 250),
    (7, 5, "PA", "18.00", 1, 500),
    (8, 6, "PA", "18.00", 1, 10),
    (9, 8, "PA", "18.00", 1, 100),
    (10, 9, "PX", "10.00", 1, 100),
    (11, 10, "PC", "8.50", 4, 5000),
]

# id, shift, product, good, scrap, defect
COUNTS = [
    (1, 1, "PA", 1176, 24, "FLASH"),
    (2, 2, "PB", 3881, 39, "SHORT_SHOT"),
    (3, 4, "PA", 300, 10, "FLASH"),
    (4, 4, "PA", 180, 5, "WARPAGE"),
    (5, 4, "PC", 1000, 0, "FLASH"),
    (6, 5, "PA", 450, 50, "FLASH"),
    (7, 6, "PA", 10, 0, None),
    (8, 7, "PB", 93, 7, "BLACK_SPOT"),
    (9, 8, "PA", 90, 10, "FLASH"),
    (10, 9, "PX", 95, 5, "FLASH"),
    (11, 10, "PC", 19753, 247, None),
]

# Expected OEE rows: shift, product, date_key, planned time, operating time, pieces,
# availability, performance, quality, oee.
EXPECTED_OEE = [
    (1, "PA", 20260201, "27000.00", "23400.00", 1200, "0.8667", "0.9231", "0.9800", "0.7840"),
    (2, "PB", 20260201, "27000.00", "24000.00", 3920, "0.8889", "1.0000", "0.9901", "0.8800"),
    (3, "PA", 20260228, "28800.00", "28800.00", 1000, "1.0000", "0.6250", "0.0000", "0.0000"),
    (4, "PA", 20260301, "27000.00", "25200.00", 500, "0.9333", "0.3968", "0.9697", "0.3591"),
    (4, "PC", 20260301, "27000.00", "25200.00", 1000, "0.9333", "0.3373", "1.0000", "0.3148"),
    (5, "PA", 20260301, "27000.00", "12000.00", 500, "0.4444", "0.7500", "0.9000", "0.3000"),
    (6, "PA", 20260301, "-3600.00", "0.00", 10, "0.0000", "0.0000", "1.0000", "0.0000"),
    (10, "PC", 20260302, "28800.00", "28799.80", 20000, "1.0000", "1.0000", "0.9877", "0.9876"),
]


def _start(shift_id: int) -> dt.datetime:
    _, d, t, _ = SHIFTS[shift_id - 1]
    return dt.datetime(d.year, d.month, d.day, START_HOUR[t], tzinfo=UTC)


def shift_rows(extra=()):
    rows = []
    for sid, d, t, m in list(SHIFTS) + list(extra):
        start = dt.datetime(d.year, d.month, d.day, START_HOUR[t], tzinfo=UTC)
        rows.append((sid, d, t, m, start, start + dt.timedelta(hours=8), "OP1", LOADED))
    return rows


def stop_rows():
    rows = []
    for sid, shift, off, length, planned, reason in STOPS:
        s = _start(shift) + dt.timedelta(seconds=off)
        e = s + dt.timedelta(seconds=float(length))
        rows.append((sid, shift, s, e, planned, reason, None, LOADED))
    return rows


def run_rows(extra=(), start_of=None):
    start_of = start_of or _start
    rows = []
    for rid, shift, product, cycle, cav, strokes in list(RUNS) + list(extra):
        s = start_of(shift)
        rows.append((rid, shift, product, Decimal(cycle), cav, strokes, s,
                     s + dt.timedelta(hours=8), LOADED))
    return rows


def count_rows(extra=()):
    return [(q, s, p, g, sc, d, LOADED) for q, s, p, g, sc, d in list(COUNTS) + list(extra)]


def staging(spark: SparkSession, shifts=None, stops=None, runs=None, counts=None) -> Staging:
    def df(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name])

    return Staging(
        shift_log=df("shift_log", shift_rows() if shifts is None else shifts),
        downtime_events=df("downtime_events", stop_rows() if stops is None else stops),
        production_log=df("production_log", run_rows() if runs is None else runs),
        quality_log=df("quality_log", count_rows() if counts is None else counts),
    )


def masters(spark: SparkSession, machines=None) -> Masters:
    reg = dt.datetime(2025, 1, 1, tzinfo=UTC)
    machine_rows = machines or [
        ("M1", "Press one", "L1", "W1", "Site", True, reg),
        ("M2", "Press two", "L1", "W1", "Site", False, reg),
    ]
    products = [
        ("PA", "PA", None, None, 1, Decimal("18.00"), reg),
        ("PB", "PB", None, None, 2, Decimal("12.00"), reg),
        ("PC", "PC", None, None, 4, Decimal("8.50"), reg),
    ]
    reasons = [
        ("BREAKDOWN_MECH", "BREAKDOWN_MECH", "Unplanned", False, reg),
        ("BREAKDOWN_ELEC", "BREAKDOWN_ELEC", "Unplanned", False, reg),
        ("CHANGE_MOLD", "CHANGE_MOLD", "Setup", False, reg),
        ("WAIT_MATERIAL", "WAIT_MATERIAL", "Supply Chain", False, reg),
        ("LUNCH_BREAK", "LUNCH_BREAK", "Planned", True, reg),
    ]
    defects = [
        ("FLASH", "FLASH", "Mold Defect", reg),
        ("SHORT_SHOT", "SHORT_SHOT", "Process Defect", reg),
        ("WARPAGE", "WARPAGE", "Cooling Defect", reg),
        ("BLACK_SPOT", "BLACK_SPOT", "Material Defect", reg),
    ]
    return Masters(
        machine_master=spark.createDataFrame(machine_rows, SCHEMAS["machine_master"]),
        product_master=spark.createDataFrame(products, SCHEMAS["product_master"]),
        downtime_reasons=spark.createDataFrame(reasons, SCHEMAS["downtime_reasons"]),
        scrap_reasons=spark.createDataFrame(defects, SCHEMAS["scrap_reasons"]),
    )
