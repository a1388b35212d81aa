"""Warehouse dimensions, the calendar and the shift schedule.

Dimensions are insert-only: a code's row is taken from its earliest feed row,
later rows of a known code are ignored, and existing keys never change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantmetrics.functions.exact import date_key
from plantmetrics.operators.keys import assign_keys

DEFAULT_PLANT = "Main Plant"

# The plant's shift pattern: shift type, start hour and end hour (UTC).  A shift
# whose end hour is not after its start hour ends on the next day.
STANDARD_SHIFTS = (("SHIFT_1", 6, 14), ("SHIFT_2", 14, 22), ("SHIFT_3", 22, 6))


def first_per_code(rows: DataFrame, code: str, order: list[str]) -> DataFrame:
    """One row per ``code``: the smallest by ``order`` (then by all other columns).

    Written as a ``min_by`` aggregate so repeated registrations of one code are
    reduced map-side before the shuffle.
    """
    rest = [c for c in rows.columns if c != code and c not in order]
    payload = [c for c in rows.columns if c != code]
    picked = rows.groupBy(code).agg(
        F.min_by(F.struct(*payload), F.struct(*(order + rest))).alias("_row"))
    return picked.select(code, *(F.col("_row")[c].alias(c) for c in payload))


def insert_missing(dim: DataFrame | None, rows: DataFrame, code: str,
                   order: list[str]) -> DataFrame:
    """``dim`` plus, for each code it lacks, the first row of ``rows`` by ``order``.

    Rows already in ``dim`` are returned unchanged.  Codes compare exactly.
    The result has the columns of ``rows`` (plus those of ``dim``, if any).
    """
    firsts = first_per_code(rows, code, order)
    if dim is None:
        return firsts
    new = firsts.join(dim.select(code), code, "left_anti")
    return dim.unionByName(new, allowMissingColumns=True)


def machine_rows(master: DataFrame, default_plant: str = DEFAULT_PLANT) -> DataFrame:
    """Machine feed rows with the plant and active-flag defaults applied."""
    return master.select(
        "machine_code", "machine_name", "line_name", "workshop_name",
        F.coalesce("plant_name", F.lit(default_plant)).alias("plant_name"),
        F.coalesce("is_active", F.lit(True)).alias("is_active"),
        "registered_at",
    )


MACHINE_COLUMNS = ["machine_code", "machine_name", "line_name", "workshop_name",
                   "plant_name", "is_active"]
PRODUCT_COLUMNS = ["product_code", "product_name", "category", "customer_name",
                   "default_cavities", "ideal_cycle_time_sec"]
REASON_COLUMNS = ["reason_code", "reason_name", "category", "is_planned"]
DEFECT_COLUMNS = ["scrap_reason_code", "scrap_reason_name", "category"]


def _keyed(firsts: DataFrame, existing: DataFrame | None, code: str, key: str,
           columns: list[str]) -> DataFrame:
    firsts = firsts.select(*columns)
    if existing is None:
        return assign_keys(firsts, None, key).select(key, *columns)
    new = firsts.join(existing.select(code), code, "left_anti")
    keyed = assign_keys(new, existing, key).select(key, *columns)
    return existing.select(key, *columns).unionByName(keyed)


def machine_codes_first(master: DataFrame, default_plant: str = DEFAULT_PLANT) -> DataFrame:
    """One machine row per code (earliest registration, ties by the smaller name), without keys."""
    return first_per_code(machine_rows(master, default_plant), "machine_code",
                          ["registered_at", "machine_name"]).select(*MACHINE_COLUMNS)


def machine_dimension(master: DataFrame, existing: DataFrame | None = None,
                      default_plant: str = DEFAULT_PLANT) -> DataFrame:
    """Machine dimension with its plant, workshop and line hierarchy and ``machine_key``."""
    return _keyed(machine_codes_first(master, default_plant), existing, "machine_code",
                  "machine_key", MACHINE_COLUMNS)


def product_codes_first(master: DataFrame) -> DataFrame:
    """One product row per code (earliest listing, ties by the smaller name), without keys."""
    rows = master.withColumn("default_cavities", F.coalesce("default_cavities", F.lit(1)))
    return first_per_code(rows, "product_code", ["listed_at", "product_name"]).select(
        *PRODUCT_COLUMNS)


def product_dimension(master: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Product dimension with standard cavities and ideal cycle time and ``product_key``."""
    return _keyed(product_codes_first(master), existing, "product_code", "product_key",
                  PRODUCT_COLUMNS)


def reason_codes_first(reasons: DataFrame) -> DataFrame:
    """One stop reason per code (earliest listing, ties by the smaller name), without keys."""
    return first_per_code(reasons, "reason_code", ["listed_at", "reason_name"]).select(
        *REASON_COLUMNS)


def downtime_reason_dimension(reasons: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Stop reason dimension with category, planned flag and ``reason_key``."""
    return _keyed(reason_codes_first(reasons), existing, "reason_code", "reason_key",
                  REASON_COLUMNS)


def defect_codes_first(defects: DataFrame) -> DataFrame:
    """One defect type per code (earliest listing, ties by the smaller name), without keys."""
    return first_per_code(defects, "scrap_reason_code",
                          ["listed_at", "scrap_reason_name"]).select(*DEFECT_COLUMNS)


def scrap_reason_dimension(defects: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Defect dimension with category and ``scrap_reason_key``."""
    return _keyed(defect_codes_first(defects), existing, "scrap_reason_code",
                  "scrap_reason_key", DEFECT_COLUMNS)


def calendar_columns(d: Column) -> list[Column]:
    """Calendar attributes of a date column, as the date dimension labels them.

    ``week_of_year`` is the ISO week beside the calendar ``year``;
    ``day_of_week`` is ISO (Monday 1 to Sunday 7).
    """
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MM-yyyy").alias("month_year"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofmonth(d).alias("day_of_month"),
        (F.weekday(d) + 1).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        (F.weekday(d) >= 5).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
    ]


def _dates(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    days = (end - start).days + 1
    return spark.range(days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("d"))


def date_dimension(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, with 14 calendar columns."""
    return _dates(spark, start, end).select(*calendar_columns(F.col("d")))


def date_dimension_spanning(dates: DataFrame, column: str) -> DataFrame:
    """One row per day from the earliest to the latest value of ``column``, both included.

    The span is a global minimum and maximum (partial aggregates, one row out),
    expanded by a generator; only the days themselves are ever materialised,
    whatever the size of ``dates``.  Empty when ``dates`` has no non-null value.
    """
    span = dates.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).where(
        F.col("lo").isNotNull())
    days = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("d"))
    return days.select(*calendar_columns(F.col("d")))


def shift_calendar(machines: DataFrame, start: dt.date, end: dt.date,
                   pattern=STANDARD_SHIFTS) -> DataFrame:
    """Scheduled shifts: every date from ``start`` to ``end`` × machine × shift of ``pattern``.

    Each machine row is expanded by generators (``explode``), so the schedule is
    built where the machine rows live, without a join.  ``shift_date`` stays the
    start date; a shift whose end hour is not after its start hour ends next day.
    """
    shifts = F.array(*(F.struct(F.lit(t).alias("t"), F.lit(s).alias("s"), F.lit(e).alias("e"))
                       for t, s, e in pattern))
    days = F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))
    base = machines.select("machine_code").distinct()
    expanded = base.select(
        "machine_code", F.explode(days).alias("shift_date")).select(
        "machine_code", "shift_date", F.explode(shifts).alias("p"))
    # Seconds since the epoch, so the hours are UTC whatever the session's time zone.
    midnight = F.unix_date("shift_date").cast("long") * 86_400
    end_hour = F.col("p.e") + F.when(F.col("p.e") <= F.col("p.s"), 24).otherwise(0)
    return expanded.select(
        "shift_date", "machine_code", F.col("p.t").alias("shift_type"),
        F.timestamp_seconds(midnight + F.col("p.s") * 3600).alias("shift_start_time"),
        F.timestamp_seconds(midnight + end_hour * 3600).alias("shift_end_time"),
    )
