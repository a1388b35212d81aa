"""Exact arithmetic for durations, ratios and averages.

Durations are kept as whole microseconds (``long``) and every ratio is formed
by one integer division of widened ``decimal(38,0)`` operands, so results are
exactly the mathematical value rounded half up.  Doubles and chained decimal
divisions misround ties, which matters because OEE figures are compared to
four places.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60_000_000

WIDE = "decimal(38,0)"
RATIO = "decimal(6,4)"
SECONDS = "decimal(18,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit_wide(v: int) -> Column:
    return F.lit(v).cast(WIDE)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed microseconds from ``start`` to ``end`` (negative if end is earlier)."""
    return F.unix_micros(_col(end)) - F.unix_micros(_col(start))


def wide(c: Column | str) -> Column:
    """Widen an integral value to ``decimal(38,0)`` before multiplying."""
    return _col(c).cast(WIDE)


def int_div(num: Column, den: Column) -> Column:
    """Exact integral division (``div``); truncates, which is floor for non-negative operands."""
    return F.call_function("div", num, den)


def unscaled_to_decimal(unscaled: Column, scale: int, dtype: str) -> Column:
    """Turn an unscaled integer into a decimal with ``scale`` places, exactly."""
    return (wide(unscaled) * F.lit(Decimal(1).scaleb(-scale))).cast(dtype)


def rounded_units(n: Column, d: Column, scale: int) -> Column:
    """``n / d`` rounded half up to ``scale`` places, as an integer count of units.

    ``n >= 0`` and ``d > 0`` are required; with ``k = 10**scale`` the value is
    ``floor((2*k*n + d) / (2*d))``.
    """
    k = 10**scale
    return int_div(wide(n) * _lit_wide(2 * k) + wide(d), wide(d) * _lit_wide(2))


def ratio4(n: Column, d: Column) -> Column:
    """``n / d`` rounded half up to 4 places as ``decimal(6,4)``; 0 when ``d <= 0``.

    ``n`` must be non-negative whenever ``d > 0``.
    """
    return F.when(d > 0, unscaled_to_decimal(rounded_units(n, d, 4), 4, RATIO)).otherwise(
        F.lit(0).cast(RATIO)
    )


def micros_to_seconds(micros: Column | str, dtype: str = SECONDS) -> Column:
    """Exact seconds of a microsecond count, as a decimal with 6 places."""
    return (wide(micros) * F.lit(Decimal("0.000001"))).cast(dtype)


def round_seconds2(micros: Column | str, dtype: str = "decimal(10,2)") -> Column:
    """Seconds of a microsecond count rounded half up (away from zero) to 2 places."""
    return F.round(wide(micros) * F.lit(Decimal("0.000001")), 2).cast(dtype)


def minutes2(micros: Column | str, dtype: str = "decimal(8,2)") -> Column:
    """Non-negative microseconds as minutes rounded half up to 2 places (``decimal(8,2)``
    for one stop; totals pass a wider ``dtype``)."""
    cents = rounded_units(_col(micros), F.lit(MICROS_PER_MINUTE), 2)
    return unscaled_to_decimal(cents, 2, dtype)


def units4(c: Column | str) -> Column:
    """A 4-place decimal as a whole number of 1/10000 units, widened for summing."""
    return wide(_col(c) * F.lit(10000))


def mean4_of(units: Column, n: Column) -> Column:
    """Mean from a sum of :func:`units4` values and their count, rounded half up to 4 places.

    Null when ``n`` is 0.  Sums and counts of disjoint groups add up, so a mean
    over a coarser grouping is exact when formed from the finer groups' parts.
    """
    return F.when(n > 0, unscaled_to_decimal(rounded_units(units, n, 0), 4, RATIO))


def mean4(c: Column | str) -> Column:
    """Aggregate: exact unweighted mean of a 4-place decimal, rounded half up to 4 places.

    The sum of the 4-place values is a whole number of 1/10000 units, so the
    mean is one rounded integer division by the row count.  Values must be
    non-negative.  Null when the group has no non-null value.
    """
    return mean4_of(F.sum(units4(c)), F.count(_col(c)))


def date_key(d: Column | str) -> Column:
    """Integer ``yyyyMMdd`` key of a date."""
    return F.date_format(_col(d), "yyyyMMdd").cast("int")


def date_of_key(k: Column | str) -> Column:
    """Date of an integer ``yyyyMMdd`` key."""
    return F.to_date(_col(k).cast("string"), "yyyyMMdd")
