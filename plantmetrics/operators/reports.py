"""Reports over the facts: averages, rankings, Pareto tables, trends and slices.

Averages are unweighted means of the stored 4-place ratios, computed exactly
and rounded half up to 4 places (one row weighs the same whatever its
duration).  Rankings break ties by the smaller code.  Windows run only after
aggregation, on one row per reason, month or machine, so an unpartitioned
window sees a table bounded by the number of codes or months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantmetrics.functions.exact import (
    RATIO,
    date_of_key,
    int_div,
    mean4,
    mean4_of,
    minutes2,
    ratio4,
    rounded_units,
    units4,
    unscaled_to_decimal,
    wide,
)

FACTORS = {
    "avg_availability": "availability_pct",
    "avg_performance": "performance_pct",
    "avg_quality": "quality_pct",
    "avg_oee": "oee_pct",
}


def averages(fact: DataFrame, keys: list[str | Column],
             measures: list[str] | None = None) -> DataFrame:
    """Exact means of the chosen 4-place ratios per group of ``keys``, with ``row_count``.

    ``fact`` may also hold rows of :func:`mean_parts`, such as the sums stored by month, as in every
    report of OEE averages.
    """
    names = measures or list(FACTORS)
    if has_parts(fact):
        aggs = [parts_mean(n).alias(n) for n in names]
    else:
        aggs = [mean4(FACTORS[n]).alias(n) for n in names]
    aggs.append(_rows(fact).alias("row_count"))
    grouped = fact.groupBy(*keys) if keys else fact.groupBy()
    return grouped.agg(*aggs)


def with_year_month(df: DataFrame, key: str = "date_key") -> DataFrame:
    """Add calendar ``year`` and ``month`` of an integer ``yyyyMMdd`` key."""
    return df.withColumn("year", (F.col(key) / 10000).cast("int")).withColumn(
        "month", (F.col(key) / 100 % 100).cast("int"))


def kpi_summary(fact: DataFrame) -> DataFrame:
    """Headline averages of all OEE rows."""
    return averages(fact, [])


def oee_by_machine(fact: DataFrame) -> DataFrame:
    """The four averages per machine with ``oee_rank`` (1 = highest OEE, ties by code)."""
    avg = averages(fact, ["machine_code"])
    # One row per machine: the ranking window is bounded by the machine count.
    rank = F.row_number().over(Window.orderBy(F.desc("avg_oee"), F.asc("machine_code")))
    return avg.withColumn("oee_rank", rank.cast("int"))


def pareto(df: DataFrame, key: str, value: Column, value_name: str, count_name: str,
           scale: int, within: list[str] | None = None,
           value_type: str = "decimal(18,2)") -> DataFrame:
    """Pareto table of ``value`` per ``key`` (optionally per group ``within``).

    ``pareto_rank`` orders by value descending then key; ``share`` and
    ``cumulative_share`` are exact ratios rounded half up to 4 places, 0 when
    the total is 0.  ``scale`` is the number of decimal places of ``value``.
    """
    within = within or []
    agg = df.groupBy(*within, key).agg(
        F.sum(value).cast(value_type).alias(value_name),
        F.count(F.lit(1)).alias(count_name))
    return pareto_from_totals(agg, key, value_name, count_name, scale, within)


def pareto_from_totals(agg: DataFrame, key: str, value_name: str, count_name: str,
                       scale: int, within: list[str] | None = None) -> DataFrame:
    """Pareto columns for a table already holding one total per ``key`` (and group)."""
    within = within or []
    units = wide(F.col(value_name) * F.lit(10**scale))
    part = Window.partitionBy(*within) if within else Window.partitionBy()
    order = part.orderBy(F.desc(value_name), F.asc(key))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum(units).over(part)
    return agg.select(
        *within, key, value_name, count_name,
        F.row_number().over(order).cast("int").alias("pareto_rank"),
        ratio4(units, total).alias("share"),
        ratio4(F.sum(units).over(running), total).alias("cumulative_share"),
    )


def unplanned(downtime: DataFrame) -> DataFrame:
    return downtime.where(~F.col("is_planned"))


def downtime_pareto(downtime: DataFrame, by: str = "reason_code",
                    within: list[str] | None = None) -> DataFrame:
    """Unplanned downtime minutes per ``by`` with share, cumulative share and rank."""
    return pareto(unplanned(downtime), by, F.col("downtime_duration_min"), "minutes",
                  "stop_count", 2, within)


def scrap_pareto(scrap: DataFrame, by: str = "scrap_reason_code",
                 within: list[str] | None = None) -> DataFrame:
    """Scrap pieces per ``by`` with share, cumulative share and rank."""
    return pareto(scrap, by, F.col("scrap_pieces").cast("long"), "pieces", "entry_count", 0,
                  within, value_type="long")


def oee_monthly_trend(fact: DataFrame) -> DataFrame:
    """Average OEE per month, with the change since the previous and the first month."""
    monthly = averages(with_year_month(fact), ["year", "month"], ["avg_oee"])
    # One row per month: the trend window is bounded by the number of months.
    w = Window.orderBy("year", "month")
    first = F.first("avg_oee").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.select(
        "year", "month", "avg_oee", "row_count",
        (F.col("avg_oee") - F.lag("avg_oee").over(w)).cast(RATIO).alias("change_from_previous"),
        (F.col("avg_oee") - first).cast(RATIO).alias("change_from_first"),
    )


def has_parts(fact: DataFrame) -> bool:
    """Whether ``fact`` holds sums and counts of :func:`mean_parts` instead of fact rows."""
    return "_avg_oee_units" in fact.columns


def _rows(fact: DataFrame) -> Column:
    """Aggregate: number of fact rows behind the rows of ``fact``."""
    return F.coalesce(F.sum("row_count"), F.lit(0)) if has_parts(fact) else F.count(F.lit(1))


def mean_parts(fact: DataFrame, keys: list[str | Column], measures: list[str],
               *extra: Column) -> DataFrame:
    """Per group of ``keys``: the unit sum and count of each measure, ``row_count`` and ``extra``.

    Means over any coarser grouping are formed exactly from these parts (see
    :func:`mean4_of`), so one pass over the fact serves several levels.
    """
    aggs = list(extra)
    for n in measures:
        sums = ((F.sum(f"_{n}_units"), F.sum(f"_{n}_n")) if has_parts(fact) else
                (F.sum(units4(FACTORS[n])), F.count(FACTORS[n])))
        aggs += [sums[0].alias(f"_{n}_units"), sums[1].alias(f"_{n}_n")]
    aggs.append(_rows(fact).alias("row_count"))
    return fact.groupBy(*keys).agg(*aggs)


def part_mean(n: str) -> Column:
    """Mean of measure ``n`` of one row of :func:`mean_parts`."""
    return mean4_of(F.col(f"_{n}_units"), F.col(f"_{n}_n"))


def parts_mean(n: str) -> Column:
    """Aggregate: mean of measure ``n`` over several rows of :func:`mean_parts`."""
    return mean4_of(F.sum(f"_{n}_units"), F.sum(f"_{n}_n"))


def machine_tiers(fact: DataFrame, tiers: DataFrame) -> DataFrame:
    """Averages per tier and the best-to-worst machine gap; untiered machines form a null tier.

    One aggregation of the fact per (tier, machine); the tier figures are
    rolled up from those rows, one per machine.
    """
    tagged = fact.join(tiers.select("machine_code", "tier_name"), "machine_code", "left")
    names = list(FACTORS)
    per_machine = mean_parts(tagged, ["tier_name", "machine_code"], names).withColumn(
        "_machine_oee", part_mean("avg_oee"))
    per_tier = per_machine.groupBy("tier_name").agg(
        *(parts_mean(n).alias(n) for n in names),
        F.count(F.lit(1)).alias("machine_count"),
        F.max("_machine_oee").alias("best_machine_oee"),
        F.min("_machine_oee").alias("worst_machine_oee"))
    return per_tier.select(
        "tier_name", "avg_availability", "avg_performance", "avg_quality", "avg_oee",
        "machine_count", "best_machine_oee", "worst_machine_oee",
        (F.col("best_machine_oee") - F.col("worst_machine_oee")).cast(RATIO).alias("oee_gap"),
    )


HIERARCHY = ["plant_name", "workshop_name", "line_name", "machine_code"]
LEVELS = ["total", "plant", "workshop", "line", "machine"]


def hierarchy_rollup(fact: DataFrame, machines: DataFrame) -> DataFrame:
    """Averages at total, plant, workshop, line and machine level (``rollup``).

    Columns below a row's level are null; the level comes from ``grouping_id``,
    so a null name in the data is never mistaken for a subtotal.
    """
    # Only one row per machine is repeated for the five levels, not the fact.
    tagged = mean_parts(fact, ["machine_code"], list(FACTORS)).join(machines.select(*HIERARCHY), "machine_code")
    aggs = [parts_mean(n).alias(n) for n in FACTORS]
    rolled = tagged.rollup(*HIERARCHY).agg(
        *aggs, F.sum("row_count").alias("row_count"), F.grouping_id().alias("_gid"))
    # grouping_id has one bit per rollup column, set when the column is rolled away.
    level = F.when(F.col("_gid") == 15, "total").when(F.col("_gid") == 7, "plant").when(
        F.col("_gid") == 3, "workshop").when(F.col("_gid") == 1, "line").otherwise("machine")
    return rolled.select(level.alias("level"), *HIERARCHY, *FACTORS, "row_count")


def slice_rows(rows: DataFrame, machines: DataFrame, plant: str | None = None,
               month: tuple[int, int] | None = None, machine: str | None = None) -> DataFrame:
    """Apply the dashboard slicers to fact rows; an unset slicer keeps everything.

    Works on any fact with ``date_key`` and ``machine_code``.  The month filter
    is a range on ``date_key``, which reaches the Parquet scan of a stored fact.
    """
    out = rows
    if month is not None:
        y, m = month
        lo = y * 10000 + m * 100
        out = out.where((F.col("date_key") > lo) & (F.col("date_key") < lo + 100))
    if machine is not None:
        out = out.where(F.col("machine_code") == machine)
    if plant is not None:
        keep = machines.where(F.col("plant_name") == plant).select("machine_code")
        out = out.join(keep, "machine_code", "left_semi")
    return out


def weakest_factor(a: Column, p: Column, q: Column) -> Column:
    """Name of the lowest factor, ties resolved as availability, performance, quality."""
    return F.when((a <= p) & (a <= q), "availability").when(p <= q, "performance").otherwise(
        "quality")


def top_reason_per_machine(downtime: DataFrame) -> DataFrame:
    """Per machine: the unplanned stop reason with the most minutes (ties by code)."""
    per = unplanned(downtime).groupBy("machine_code", "reason_code").agg(
        F.sum("downtime_duration_min").cast("decimal(18,2)").alias("minutes"))
    # Reduce (machine, reason) totals with an aggregate: largest minutes, then smallest code.
    ranked = per.groupBy("machine_code").agg(
        F.min_by(F.struct("reason_code", "minutes"),
                 F.struct(F.negative(F.col("minutes")), F.col("reason_code"))).alias("_top"))
    return ranked.select("machine_code", F.col("_top.reason_code").alias("top_reason_code"),
                         F.col("_top.minutes").alias("top_reason_minutes"))


def improvement_priorities(by_machine: DataFrame, downtime: DataFrame, k: int = 5,
                           target: float = 0.85) -> DataFrame:
    """The ``k`` machines furthest below ``target`` with their weakest factor and top stop reason."""
    tgt = F.lit(str(target)).cast(RATIO)
    below = by_machine.where(F.col("avg_oee") < tgt).withColumn(
        "gap", (tgt - F.col("avg_oee")).cast(RATIO))
    worst = below.orderBy(F.desc("gap"), F.asc("machine_code")).limit(k)
    top = top_reason_per_machine(downtime)
    rank = F.row_number().over(Window.orderBy(F.desc("gap"), F.asc("machine_code")))
    return worst.join(top, "machine_code", "left").select(
        rank.cast("int").alias("priority_rank"), "machine_code", "avg_oee", "gap",
        weakest_factor(F.col("avg_availability"), F.col("avg_performance"),
                       F.col("avg_quality")).alias("weakest_factor"),
        "top_reason_code", "top_reason_minutes",
    )


def worst_rows(fact: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` rows with the lowest OEE, ordered fully so the cut is deterministic."""
    order = [F.asc("oee_pct"), "date_key", "machine_code", "product_code", "shift_type",
             "shift_log_id"]
    top = fact.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("worst_rank"),
        "date_key", "machine_code", "product_code", "shift_type", "shift_log_id",
        "availability_pct", "performance_pct", "quality_pct", "oee_pct")


def weekday_profile(fact: DataFrame) -> DataFrame:
    """Average OEE per ISO weekday of the shift's start date."""
    d = date_of_key("date_key")
    tagged = fact.withColumn("day_of_week", (F.weekday(d) + 1).cast("int")).withColumn(
        "day_name", F.date_format(d, "EEEE"))
    return averages(tagged, ["day_of_week", "day_name"], ["avg_oee"])


def weekly_trend(fact: DataFrame) -> DataFrame:
    """Average OEE per calendar year and ISO week, as the date dimension labels them."""
    d = date_of_key("date_key")
    tagged = fact.withColumn("year", F.year(d)).withColumn("week_of_year", F.weekofyear(d))
    return averages(tagged, ["year", "week_of_year"], ["avg_oee"])


# Minutes summed over many shifts.
TOTAL_MINUTES = "decimal(20,2)"


def loss_breakdown(terms: DataFrame) -> DataFrame:
    """Per machine: planned production time split into the three OEE losses and effective time.

    Per fact row, with T clipped at 0: availability loss T - O, performance
    loss O - I, quality loss I minus the effective time, and effective time
    I x good / (good + scrap) rounded half up to the microsecond (0 when
    nothing was counted).  The four parts add up to T exactly; each is given
    in minutes and as a share of T.  Time is charged as the fact charges it:
    each product of a shift carries the whole shift.
    """
    t = F.greatest(wide("t_us"), F.lit(0).cast("decimal(38,0)"))
    o, i = wide("o_us"), F.col("ideal_us")
    effective = F.when(
        F.col("counted") > 0,
        rounded_units(i * wide("good"), wide("counted"), 0)).otherwise(F.lit(0).cast("decimal(38,0)"))
    parts = terms.select(
        "machine_code", t.alias("_t"), (t - o).alias("_avail"), (o - i).alias("_perf"),
        (i - effective).alias("_qual"), effective.alias("_eff"))
    sums = parts.groupBy("machine_code").agg(
        *(F.sum(c).alias(c) for c in ("_t", "_avail", "_perf", "_qual", "_eff")),
        F.count(F.lit(1)).alias("row_count"))
    out = [("_avail", "availability_loss"), ("_perf", "performance_loss"),
           ("_qual", "quality_loss"), ("_eff", "effective")]
    return sums.select(
        "machine_code", minutes2(F.col("_t"), TOTAL_MINUTES).alias("planned_minutes"),
        *(minutes2(F.col(c), TOTAL_MINUTES).alias(f"{n}_minutes") for c, n in out),
        *(ratio4(F.col(c), F.col("_t")).alias(f"{n}_share") for c, n in out),
        "row_count")


def reliability(budget: DataFrame) -> DataFrame:
    """Per machine and month: mean time between failures and mean time to repair, in minutes.

    A failure is an unplanned stop of positive length.  MTBF is the shifts'
    operating time over the failures, MTTR their unplanned stop time over the
    failures, both rounded half up to 2 places; null for a month without
    failures.  Every admitted shift on a known machine counts, produced or not.
    """
    monthly = with_year_month(budget).groupBy("machine_code", "year", "month").agg(
        F.count(F.lit(1)).alias("shift_count"),
        F.sum("o_us").alias("_o"), F.sum("unplanned_us").alias("_u"),
        F.sum("unplanned_stops").alias("failures"))
    per_failure = 60_000_000 * F.col("failures")

    def minutes_per_failure(c: str) -> Column:
        return F.when(F.col("failures") > 0, unscaled_to_decimal(
            rounded_units(wide(c), per_failure, 2), 2, TOTAL_MINUTES))

    return monthly.select(
        "machine_code", "year", "month", "shift_count", "failures",
        minutes2(F.col("_o"), TOTAL_MINUTES).alias("operating_minutes"),
        minutes2(F.col("_u"), TOTAL_MINUTES).alias("unplanned_minutes"),
        minutes_per_failure("_o").alias("mtbf_minutes"),
        minutes_per_failure("_u").alias("mttr_minutes"))


def stops_by_hour(stops: DataFrame, base: DataFrame) -> DataFrame:
    """Per machine and UTC hour of day of the stop's start: unplanned stops of positive length,
    their minutes, and the hour's share of the machine's unplanned minutes.

    Stops are rolled up per (shift, hour) before they meet the shifts, so a
    shift with very many stops adds at most 24 partial rows per task.
    """
    hour = F.pmod(int_div(F.unix_micros("start_time"), F.lit(3_600_000_000)), F.lit(24))
    failures = stops.where(~F.col("is_planned") & (F.col("end_time") > F.col("start_time")))
    per_shift = failures.groupBy("shift_log_id", hour.cast("int").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.unix_micros("end_time") - F.unix_micros("start_time")).alias("_us"))
    per_hour = per_shift.join(base.select("shift_log_id", "machine_code"), "shift_log_id").groupBy(
        "machine_code", "hour_of_day").agg(
        F.sum("_n").alias("unplanned_stops"), F.sum(wide("_us")).alias("_us"))
    # At most 24 rows per machine: the window per machine stays small.
    total = F.sum("_us").over(Window.partitionBy("machine_code"))
    return per_hour.select(
        "machine_code", "hour_of_day", "unplanned_stops",
        minutes2(F.col("_us"), TOTAL_MINUTES).alias("unplanned_minutes"),
        ratio4(F.col("_us"), total).alias("share_of_machine_minutes"))
