"""Named report jobs over the OEE fact and the event facts.

Each job takes a session and the folder holding the plant's tables and
returns a lazy DataFrame.  Fixed parameters (target, k, slicer values) are
keyword arguments with the plant's usual values as defaults.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantmetrics.functions.exact import RATIO, mean4, ratio4, wide
from plantmetrics.operators import facts
from plantmetrics.operators import reports as R
from plantmetrics.plans.context import Plant

OEE_TARGET = 0.85


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """Headline cards: average availability, performance, quality and OEE over all rows."""
    return R.kpi_summary(Plant(spark, root).oee)


def oee_by_machine(spark: SparkSession, root: str) -> DataFrame:
    """The four averages per machine, ranked best OEE first."""
    return R.oee_by_machine(Plant(spark, root).oee)


def oee_by_shift_type(spark: SparkSession, root: str) -> DataFrame:
    """The four averages per shift type."""
    return R.averages(Plant(spark, root).oee, ["shift_type"])


def oee_by_product(spark: SparkSession, root: str) -> DataFrame:
    """The four averages per product."""
    return R.averages(Plant(spark, root).oee, ["product_code"])


def oee_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Average OEE per month with its change since the previous and the first month."""
    return R.oee_monthly_trend(Plant(spark, root).oee)


def machine_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Averages per performance tier and the gap between its best and worst machine."""
    p = Plant(spark, root)
    return R.machine_tiers(p.oee, p.table("machine_groups"))


def downtime_pareto(spark: SparkSession, root: str) -> DataFrame:
    """Unplanned downtime Pareto by stop reason."""
    return R.downtime_pareto(Plant(spark, root).downtime)


def downtime_pareto_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Unplanned downtime Pareto by reason category (from the reason dimension)."""
    p = Plant(spark, root)
    tagged = p.downtime.join(p.reasons.select("reason_code", "category"), "reason_code")
    return R.downtime_pareto(tagged, by="category")


def scrap_pareto(spark: SparkSession, root: str) -> DataFrame:
    """Scrap Pareto by defect type."""
    return R.scrap_pareto(Plant(spark, root).scrap)


def scrap_pareto_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Scrap Pareto by defect category (from the defect dimension)."""
    p = Plant(spark, root)
    tagged = p.scrap.join(p.defects.select("scrap_reason_code", "category"), "scrap_reason_code")
    return R.scrap_pareto(tagged, by="category")


def hierarchy_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Averages at total, plant, workshop, line and machine level."""
    p = Plant(spark, root)
    return R.hierarchy_rollup(p.oee, p.machines)


def slice_facts(spark: SparkSession, root: str, plant: str | None = "Plant 00",
                month: tuple[int, int] | None = (2026, 3),
                machine: str | None = None) -> DataFrame:
    """OEE rows left by the dashboard slicers (plant, month, machine)."""
    p = Plant(spark, root)
    return R.slice_rows(p.oee, p.machines, plant, month, machine).select(
        "date_key", "machine_code", "product_code", "shift_type", "shift_log_id", "oee_pct")


def improvement_priorities(spark: SparkSession, root: str, k: int = 5,
                           target: float = OEE_TARGET) -> DataFrame:
    """The k machines furthest below the target, with weakest factor and top stop reason."""
    p = Plant(spark, root)
    return R.improvement_priorities(R.oee_by_machine(p.oee), p.downtime, k, target)


def oee_by_machine_month(spark: SparkSession, root: str) -> DataFrame:
    """The four averages per machine and month."""
    return R.averages(R.with_year_month(Plant(spark, root).oee), ["machine_code", "year", "month"])


def machine_target_gap(spark: SparkSession, root: str, target: float = OEE_TARGET) -> DataFrame:
    """Per machine: how far its average is from the target and how often rows and months fall short."""
    oee = R.with_year_month(Plant(spark, root).oee)
    tgt = F.lit(str(target)).cast(RATIO)
    # One aggregation of the fact per machine and month; machine figures roll up from it.
    per_month = R.mean_parts(oee, ["machine_code", "year", "month"], ["avg_oee"],
                             F.count_if(F.col("oee_pct") < tgt).alias("_below"))
    per_machine = per_month.groupBy("machine_code").agg(
        R.parts_mean("avg_oee").alias("avg_oee"),
        F.sum("row_count").alias("_rows"),
        F.sum("_below").alias("rows_below_target"),
        F.count(F.lit(1)).alias("months_with_rows"),
        F.count_if(R.part_mean("avg_oee") < tgt).alias("months_below_target"))
    return per_machine.select(
        "machine_code", "avg_oee", (tgt - F.col("avg_oee")).cast(RATIO).alias("gap"),
        "rows_below_target",
        ratio4(F.col("rows_below_target"), F.col("_rows")).alias("share_below_target"),
        "months_with_rows", "months_below_target")


def downtime_by_machine_reason(spark: SparkSession, root: str) -> DataFrame:
    """Downtime minutes and stop counts per machine, reason and planned flag."""
    return Plant(spark, root).downtime.groupBy("machine_code", "reason_code", "is_planned").agg(
        F.sum("downtime_duration_min").cast("decimal(18,2)").alias("minutes"),
        F.count(F.lit(1)).alias("stop_count"))


def downtime_by_shift_type(spark: SparkSession, root: str) -> DataFrame:
    """Downtime minutes and stop counts per shift type and planned flag."""
    return Plant(spark, root).downtime.groupBy("shift_type", "is_planned").agg(
        F.sum("downtime_duration_min").cast("decimal(18,2)").alias("minutes"),
        F.count(F.lit(1)).alias("stop_count"))


def scrap_by_product_defect(spark: SparkSession, root: str) -> DataFrame:
    """Scrap pieces per product and defect, with the defect's share of the product's scrap."""
    per = Plant(spark, root).scrap.groupBy("product_code", "scrap_reason_code").agg(
        F.sum(F.col("scrap_pieces").cast("long")).alias("pieces"),
        F.count(F.lit(1)).alias("entry_count"))
    # One row per product and defect: the window per product is bounded by the defect count.
    total = F.sum("pieces").over(Window.partitionBy("product_code"))
    return per.withColumn("share_of_product", ratio4(wide("pieces"), wide(total)))


def monthly_downtime_pareto(spark: SparkSession, root: str) -> DataFrame:
    """Unplanned downtime Pareto by reason within each month."""
    return R.downtime_pareto(R.with_year_month(Plant(spark, root).downtime),
                             within=["year", "month"])


def monthly_scrap_pareto(spark: SparkSession, root: str) -> DataFrame:
    """Scrap Pareto by defect within each month."""
    return R.scrap_pareto(R.with_year_month(Plant(spark, root).scrap), within=["year", "month"])


def scrap_rate_by_machine(spark: SparkSession, root: str) -> DataFrame:
    """Pieces, good and scrap per machine from the OEE fact, with the scrap rate."""
    per = Plant(spark, root).oee.groupBy("machine_code").agg(
        F.sum(F.col("total_pieces").cast("long")).alias("total_pieces"),
        F.sum(F.col("good_pieces").cast("long")).alias("good_pieces"),
        F.sum(F.col("scrap_pieces").cast("long")).alias("scrap_pieces"))
    return per.withColumn("scrap_rate", ratio4(
        wide("scrap_pieces"), wide(F.col("good_pieces") + F.col("scrap_pieces"))))


def downtime_category_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Unplanned downtime minutes and stops per reason category and month."""
    p = Plant(spark, root)
    tagged = R.with_year_month(R.unplanned(p.downtime)).join(
        p.reasons.select("reason_code", "category"), "reason_code")
    return tagged.groupBy("year", "month", "category").agg(
        F.sum("downtime_duration_min").cast("decimal(18,2)").alias("minutes"),
        F.count(F.lit(1)).alias("stop_count"))


def worst_oee_rows_top_k(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k shift-product rows with the lowest OEE."""
    return R.worst_rows(Plant(spark, root).oee, k)


def oee_machine_shift_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Availability and OEE averages per machine and shift type."""
    return R.averages(Plant(spark, root).oee, ["machine_code", "shift_type"],
                      ["avg_availability", "avg_oee"])


def oee_product_machine_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Performance and OEE averages and output per product and machine."""
    oee = Plant(spark, root).oee
    return oee.groupBy("product_code", "machine_code").agg(
        mean4("performance_pct").alias("avg_performance"),
        mean4("oee_pct").alias("avg_oee"),
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.col("total_pieces").cast("long")).alias("total_pieces"),
        F.sum(F.col("good_pieces").cast("long")).alias("good_pieces"))


def daily_plant_oee(spark: SparkSession, root: str) -> DataFrame:
    """Average OEE per plant and day, with the number of machines that produced."""
    p = Plant(spark, root)
    tagged = p.oee.join(p.machines.select("machine_code", "plant_name"), "machine_code")
    return tagged.groupBy("plant_name", "date_key").agg(
        mean4("oee_pct").alias("avg_oee"),
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("machine_code").alias("machine_count"))


def weekday_oee_profile(spark: SparkSession, root: str) -> DataFrame:
    """Average OEE per ISO weekday."""
    return R.weekday_profile(Plant(spark, root).oee)


def weekly_oee_trend(spark: SparkSession, root: str) -> DataFrame:
    """Average OEE per calendar year and ISO week."""
    return R.weekly_trend(Plant(spark, root).oee)


def approx_stop_duration_quantiles(spark: SparkSession, root: str,
                                   accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile stop minutes per reason.

    ``percentile_approx`` keeps a mergeable sketch per reason, built map-side;
    with ``accuracy`` 10000 the rank error is at most n/10000.
    """
    d = Plant(spark, root).downtime
    q = F.percentile_approx("downtime_duration_min", [0.5, 0.9, 0.99], accuracy)
    return d.groupBy("reason_code").agg(F.count(F.lit(1)).alias("stop_count"),
                                        q.alias("_q")).select(
        "reason_code", "stop_count",
        *(F.col("_q")[i].cast("decimal(8,2)").alias(n)
          for i, n in enumerate(["p50_min", "p90_min", "p99_min"])))


def approx_oee_quantiles_by_machine(spark: SparkSession, root: str,
                                    accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile OEE per machine."""
    oee = Plant(spark, root).oee
    q = F.percentile_approx("oee_pct", [0.1, 0.5, 0.9], accuracy)
    return oee.groupBy("machine_code").agg(F.count(F.lit(1)).alias("row_count"),
                                           q.alias("_q")).select(
        "machine_code", "row_count",
        *(F.col("_q")[i].cast(RATIO).alias(n)
          for i, n in enumerate(["p10_oee", "p50_oee", "p90_oee"])))


def approx_distinct_operators(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct operators per machine and month (HyperLogLog).

    A sketch grows with the operators it has seen, so many machines with few operators each need little memory.
    """
    from plantmetrics.operators.facts import prepare_large, shift_base_micros

    p = Plant(spark, root)
    base = shift_base_micros(prepare_large(p.staging, ("shift_log",)).shifts, p.codes.machines)
    # Hashed first, as a sketch passes over empty text; a null stays one and isn't counted.
    operator = F.when(F.col("operator_id").isNotNull(), F.xxhash64("operator_id"))
    registers = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    return base.groupBy(
        "machine_code", F.year("shift_date").alias("year"), F.month("shift_date").alias("month"),
    ).agg(F.count(F.lit(1)).alias("shift_count"),
          F.hll_sketch_estimate(F.hll_sketch_agg(operator, F.lit(registers))).alias("operators"))


def oee_loss_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Per machine: planned time lost to stops, to speed and to scrap, and the effective rest."""
    p = Plant(spark, root)
    return R.loss_breakdown(facts.oee_terms(p.admitted, p.codes))


def mean_time_between_failures(spark: SparkSession, root: str) -> DataFrame:
    """Per machine and month: failures, MTBF and MTTR from the shifts' time budgets."""
    p = Plant(spark, root)
    return R.reliability(facts.shift_budget(p.admitted, p.codes))


def stop_frequency_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Unplanned stops and minutes per machine and hour of day, to find recurring times of failure."""
    p = Plant(spark, root)
    base = facts.shift_base_micros(p.admitted.shifts, p.codes.machines)
    return R.stops_by_hour(p.admitted.stops, base)
