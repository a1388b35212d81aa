"""Per-shift roll-ups of the staging logs.

Each log is reduced to one row per shift (or shift and product) *before* it is
joined to anything, which keeps the joins one-to-one and lets Spark merge rows
map-side: a shift with very many stops or runs costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantmetrics.functions.exact import micros_between, micros_to_seconds


def _zero():
    return F.lit(0).cast("long")


def downtime_micros(stops: DataFrame) -> DataFrame:
    """Per shift: ``planned_us``, ``unplanned_us`` (summed stop lengths by the stop's own flag),
    ``stop_count`` and ``unplanned_stops`` (unplanned stops of positive length).

    Stops are neither merged nor clipped; a kind with no stop gives 0.
    """
    us = micros_between("start_time", "end_time")
    return stops.groupBy("shift_log_id").agg(
        F.coalesce(F.sum(F.when(F.col("is_planned"), us)), _zero()).alias("planned_us"),
        F.coalesce(F.sum(F.when(~F.col("is_planned"), us)), _zero()).alias("unplanned_us"),
        F.count(F.lit(1)).alias("stop_count"),
        F.count_if(~F.col("is_planned") & (F.col("end_time") > F.col("start_time")))
        .alias("unplanned_stops"),
    )


def downtime_summary(stops: DataFrame) -> DataFrame:
    """Per shift with stops: planned and unplanned stop seconds, exact to the microsecond."""
    return downtime_micros(stops).select(
        "shift_log_id",
        micros_to_seconds("planned_us").alias("planned_downtime_sec"),
        micros_to_seconds("unplanned_us").alias("unplanned_downtime_sec"),
    )


def production_summary(runs: DataFrame) -> DataFrame:
    """Per shift and product: largest cycle time and cavities, total strokes and pieces.

    Pieces are summed per run as strokes × cavities; run times are ignored.
    """
    return runs.groupBy("shift_log_id", "product_code").agg(
        F.max("ideal_cycle_time_sec").alias("ideal_cycle_time_sec"),
        F.max("cavities").alias("max_cavities"),
        F.sum(F.col("total_strokes").cast("long")).alias("total_strokes"),
        F.sum(F.col("total_strokes").cast("long") * F.col("cavities")).alias("total_pieces"),
    )


def quality_summary(counts: DataFrame) -> DataFrame:
    """Per shift and product: total good and scrap pieces, whatever the defect code."""
    return counts.groupBy("shift_log_id", "product_code").agg(
        F.sum(F.col("good_pieces").cast("long")).alias("good_pieces"),
        F.sum(F.col("scrap_pieces").cast("long")).alias("scrap_pieces"),
    )
