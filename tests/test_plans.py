"""Physical plans: pruned scans, no Python evaluation, no cartesian products."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from conftest import sample_dir
from golden import masters, staging
from plantmetrics.operators import facts as fact_ops
from plantmetrics.plans import checks, facts, reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_oee_plan(spark):
    text = plan_text(facts.oee_by_shift(spark, sample_dir("sf0.001")))
    for bad in ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoop"):
        assert bad not in text
    assert "remarks" not in text and "created_at" not in text


def test_filters_reach_the_scan(spark):
    text = plan_text(facts.downtime_fact(spark, sample_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(downtime_event_id)" in text


def test_reports_have_no_python(spark):
    for job in (reports.downtime_pareto, reports.hierarchy_rollup, checks.stop_overlap_audit,
                reports.approx_oee_quantiles_by_machine):
        text = plan_text(job(spark, sample_dir("sf0.001")))
        assert "EvalPython" not in text and "CartesianProduct" not in text


def test_hot_shift_is_split(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    data = staging(spark)
    # Made up: one shift has nearly all stops.
    hot = data.downtime_events.where("shift_log_id = 1").limit(1).crossJoin(spark.range(1000, 60_000, numPartitions=8)).withColumn(
        "downtime_event_id", F.col("id")).drop("id")
    data = replace(data, downtime_events=data.downtime_events.union(hot))
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        out = fact_ops.downtime_fact(fact_ops.prepare(data), fact_ops.code_sets(masters(spark)))
        out.collect()
        assert "skew=true" in plan_text(out)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
