"""Load scenarios on the hand-built plant: reruns, updates, purges and refused loads."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import golden
from conftest import sample_dir
from plantmetrics.operators import facts
from plantmetrics.operators.admission import broken_rule_names, collapse_few_copies
from plantmetrics.operators import loads as L
from plantmetrics.plans import facts as fact_jobs
from plantmetrics.plans import loads as load_jobs
from plantmetrics.sources.schemas import PRODUCTION_LOG
from plantmetrics.sources.warehouse import Warehouse

START, END = golden.CALENDAR


def load(spark, wh, staging=None):
    codes = facts.code_sets(golden.masters(spark))
    st = staging or golden.staging(spark)
    L.ingest_staging(wh, st)
    return L.refresh_facts(wh, L.staged_inputs(wh), codes, START, END)


def oee_rows(wh):
    return {(r.shift_log_id, r.product_code): r for r in wh.read(L.FACTS, "oee").collect()}


def test_rerun_keeps_ids_and_measures(spark):
    wh = Warehouse.scratch(spark, "test")
    load(spark, wh)
    first = oee_rows(wh)
    load(spark, wh)
    second = oee_rows(wh)
    assert first.keys() == second.keys()
    for k in first:
        a, b = first[k].asDict(), second[k].asDict()
        a.pop("created_at"), b.pop("created_at")
        assert a == b


def test_added_scrap_updates_in_place(spark):
    wh = Warehouse.scratch(spark, "test")
    load(spark, wh)
    before = oee_rows(wh)[(1, "PA")]
    extra = golden.count_rows(extra=[(12, 1, "PA", 0, 120, "FLASH")])
    load(spark, wh, golden.staging(spark, counts=extra))
    after = oee_rows(wh)[(1, "PA")]
    assert after.fact_id == before.fact_id
    assert after.quality_pct == Decimal("0.8909") and after.oee_pct == Decimal("0.7127")


def test_purge_keeps_oee_and_drops_events(spark):
    wh = Warehouse.scratch(spark, "test")
    codes = facts.code_sets(golden.masters(spark))
    load(spark, wh)
    L.purge_shifts(wh, spark.createDataFrame([(1,)], "shift_log_id long"))
    run = L.refresh_facts(wh, L.staged_inputs(wh), codes, START, END, include_oee=False)
    assert (1, "PA") in oee_rows(wh)
    assert run.counts["downtime"] == 11 - 2
    assert run.counts["scrap"] == 6 - 1
    staged = L.admitted_staging(wh)
    assert staged.shift_log.where(F.col("shift_log_id") == 1).count() == 0
    assert staged.downtime_events.where(F.col("shift_log_id") == 1).count() == 0


def test_readded_shift_keeps_first_lineage(spark):
    wh = Warehouse.scratch(spark, "test")
    load(spark, wh)
    moved = [(11 if r[0] == 1 else r[0],) + r[1:] for r in golden.shift_rows()]
    runs = [(r[0], 11 if r[1] == 1 else r[1]) + r[2:] for r in golden.run_rows()]
    counts = [(r[0], 11 if r[1] == 1 else r[1]) + r[2:] for r in golden.count_rows()]
    stops = [(r[0], 11 if r[1] == 1 else r[1]) + r[2:] for r in golden.stop_rows()]
    load(spark, wh, golden.staging(spark, shifts=moved, runs=runs, counts=counts, stops=stops))
    row = [r for r in wh.read(L.FACTS, "oee").collect()
           if r.date_key == 20260201 and r.shift_type == "SHIFT_1"][0]
    assert row.shift_log_id == 1


@pytest.mark.parametrize("case", ["repeated_grain", "outside_calendar"])
def test_refused_load_publishes_nothing(spark, case):
    wh = Warehouse.scratch(spark, "test")
    load(spark, wh)
    published = wh.latest(L.FACTS)
    before = sorted(map(tuple, wh.read(L.FACTS, "oee").drop("created_at").collect()))
    if case == "repeated_grain":
        shifts = golden.shift_rows(extra=[(21, dt.date(2026, 2, 1), "SHIFT_1", "M1")])
        runs = golden.run_rows(extra=[(21, 21, "PA", "18.00", 1, 10)],
                               start_of=lambda s: golden._start(1 if s == 21 else s))
    else:
        shifts = golden.shift_rows(extra=[(21, dt.date(2026, 8, 1), "SHIFT_1", "M1")])
        aug = dt.datetime(2026, 8, 1, 6, tzinfo=dt.timezone.utc)
        runs = golden.run_rows(extra=[(21, 21, "PA", "18.00", 1, 10)],
                               start_of=lambda s: aug if s == 21 else golden._start(s))
    with pytest.raises(L.LoadError):
        load(spark, wh, golden.staging(spark, shifts=shifts, runs=runs))
    assert wh.latest(L.FACTS) == published
    assert sorted(map(tuple, wh.read(L.FACTS, "oee").drop("created_at").collect())) == before


def test_append_fills_defaults(spark, tmp_path):
    log = str(tmp_path / "production_log")
    batch = spark.createDataFrame(
        [(99, 1, "PA", Decimal("18.00"), dt.datetime(2026, 2, 1, 6, tzinfo=dt.timezone.utc),
          dt.datetime(2026, 2, 1, 14, tzinfo=dt.timezone.utc))],
        "production_log_id long, shift_log_id long, product_code string, "
        "ideal_cycle_time_sec decimal(8,2), start_time timestamp, end_time timestamp")
    assert L.append_staging(log, "production_log", batch) == 1
    row = spark.read.schema(PRODUCTION_LOG).parquet(log).first()
    assert (row.cavities, row.total_strokes) == (1, 0) and row.created_at is not None


def test_seed_dimensions_rerun(spark):
    wh = Warehouse.scratch(spark, "test")
    m = golden.masters(spark)
    first = L.seed_dimensions(wh, m, START, END)
    keys = {r.machine_code: r.machine_key for r in wh.read(L.DIMENSIONS, "machine").collect()}
    second = L.seed_dimensions(wh, m, START, END)
    again = {r.machine_code: r.machine_key for r in wh.read(L.DIMENSIONS, "machine").collect()}
    assert first == second and keys == again
    assert first["date"] == 181


def test_upsert_job_rerun_matches_fact(spark):
    folder = sample_dir("sf0.001")
    fact = load_jobs.upsert_oee_fact(spark, folder)
    assert fact.count() == fact.select("fact_id").distinct().count()
    want = fact_jobs.oee_by_shift(spark, folder)
    got = fact.select(*want.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.mark.parametrize("log", ["shifts", "stops", "runs", "counts"])
def test_load_survives_an_empty_log(spark, log):
    wh = Warehouse.scratch(spark, "test")
    run = load(spark, wh, golden.staging(spark, **{log: []}))
    facts_left = {"shifts": (), "stops": ("oee", "scrap"), "runs": ("downtime", "scrap"), "counts": ("oee", "downtime")}
    assert {name for name, n in run.counts.items() if n} == set(facts_left[log])


def test_purge_of_all_shifts(spark):
    wh = Warehouse.scratch(spark, "test")
    load(spark, wh)
    L.purge_shifts(wh, L.admitted_staging(wh).shift_log)
    assert all(df.isEmpty() for _, df in L.admitted_staging(wh).items())


def test_purge_rewrites_only_the_months_of_its_shifts(spark):
    wh = Warehouse.scratch(spark, "test")
    first = L.ingest_staging(wh, golden.staging(spark)).run_id
    before = {t: set(df.collect()) for t, df in L.admitted_staging(wh).items()}
    run = L.purge_shifts(wh, spark.createDataFrame([(1,), (1,), (999,)], "shift_log_id long"))
    rewritten = {r["table_name"] for r in wh.records(L.STAGING) if r["written_in"] == run}
    assert rewritten == {wh.part(t, L.MONTH, 202602) for t in before}
    assert {r["written_in"] for r in wh.records(L.STAGING)} == {first, run}
    for table, df in L.admitted_staging(wh).items():
        assert set(df.collect()) == {r for r in before[table] if r["shift_log_id"] != 1}
    march = L.admitted_staging(wh, months=[202603])
    assert {r[0].month for r in march.shift_log.select("shift_date").collect()} == {3}
    assert all(f"/{first}/" in f for _, df in march.items() for f in df.inputFiles())


def test_event_refresh_carries_oee_files_over(spark):
    wh = Warehouse.scratch(spark, "test")
    first = load(spark, wh)
    codes = facts.code_sets(golden.masters(spark))
    L.refresh_facts(wh, L.staged_inputs(wh), codes, START, END, include_oee=False)
    assert wh.latest(L.FACTS) != first.run_id
    assert wh.record(L.FACTS, "oee").written_in == first.run_id
    assert wh.read(L.FACTS, "oee").count() == len(golden.EXPECTED_OEE)


def test_append_refuses_bad_batches(spark, tmp_path):
    log = str(tmp_path / "quality_log")
    rows = golden.staging(spark).quality_log
    for batch in (rows.drop("product_code"), rows.withColumn("good_pieces", F.lit(-1)),
                  rows.withColumn("shift_log_id", F.lit(None))):
        with pytest.raises(L.LoadError):
            L.append_staging(log, "quality_log", batch)
    assert not (tmp_path / "quality_log").exists()


def test_shift_calendar_is_utc_in_any_session(spark):
    from plantmetrics.operators.dimensions import shift_calendar
    day = dt.date(2026, 2, 1)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = shift_calendar(golden.masters(spark).machine_master.where("machine_code = 'M1'"), day, day).selectExpr(
            "shift_type", "unix_seconds(shift_start_time) - 1769904000 AS s", "unix_seconds(shift_end_time) - 1769904000 AS e").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted((r[0], r.s // 3600, r.e // 3600) for r in got) == [
        ("SHIFT_1", 6, 14), ("SHIFT_2", 14, 22), ("SHIFT_3", 22, 30)]


def test_batches_are_stored_whole_or_refused_whole(spark):
    wh = Warehouse.scratch(spark, "test")
    # Made up: a negative scrap count in shift 1, and a quality entry without a shift.
    counts = golden.count_rows(extra=[(12, 1, "PA", 5, -1, None), (13, 99, "PA", 5, 1, None)])
    got = {(r.machine_code, r.shift_date): r for r in L.load_batches(wh, golden.staging(spark, counts=counts)).collect()}
    bad = got.pop(("M1", dt.date(2026, 2, 1)))
    assert (bad.shift_log, bad.downtime_events, bad.production_log, bad.quality_log, bad.broken_rows, bad.stored) == (2, 4, 2, 3, 1, False)
    assert len(bad.broken_rules) == 1 and all(r.stored and not r.broken_rules for r in got.values())
    staged = L.admitted_staging(wh)
    assert {r[0] for r in staged.shift_log.select("shift_log_id").collect()} == set(range(3, 11))
    assert {r[0] for r in staged.quality_log.select("quality_log_id").collect()} == set(range(3, 12))


def test_codes_that_left_the_feeds_keep_their_rows(spark):
    wh = Warehouse.scratch(spark, "test")
    masters = golden.masters(spark)
    L.ingest_staging(wh, golden.staging(spark))
    L.seed_dimensions(wh, masters, START, END)
    L.seed_dimensions(wh, type(masters)(**{f: getattr(masters, f).where("false") for f in vars(masters)}), START, END)
    L.refresh_facts(wh, L.staged_inputs(wh), L.stored_codes(wh), START, END)
    assert len(oee_rows(wh)) == len(golden.EXPECTED_OEE)
    keys = {r.machine_code: r.machine_key for r in wh.read(L.DIMENSIONS, "machine").collect()}
    assert all(r.machine_key == keys[r.machine_code] for r in oee_rows(wh).values())


def test_few_copies_collapse_and_rows_without_id_too(spark):
    extra = [(1_000, 1, "PA", "18.00", 1, 5)] * 3 + [(None, 2, "PB", "12.00", 2, 7)] * 2
    runs = golden.staging(spark, runs=golden.run_rows(extra=extra)).production_log
    found = collapse_few_copies(runs, "production_log")
    assert sorted(map(str, found.collect())) == sorted(map(str, runs.distinct().collect()))


def test_months_of_shifts_reach_their_rows_without_moving_them(spark):
    staging = golden.staging(spark)
    known = staging.shift_log.where("shift_log_id <> 5").select("shift_log_id", L.shift_month().alias(L.MONTH))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        stops = L.with_month(staging.downtime_events, L.months_by_word(known))
        plan = stops._jdf.queryExecution().executedPlan().toString()
        months = {(r["shift_log_id"], r[L.MONTH]) for r in stops.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" not in plan and stops.count() == len(golden.STOPS)
    assert months == {(1, 202602), (2, 202602), (4, 202603), (5, None), (6, 202603), (7, 202603), (8, 202603), (10, 202603)}


def test_parts_are_written_where_their_rows_are(spark):
    wh = Warehouse.scratch(spark, "parts")
    rows = spark.range(0, 40, 1, 2).withColumn("month", F.lit(202601))
    assert wh.write_by("staging", "run", "log", rows, "month") == {"log/month=202601": 40}
    # One file from each of the two tasks: no row was moved to another.
    assert len(wh.written("staging", "run", "log").inputFiles()) == 2


def test_a_refresh_writes_the_oee_rows_once(spark, monkeypatch):
    written = []
    write = Warehouse.write
    monkeypatch.setattr(Warehouse, "write", lambda wh, area, run, table, df: written.append(table) or write(wh, area, run, table, df))
    wh = Warehouse.scratch(spark, "once")
    load(spark, wh)
    load(spark, wh)
    assert written == ["oee", "downtime", "scrap"] * 2


def test_only_new_rows_must_lie_in_a_narrower_calendar(spark):
    wh = Warehouse.scratch(spark, "calendar")
    codes = facts.code_sets(golden.masters(spark))
    whole = golden.staging(spark)
    L.refresh_facts(wh, facts.prepare(whole), codes, START, END)
    march = facts.prepare(golden.staging(spark, shifts=[r for r in golden.shift_rows() if r[1] >= dt.date(2026, 3, 1)]))
    L.refresh_facts(wh, march, codes, dt.date(2026, 3, 1), END)
    assert len(oee_rows(wh)) == len(golden.EXPECTED_OEE)
    run = wh.latest(L.FACTS)
    with pytest.raises(L.LoadError, match="OEE rows are dated outside"):
        L.refresh_facts(wh, facts.prepare(whole), codes, dt.date(2026, 3, 1), END)
    assert wh.latest(L.FACTS) == run


def test_rows_are_tagged_by_generated_code(spark):
    staging = golden.staging(spark)
    months = L.months_by_word(staging.shift_log.select("shift_log_id", L.shift_month().alias(L.MONTH)))
    tagged = L.with_month(staging.downtime_events.withColumn("broken_rules", broken_rule_names("downtime_events")), months)
    assert "lambda" not in tagged._jdf.queryExecution().optimizedPlan().toString()
