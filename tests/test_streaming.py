"""Facts kept current from arriving files: order, copies, empty logs and restarts."""

from __future__ import annotations

from pathlib import Path

import golden
import pytest
from plantmetrics.operators import facts
from plantmetrics.sources.warehouse import Warehouse
from plantmetrics.streaming import plant_stream as S


@pytest.fixture
def plant(spark):
    root = Warehouse.scratch(spark, "stream").root
    store = S.StreamStore(spark, root)
    codes = facts.code_sets(golden.masters(spark))

    def arrive(**logs):
        """Each log gets one file with the given rows; logs not named get an empty one."""
        rows = golden.staging(spark, **({"shifts": [], "stops": [], "runs": [], "counts": []} | logs))
        for table, df in rows.items():
            df.coalesce(1).write.mode("append").parquet(f"{root}/landing/{table}")
        S.run_stream(spark, f"{root}/landing", store, codes)

    return store, arrive


def expected(spark):
    data = facts.prepare(golden.staging(spark))
    codes = facts.code_sets(golden.masters(spark))
    return tuple(sorted(map(str, df.collect())) for df in (
        facts.oee_by_shift(data, codes).select(*facts.OEE_COLUMNS), facts.downtime_fact(data, codes)))


def current(store):
    return tuple(sorted(map(str, df.collect())) for df in (S.current_oee(store), S.current_downtime(store)))


def test_stops_before_shifts_copies_and_late_stops(spark, plant):
    store, arrive = plant
    stops = golden.stop_rows()
    arrive(stops=stops[:3])
    arrive(shifts=golden.shift_rows(), runs=golden.run_rows(), counts=golden.count_rows())
    arrive(stops=stops[2:])
    assert current(store) == expected(spark)


def test_batch_without_stops_then_restart(spark, plant):
    store, arrive = plant
    arrive(shifts=golden.shift_rows(), runs=golden.run_rows(), counts=golden.count_rows())
    assert S.current_downtime(store).isEmpty() and not S.current_oee(store).isEmpty()
    arrive(stops=golden.stop_rows())
    assert current(store) == expected(spark)


def test_files_of_a_batch_dont_grow_with_the_span_of_its_shifts(spark, plant):
    store, arrive = plant
    arrive(shifts=[(row[0] * 5_000, *row[1:]) for row in golden.shift_rows()])
    received = Path(store.received("shift_log").removeprefix("file:"))
    assert len(list(received.rglob("*.parquet"))) == 1 and store.received_rows("shift_log").count() == 10


def test_scrap_before_its_shift(spark, plant):
    store, arrive = plant
    arrive(counts=golden.count_rows())
    arrive(shifts=golden.shift_rows())
    scrap = facts.scrap_fact(facts.prepare(golden.staging(spark)), facts.code_sets(golden.masters(spark)))
    assert sorted(map(str, S.current_scrap(store).collect())) == sorted(map(str, scrap.collect()))


def test_pareto_counts_a_stop_once_when_its_shift_is_touched_again(spark, plant):
    store, arrive = plant
    arrive(shifts=golden.shift_rows(), stops=golden.stop_rows())
    once = sorted(map(str, S.current_downtime_pareto(store).collect()))
    arrive(stops=golden.stop_rows()[:4])
    assert once and sorted(map(str, S.current_downtime_pareto(store).collect())) == once


def test_rows_placed_by_shift_move_once(spark):
    staging, codes = golden.staging(spark), facts.code_sets(golden.masters(spark))
    found = facts.downtime_fact(facts.prepare_by_shift(staging, 3), codes)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(shift_log_id") == 2 and "Exchange hashpartitioning(downtime_event_id" not in plan
    assert sorted(map(str, found.collect())) == sorted(map(str, facts.downtime_fact(facts.prepare(staging), codes).collect()))
