"""Every job with reference SQL returns what DuckDB returns over the same tables.

The sample folders come from ``TEST_DATA_DIR``; ``odd`` holds nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
import pytest

from conftest import duck, sample_dir
from plantmetrics.plans import analysis, checks, facts, loads, reports
from plantmetrics.plans.reference_sql import reference_names, reference_sql

JOBS = {}
for module in (facts, reports, checks, loads, analysis):
    for name in reference_names():
        job = getattr(module, name, None)
        # A module may also import a function of that name.
        if getattr(job, "__module__", None) == module.__name__:
            JOBS[name] = job

# Jobs that write a warehouse are slower; they run on the smallest sample only.
WRITING = {"ingest_staging_logs", "seed_dimensions", "run_full_etl", "refresh_event_facts",
           "purge_shifts", "refresh_after_purge"}


def canon(v):
    if v is None or v is pd.NaT or (isinstance(v, float) and v != v):
        return None
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, (int, float, Decimal)) or type(v).__module__ == "numpy":
        return format(Decimal(str(v)).normalize(), "f")
    return str(v)


def frame(rows: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(canon(v) for v in r) for r in rows.itertuples(index=False)),
                  key=lambda t: tuple("" if x is None else x for x in t))


def compare(spark, name, folder):
    got = JOBS[name](spark, folder).toPandas()
    con = duck(folder)
    want = con.sql(reference_sql(name)).to_arrow_table().to_pandas()
    assert list(got.columns) == [c for c in got.columns if c in want.columns]
    assert frame(got) == frame(want[list(got.columns)])


def test_all_jobs_have_reference():
    assert set(JOBS) == set(reference_names())


@pytest.mark.parametrize("name", sorted(JOBS))
def test_sample(spark, name):
    compare(spark, name, sample_dir("sf0.001"))


@pytest.mark.parametrize("name", sorted(n for n in JOBS if n not in WRITING))
def test_odd_rows(spark, name):
    compare(spark, name, sample_dir("odd"))
