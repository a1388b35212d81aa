"""Shared fixtures: one local Spark session and DuckDB views over the sample tables."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pytest

from plantmetrics.session import local_session

PLANT_TABLES = (
    "shift_log", "downtime_events", "production_log", "quality_log", "machine_master",
    "product_master", "downtime_reasons", "scrap_reasons", "machine_groups",
)


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def sample_dir(sf: str = "sf0.01") -> str:
    return str(data_root() / sf)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8, app="plantmetrics-tests")
    yield session
    session.stop()


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PLANT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck_sample():
    return duck(sample_dir("sf0.01"))
