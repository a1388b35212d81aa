"""Hard negatives against a full comparison of all rows."""

from __future__ import annotations

import math
import random

import pytest
from plantmetrics.llm import hard_negatives as hn
from pyspark.sql import functions as F


def full_search(rows: list[tuple], is_anchor) -> set[tuple]:
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in set(rows)
            if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for a, label, v in filter(lambda r: is_anchor(r[0]), rows):
        scored = sorted((-sum(map(int.__mul__, v, w)), i, other) for i, other, w in rows if len(w) == len(v))
        for score, p, _ in [r for r in scored if r[2] == label and r[1] != a][:5]:
            near = [r for r in scored if r[2] != label and 80 * -score <= 100 * -r[0] <= 100 * -score][:5]
            out |= {(a, p, k, n, -score, -s) for k, (s, n, _) in enumerate(near, 1)}
    return out


@pytest.fixture(scope="module")
def vectors():
    rng = random.Random(8)
    # Made up: few different components, so many scores tie.
    rows = [(i, rng.randrange(3), tuple(rng.choice([-0.5, 0.0, 0.25, 0.5, 1.0]) for _ in range(6))) for i in range(600)]
    rows += [(1000, None, rows[0][2]), (1010, 1, None), (1020, 1, (None,) * 6), (1030, 1, (float("nan"),) * 6), (1040, 1, (float("inf"),) * 6)]
    rows += [(1050, 1, (0.0,) * 6), (1060, 2, (0.5, 0.5)), (1061, 2, (0.5, 0.25)), (1062, 1, (0.25, 0.5)), (1070, 1, ()), rows[10]]
    return rows


@pytest.mark.parametrize("wave", [hn.WAVE, 7])
def test_matches_full_search(spark, vectors, wave, monkeypatch):
    monkeypatch.setattr(hn, "FIRST_STEP", 4)
    monkeypatch.setattr(hn.best_matches, "__defaults__", (wave,))
    table = spark.createDataFrame([(*r, "x") for r in vectors], "vec_id long, label int, embedding array<double>, score string").repartition(3)
    found = hn.hard_negatives(hn.integer_vectors(table), F.col("vec_id") % 10 == 0)
    got = [tuple(r) for r in found.collect()]
    want = full_search(vectors, lambda i: i % 10 == 0)
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 500


def test_empty_table(spark, vectors):
    table = spark.createDataFrame(vectors[:20], "vec_id long, label int, embedding array<double>")
    assert hn.hard_negatives(hn.integer_vectors(table.where("false")), F.lit(True)).count() == 0


def test_scores_beyond_double_precision(spark):
    rows = [(i, i % 2, (float(2 ** 22 + i), float(2 ** 22 - 3 * i))) for i in range(12)]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    found = hn.hard_negatives(hn.integer_vectors(table), F.col("vec_id") < 4)
    assert {tuple(r) for r in found.collect()} == full_search(rows, lambda i: i < 4)
