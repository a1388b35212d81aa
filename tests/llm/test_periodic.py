"""Periodic runs against a search that tries every period at every place."""

from __future__ import annotations

import random

import numpy as np
import pytest
from plantmetrics.llm import periodic
from plantmetrics.llm.shingles import run_hashes
from pyspark.sql import functions as F


def brute_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, each period tried at each place."""
    found: dict[tuple[int, int], int] = {}
    n = len(words)
    for q in range(1, n // 4 + 1):
        start = 0
        for i in range(n - q + 1):
            if i == n - q or words[i] != words[i + q]:
                if i + q - start >= max(6, 4 * q):
                    found.setdefault((start, i + q), q)
                start = i + 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def made_up(rng: random.Random) -> list[str]:
    """Words of a small alphabet with a few repeated stretches of any period."""
    words: list[str] = []
    for _ in range(rng.randint(1, 4)):
        words += rng.choices("abcd", k=rng.randint(0, 12))
        words += rng.choices("abcdefgh", k=rng.randint(1, 9)) * rng.randint(1, 7)
    return words


def test_solved_tiles_match_brute_force():
    rng = random.Random(5)
    texts = [made_up(rng) for _ in range(300)]
    hashes = [run_hashes([w.encode() for w in t], 1) for t in texts]
    tile, start, stop, period = periodic.solve_together(hashes, 0, 6)
    got = [[] for _ in texts]
    for i, s, e, q in zip(tile, start, stop, period):
        got[i].append((s, e - s, q))
    assert [sorted(g) for g in got] == [brute_runs(t) for t in texts]


@pytest.mark.parametrize("n", [0, 5, 32, 33, 500, 4097])
def test_tiles_cover_each_octave(n):
    tiles = list(periodic.tile_bounds(n, base=1))
    for octave in range((n // 4).bit_length()):
        spans = [(a, b) for a, b, first, last in tiles if first <= octave <= last]
        assert spans[0][0] == 0 and spans[-1][1] == n
        # Neighbours share four cycles of the octave's longest period.
        assert all(a[1] - b[0] >= 4 * (2 << octave) - 4 for a, b in zip(spans, spans[1:]))


def test_runs_across_tiles_and_odd_rows(spark):
    rng = random.Random(6)
    texts = [" ".join(made_up(rng) * rng.randint(1, 4)) for _ in range(40)]
    # One word throughout, two neighbouring runs of one period, null, blank and repeated rows.
    texts += ["a " * 400, "b " * 90 + "c " * 90, None, " \n ", "x y", texts[0]]
    rows = [(i, t, "extra") for i, t in enumerate(texts)] + [(0, texts[0], "extra"), (None, "n " * 8, "extra")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    # Base octave 0 makes tiles of 16 words, so most runs are cut.
    found = {r["doc_id"]: [tuple(x) for x in r["runs"]] for r in periodic.find_runs(docs, base=0).collect()}
    want = {i: brute_runs((t or "").split()) for i, t, _ in rows}
    # Both rows with id 0 hold one text; the null id also reads 0 and is looked at in the report.
    assert {i: r for i, r in found.items() if i} == {i: runs for i, runs in want.items() if runs and i}
    report = periodic.run_report(docs).collect()
    assert len(report) == len(rows)
    assert {r["doc_id"]: r["n_runs"] for r in report} == {i: len(runs) for i, runs in want.items()}
    assert periodic.run_report(docs.where("false")).count() == 0


def test_collapsed_text_keeps_first_cycle(spark):
    docs = spark.createDataFrame([(1, "so\tit goes it goes it goes it goes on")], "doc_id long, text string")
    got = periodic.with_runs(docs).select(periodic.collapsed_text("text", "runs")).first()[0]
    assert got == "so it goes on"


def test_very_long_text_of_one_word():
    assert periodic.solve(np.ones(300_000, np.uint64), 0, 16).tolist() == [[0], [300_000], [1]]


def test_best_run_ties_go_to_the_first(spark):
    docs = spark.createDataFrame([(1, "a " * 6 + "x " + "b " * 6)], "doc_id long, text string")
    row = periodic.run_report(docs).select("start", "length", "period", F.col("exponent_milli")).first()
    assert tuple(row) == (0, 6, 1, 6000)
