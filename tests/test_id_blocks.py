"""Bitmaps of ids against plain Python sets."""

from __future__ import annotations

import pytest

from plantmetrics.operators.id_blocks import BLOCK, blocks_with_repeats, blocks_with_unmatched, count_ids, in_blocks

FAR = 2**62
IDS = [1, 2, 2, 32_768, 32_769, 70_000, 70_000, 0, -1, -40_000, FAR, FAR, None, None]


@pytest.fixture(scope="module")
def ids(spark):
    def frame(values):
        return spark.createDataFrame([(v,) for v in values], "id long").repartition(3)

    return frame


def kept(df, blocks):
    return sorted(r["id"] for r in in_blocks(df, "id", blocks).collect() if r["id"] is not None)


def test_count_ids(ids):
    assert count_ids(ids(IDS)) == len(set(IDS) - {None})
    assert count_ids(ids([])) == 0


def test_blocks_with_repeats(ids):
    found = blocks_with_repeats({"a": ids(IDS), "b": ids([1, 2, 3, 90_000]), "c": ids([])})
    # Ids 1 to 32,768 share a block; ids without a repeat nearby are left out.
    assert kept(ids(IDS), found["a"]) == [1, 2, 2, 32_768, 70_000, 70_000, FAR, FAR]
    assert in_blocks(ids(IDS), "id", found["a"]).where("id is null").count() == 2
    assert found["b"].isEmpty() and found["c"].isEmpty()


def test_blocks_with_unmatched(ids):
    parent = ids([1, 2, 3, 40_000, FAR])
    found = blocks_with_unmatched({"sound": ids([1, 1, 40_000, None]), "broken": ids([1, 40_001, 40_000, FAR, -5]), "none": ids([])}, parent)
    assert found["sound"].isEmpty() and found["none"].isEmpty()
    assert found["broken"].count() == 2 and found["broken"].columns == [BLOCK]
    assert kept(ids([1, 2, 40_000, 40_001, -5, FAR]), found["broken"]) == [-5, 40_000, 40_001]
