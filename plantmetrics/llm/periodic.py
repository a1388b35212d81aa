"""Periodic runs: stretches of a text that repeat the same few words over and over, found at every period.

A document is cut into overlapping tiles, with longer tiles for longer periods, so that a very long
text is searched by many tasks.  Each tile is solved on its own; fragments of one run that lie in
neighbouring tiles are then joined by document and period.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from plantmetrics.llm.shingles import run_hashes, split_words
from plantmetrics.llm.text import stored
from plantmetrics.operators.keys import bounded_broadcast

# A run repeats its cycle at least CYCLES times and has at least MIN_WORDS words.
CYCLES, MIN_WORDS = 4, 6
# Periods up to 2 ** (BASE_OCTAVE + 1) share the shortest tiles, of 16 * 2 ** BASE_OCTAVE words.
BASE_OCTAVE = 10
# Short tiles are solved together, about this many words at a time.
BUFFER_WORDS = 1 << 17
RUNS = "array<struct<start: long, length: long, period: long>>"
FRAGMENT = "doc_id long, text_hash long, period long, start long, stop long"
TILE = "doc_id long, text_hash long, at long, first int, last int, words binary"
_ODD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0xFF51AFD7ED558CCD)


def tile_bounds(n: int, base: int = BASE_OCTAVE) -> Iterator[tuple[int, int, int, int]]:
    """Tiles (start, stop, first octave, last octave) of a text of ``n`` words.

    Octave k holds the periods from 2**k to 2**(k+1) - 1.  Neighbouring tiles share half their
    words, which is four times the longest period sought in them, so each run leaves a fragment of
    four cycles in every tile that it needs to be joined again.
    """
    first, last = 0, base
    while n > (size := 16 << last):
        for at in range(0, n - size // 2, size // 2):
            yield at, min(at + size, n), first, last
        first = last = last + 1
    yield 0, n, first, max(first, (n // CYCLES).bit_length() - 1)


def _mix(values: np.ndarray) -> np.ndarray:
    values ^= values >> np.uint64(32)
    values *= _ODD[2]
    values ^= values >> np.uint64(29)
    return values


def _extend(blocks: list[np.ndarray], left: np.ndarray, right: np.ndarray, forward: bool) -> np.ndarray:
    """How many words agree from the places ``left`` and ``right`` on, or before them.

    These are the values of a Z-function at the boundary, found for all places at once: the longest
    blocks are compared first, then ever shorter ones.
    """
    total = np.zeros(len(left), np.int64)
    for k in reversed(range(len(blocks))):
        block, size = blocks[k], 1 << k
        while True:
            i, j = (left + total, right + total) if forward else (left - total - size, right - total - size)
            inside = (j < len(block)) & (i >= 0)
            same = inside & (block[np.where(inside, i, 0)] == block[np.where(inside, j, 0)])
            total[same] += size
            # Only the longest blocks may fit more than once.
            if k < len(blocks) - 1 or not same.any():
                break
    return total


def _smallest(runs: np.ndarray) -> np.ndarray:
    """Of runs (start, stop, period) over the same words, the one with the smallest period.

    A stretch also repeats at multiples of its period.
    """
    runs = runs[:, np.lexsort((runs[2], runs[1], runs[0]))]
    new = np.ones(runs.shape[1], bool)
    new[1:] = (runs[:2, 1:] != runs[:2, :-1]).any(axis=0)
    return runs[:, new]


def solve(words: np.ndarray, first: int, last: int) -> np.ndarray:
    """Runs among the word hashes ``words`` with periods of the octaves ``first`` to ``last``.

    Returns rows of starts, stops and periods.  For octave k a boundary stands at every multiple of
    2**k.  A run covers one within its first cycle, where a block of 2**k words comes again one
    period later.
    """
    blocks = [_mix(words * _ODD[0])]
    while len(blocks) <= last and len(blocks[-1]) > (size := 1 << len(blocks) - 1):
        blocks.append(_mix(blocks[-1][:-size] * _ODD[0] + blocks[-1][size:] * _ODD[1]))
    # Where a known run covers a word: its period and its end.
    known, until = np.ones(len(words), np.int64), np.zeros(len(words), np.int64)
    found = [np.empty((3, 0), np.int64)]
    for k in range(first, min(last + 1, len(blocks))):
        block, size = blocks[k], 1 << k
        rows = -(-len(block) // size)
        grid = np.zeros(rows * size, np.uint64)
        grid[:len(block)] = block
        grid = grid.reshape(rows, size)
        row, column = np.nonzero((grid[1:] == grid[:-1, :1]) & (grid[1:] != 0))
        at, period = row * size, size + column
        # A run that holds a whole cycle of a known one, whose period divides its own, is the same stretch.
        new = (until[at] < at + period) | (period % known[at] != 0)
        at, period = at[new], period[new]
        start = at - _extend(blocks, at, at + period, forward=False)
        stop = at + period + _extend(blocks, at, at + period, forward=True)
        runs = _smallest(np.stack([start, stop, period])[:, stop - start >= np.maximum(MIN_WORDS, CYCLES * period)])
        for start, stop, period in runs.T:
            known[start:stop], until[start:stop] = period, stop
        found.append(runs)
    return _smallest(np.concatenate(found, axis=1))


def solve_together(tiles: list[np.ndarray], first: int, last: int) -> tuple[np.ndarray, ...]:
    """:func:`solve` for several tiles; returns (tile, start, stop, period) with places inside the tile."""
    sizes = np.array([len(t) for t in tiles])
    ends = np.cumsum(sizes)
    # A different number added in each tile keeps runs from crossing into the next.
    salt = np.repeat(np.arange(len(tiles), dtype=np.uint64) * _ODD[1], sizes)
    start, stop, period = solve(np.concatenate(tiles) + salt, first, last)
    tile = np.searchsorted(ends, start, side="right")
    begin = (ends - sizes)[tile]
    return tile, start - begin, stop - begin, period


def _short_fragments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fragments of documents that are one tile each."""
    for frame in frames:
        tiles, rows, words = [], [], 0
        for row, text in enumerate(frame["text"]):
            tile = run_hashes(split_words(text), 1)
            if len(tile) >= MIN_WORDS:
                tiles.append(tile)
                rows.append(row)
                words += len(tile)
            if tiles and (words >= BUFFER_WORDS or row == len(frame) - 1):
                longest = max(map(len, tiles))
                tile, start, stop, period = solve_together(tiles, 0, max(0, (longest // CYCLES).bit_length() - 1))
                of = frame.iloc[np.array(rows)[tile]]
                yield pd.DataFrame({"doc_id": of["doc_id"].to_numpy(), "text_hash": of["text_hash"].to_numpy(),
                                    "period": period, "start": start, "stop": stop})
                tiles, rows, words = [], [], 0


def _cut(base: int):
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for doc_id, text_hash, text in zip(frame["doc_id"], frame["text_hash"], frame["text"]):
                hashes = run_hashes(split_words(text), 1)
                for at, stop, first, last in tile_bounds(len(hashes), base):
                    yield pd.DataFrame({"doc_id": [doc_id], "text_hash": [text_hash], "at": [at],
                                        "first": [first], "last": [last], "words": [hashes[at:stop].tobytes()]})
    return cut


def _tile_fragments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for row in frame.itertuples(index=False):
            start, stop, period = solve(np.frombuffer(row.words, np.uint64), row.first, row.last)
            yield pd.DataFrame({"doc_id": row.doc_id, "text_hash": row.text_hash, "period": period,
                                "start": start + row.at, "stop": stop + row.at})


def _key() -> list[Column]:
    """Names a row by id and text.  Runs depend on the text alone, so a null id may count as 0."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id"), F.xxhash64("text").alias("text_hash")]


def find_runs(docs: DataFrame, base: int = BASE_OCTAVE) -> DataFrame:
    """Runs of the texts in ``docs`` (doc_id, text): ``doc_id``, ``text_hash`` and ``runs`` by start and period.

    A run is a stretch of consecutive words that repeats with a smallest period q, is at least
    max(6, 4 * q) words long and can't be extended on either side.  Words stand between ASCII white
    space.  Documents without runs have no row; repeated rows of ``docs`` share one, and a null id
    reads 0.
    """
    rows = docs.select(*_key(), "text")
    # A text of c characters has at most (c + 1) / 2 words.
    long = F.length("text") >= 2 * (16 << base)
    short = rows.where(~long).mapInPandas(_short_fragments, FRAGMENT)
    # Tiles of long texts are dealt out, so one very long document keeps many tasks busy.
    tiles = rows.where(long).mapInPandas(_cut(base), TILE)
    spread = tiles.repartition("doc_id", "text_hash", "first", "at")
    fragments = short.unionByName(spread.mapInPandas(_tile_fragments, FRAGMENT))

    doc = ["doc_id", "text_hash"]
    before = Window.partitionBy(*doc, "period").orderBy("start", "stop")
    # Two runs of one period share fewer words than the period; fragments of one run share more.
    reached = F.max("stop").over(before.rowsBetween(Window.unboundedPreceding, -1))
    opens = (reached.isNull() | (F.col("start") > reached - F.col("period"))).cast("long")
    joined = (fragments.withColumn("opens", opens).withColumn("run", F.sum("opens").over(before))
              .groupBy(*doc, "period", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop")))
    runs = joined.groupBy(*doc, "start", "stop").agg(F.min("period").alias("period"))
    run = F.struct("start", (F.col("stop") - F.col("start")).alias("length"), "period")
    return runs.groupBy(*doc).agg(F.transform(F.array_sort(F.collect_list(F.struct("start", "period", run.alias("run")))),
                                              lambda r: r.run).alias("runs"))


def with_runs(docs: DataFrame, into: str = "runs") -> DataFrame:
    """``doc_id`` and ``text`` of every row of ``docs`` with its runs, an empty array if it has none."""
    found = stored(find_runs(docs), "runs").select(F.struct("doc_id", "text_hash").alias("key"), "runs")
    rows = docs.select("doc_id", "text", F.struct(*_key()).alias("key"))
    return rows.join(bounded_broadcast(found), "key", "left").select(
        "doc_id", "text", F.coalesce("runs", F.array().cast(RUNS)).alias(into))


def collapse(words: list[bytes], runs: list) -> list[bytes]:
    """``words`` with only the first cycle of each run."""
    keep = np.ones(len(words), bool)
    for run in runs:
        keep[run["start"] + run["period"]:run["start"] + run["length"]] = False
    return words if keep.all() else [word for word, kept in zip(words, keep) if kept]


@F.pandas_udf(StringType())
def collapsed_text(texts: pd.Series, runs: pd.Series) -> pd.Series:
    """The text with each run cut to its first cycle and one blank between words."""
    return pd.Series([b" ".join(collapse(split_words(t), r)).decode("utf-8", "surrogatepass") for t, r in zip(texts, runs)], dtype=object)


@F.pandas_udf(StructType().add("start", "long").add("length", "long").add("period", "long").add("exponent_milli", "long")
              .add("runs_sha256", "string").add("collapsed_sha256", "string"))
def _summary(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
    out = []
    for text, found in zip(texts, runs):
        best = max(found, key=lambda r: (Fraction(int(r["length"]), int(r["period"])), -r["start"], -r["period"]), default=None)
        top = [best["start"], best["length"], best["period"], 1000 * best["length"] // best["period"]] if best else [None] * 4
        listed = "".join(f"{r['start']},{r['length']},{r['period']}\n" for r in found)
        kept = b" ".join(collapse(split_words(text), found))
        out.append((*top, hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(kept).hexdigest()))
    names = ["start", "length", "period", "exponent_milli"]
    return pd.DataFrame(out, columns=[*names, "runs_sha256", "collapsed_sha256"]).astype(dict.fromkeys(names, "Int64"))


def run_report(docs: DataFrame) -> DataFrame:
    """For every document: number of runs, the one with most cycles, and digests of all runs and of the collapsed text."""
    found = with_runs(docs)
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), _summary("text", "runs").alias("s")).select("doc_id", "n_runs", "s.*")
