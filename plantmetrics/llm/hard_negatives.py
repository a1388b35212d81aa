"""Hard negatives: for each anchor and positive, the rows of other labels that score almost as high.

Scores are inner products.  Anchors are clustered by angle, and all members of a cluster share one
list of candidates, sorted by the highest score that any member could reach.  Each member walks the
list until no later candidate can enter its result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantmetrics.llm.text import stored

SCALE = 256
POSITIVES, NEGATIVES = 5, 5
# A negative's score is at least this percentage of the positive's, and no higher.
MIN_PERCENT = 80
# Searches that one pass over the rows answers together; more take further passes.
WAVE = 20_000
FIRST_STEP = 256
MATCH = "search long, score long, vec_id long"
_LEAST, _MOST = -(1 << 62), 1 << 62


def integer_vectors(rows: DataFrame, vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` with components floor(scale * x), each different row once.

    Rows with a null id, label or vector, or with a null or non-finite component, are left out.
    """
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return rows.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                                     whole.alias("vector")).distinct()


@dataclass
class Cluster:
    """Searches whose vectors point in similar directions, with the best matches found so far."""

    search: np.ndarray
    own_id: np.ndarray
    label: np.ndarray
    same: np.ndarray
    low: np.ndarray
    high: np.ndarray
    vectors: np.ndarray
    centre: np.ndarray
    spread: float

    def start(self) -> "Cluster":
        self.norms = np.linalg.norm(self.vectors.astype(float), axis=1)
        self.best = np.empty((3, 0), np.int64)
        self.floor = self.low.copy()
        return self

    def walk(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, norms: np.ndarray, keep: int) -> None:
        """Meet the candidates ``rows`` from the highest bound down."""
        toward = np.divide(rows @ self.centre, norms, out=np.zeros(len(rows)), where=norms > 0)
        # No member is further than `spread` from the centre, so none is closer to a row than this angle.
        closest = np.maximum(np.arccos(np.clip(toward, -1, 1)) - self.spread, 0)
        bound = norms * (np.cos(closest) + 1e-9)
        order = np.argsort(-bound)
        exact = float(np.abs(self.vectors).max(initial=0)) * np.abs(rows).max(initial=0) * rows.shape[1] < 2 ** 53
        kind = float if exact else np.int64
        members, at, step = np.arange(len(self.search)), 0, FIRST_STEP
        while at < len(order):
            # Half a point covers rounding; scores are whole numbers.
            members = members[bound[order[at]] * self.norms[members] + 0.5 >= self.floor[members]]
            if not len(members):
                return
            part = order[at:at + step]
            scores = (self.vectors[members].astype(kind) @ rows[part].T.astype(kind)).astype(np.int64)
            fits = (labels[part] == self.label[members, None]) == self.same[members, None]
            fits &= (scores >= self.floor[members, None]) & (scores <= self.high[members, None])
            fits &= ids[part] != self.own_id[members, None]
            member, column = np.nonzero(fits)
            self.merge(np.stack([members[member], scores[member, column], ids[part[column]]]), keep)
            at, step = at + step, 2 * step

    def merge(self, found: np.ndarray, keep: int) -> None:
        both = np.concatenate([self.best, found], axis=1)
        both = both[:, np.lexsort((both[2], -both[1], both[0]))]
        first = np.searchsorted(both[0], both[0])
        place = np.arange(both.shape[1]) - first
        self.best = both[:, place < keep]
        full = place == keep - 1
        self.floor[both[0, full]] = np.maximum(self.low[both[0, full]], both[1, full])


def cluster(searches: pd.DataFrame, rounds: int = 5) -> list[Cluster]:
    """Searches grouped by direction with a few rounds of k-means on unit vectors."""
    out = []
    for _, group in searches.groupby(searches["vector"].map(len)):
        vectors = np.stack(group["vector"].to_list()).astype(np.int64)
        norms = np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
        unit = np.divide(vectors, norms, out=np.zeros(vectors.shape), where=norms > 0)
        k = max(1, int(len(group) ** 0.5) // 2)
        centres = unit[np.linspace(0, len(group) - 1, k).astype(int)]
        for _ in range(rounds):
            of = np.argmax(unit @ centres.T, axis=1)
            sums = np.stack([unit[of == i].sum(axis=0) for i in range(k)])
            length = np.linalg.norm(sums, axis=1, keepdims=True)
            centres = np.where(length > 0, sums / np.maximum(length, 1e-300), centres)
        of = np.argmax(unit @ centres.T, axis=1)
        for i in np.unique(of):
            part = group[of == i]
            spread = float(np.arccos(np.clip(unit[of == i] @ centres[i], -1, 1)).max()) + 1e-7
            columns = [part[name].to_numpy() for name in ("search", "own_id", "label", "same", "low", "high")]
            out.append(Cluster(*columns, vectors[of == i], centres[i], spread))
    return out


def best_matches(searches: DataFrame, rows: DataFrame, keep: int, wave: int = WAVE) -> DataFrame:
    """For each search the ``keep`` best rows: ``search``, ``score``, ``vec_id`` and ``rank`` from 1.

    A search has a vector, the ``own_id`` to leave out, a ``label`` that a match must have (``same``)
    or must not have, and the scores allowed, ``low`` to ``high``.  Higher scores come first, ties by
    the smaller id.  Only vectors of equal length are compared.

    Every task meets its own rows with all searches of a wave and returns at most ``keep`` matches
    for each, so neither the driver nor a task ever holds more than a wave.
    """
    waves = -(-searches.count() // wave)

    def one_pass(number: int) -> DataFrame:
        clusters = cluster(searches.where(F.pmod(F.xxhash64("search"), F.lit(waves)) == number).toPandas())
        shared = rows.sparkSession.sparkContext.broadcast(clusters)

        def match(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own = [c.start() for c in shared.value]
            for frame in frames:
                for size, group in frame.groupby(frame["vector"].map(len)):
                    vectors = np.stack(group["vector"].to_list()).astype(np.int64)
                    norms = np.linalg.norm(vectors.astype(float), axis=1)
                    for c in own:
                        if c.vectors.shape[1] == size:
                            c.walk(group["vec_id"].to_numpy(), group["label"].to_numpy(), vectors, norms, keep)
            for c in own:
                yield pd.DataFrame({"search": c.search[c.best[0]], "score": c.best[1], "vec_id": c.best[2]})

        return stored(rows.mapInPandas(match, MATCH), "matches")

    if not waves:
        return rows.sparkSession.createDataFrame([], MATCH + ", rank int")
    found = reduce(DataFrame.unionByName, [one_pass(i) for i in range(waves)])
    order = Window.partitionBy("search").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   percent: int = MIN_PERCENT) -> DataFrame:
    """Hard negatives of every anchor among ``rows`` (vec_id, label, vector of whole numbers).

    An anchor's positives are its ``positives`` best other rows with its label.  For each of them the
    result holds the ``negatives`` best rows of other labels whose score is at least ``percent`` of
    the positive's and no higher: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Anchors or positives without any have no row.
    """
    rows = stored(rows, "vectors")
    anchors = rows.where(is_anchor).select("vec_id", "label", "vector")
    first = anchors.select(F.col("vec_id").alias("search"), F.col("vec_id").alias("own_id"), "label", "vector", F.lit(True).alias("same"),
                           F.lit(_LEAST).alias("low"), F.lit(_MOST).alias("high"))
    best = stored(best_matches(first, rows, positives).select(
        F.col("search").alias("anchor_id"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    # Positives with one score have the same negatives, so each score is one search.
    each = best.select("anchor_id", "positive_score").distinct().join(anchors, F.col("anchor_id") == F.col("vec_id"))
    second = stored(each.withColumn("search", F.monotonically_increasing_id()), "searches")
    lowest = F.ceil(F.col("positive_score").cast("decimal(20,0)") * percent / 100).cast("long")
    found = best_matches(second.select("search", F.col("anchor_id").alias("own_id"), "label", "vector", F.lit(False).alias("same"),
                                       lowest.alias("low"), F.col("positive_score").alias("high")), rows, negatives)
    matched = found.join(second.select("search", "anchor_id", "positive_score"), "search")
    return best.join(matched, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
