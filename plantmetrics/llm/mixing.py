"""Mixing to target weights with soft domain membership.

A classifier learned from a labelled table gives each document a probability for each domain.  Document
rates (how often to read a document) are then fitted so that the expected tokens of each domain match
their targets, by projected-gradient least squares: each step needs one row of totals.  Documents with the
same probabilities, which are rounded, get the same rate, so the steps read one row for each.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantmetrics.llm.text import as_rows, read_corpus, stored

# The classifier learns from at most this many labelled documents and keeps about this many tell-tale words,
# shared out among the pairs of domains.
SAMPLE_DOCS, LEXICON = 5_000, 200
# Decimal places of the probabilities.
PLACES = 3
# The fit ends once no domain is off by more than this share of all words, or after this many steps without a better fit.
TOLERANCE, PATIENCE = 0.0001, 15
TARGETS = {"good": 0.8, "plain": 0.2, "toxic": 0.0}

log = logging.getLogger(__name__)


def words(text: Column) -> Column:
    """Words of letters, marks and digits in lower case and as written, and the runs of symbols between them.

    A word is the same with and without symbols attached; cases and symbols tell domains apart on
    their own.  There may be empty words.
    """
    text = F.coalesce(text, F.lit(""))
    return F.concat(F.split(F.concat_ws(" ", F.lower(text), text), r"[^\p{L}\p{M}\p{N}]+"), F.split(text, r"(?U)[\p{L}\p{M}\p{N}\s]+"))


def count_words(text: Column) -> Column:
    """Number of words between white space of any kind, symbols included; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"(?U)\S+")), F.lit(0)).cast("long")


@dataclass(frozen=True)
class DomainModel:
    """Naive Bayes over the presence of a few tell-tale words."""

    domains: tuple[str, ...]
    base: tuple[float, ...]
    weights: dict[str, tuple[float, ...]]

    def posteriors(self, words: str) -> Column:
        """Probability of each domain, as an array in the order of ``domains``, given a column of words."""
        zero = F.array(*map(F.lit, self.base))
        logits = zero
        if self.weights:
            table = F.create_map(*(part for word, w in self.weights.items() for part in (F.lit(word), F.array(*map(F.lit, w)))))
            known = F.array_intersect(F.col(words), F.array(*map(F.lit, self.weights)))
            logits = F.aggregate(known, zero, lambda a, w: F.zip_with(a, F.element_at(table, w), lambda x, y: x + y))
        return F.transform(F.array(logits), lambda a: F.transform(a, lambda x: F.exp(x - F.array_max(a))))[0]


def learn_domains(docs: DataFrame, labels: DataFrame, domains: tuple[str, ...]) -> DomainModel:
    """A model from labelled documents; ``labels`` has doc_id and domain.

    At most SAMPLE_DOCS labels are used, the lowest by hash.  Labels of other domains, or without a
    document or a domain, are left out.  Without any usable label all domains are equally likely.
    """
    sample = labels.where(F.col("domain").isin(*domains)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS)
    known = stored(docs.join(F.broadcast(sample), "doc_id").select("domain", F.array_distinct(words(F.col("text"))).alias("words")), "labelled")
    sizes = {r["domain"]: r["count"] for r in known.groupBy("domain").count().collect()}
    total = sum(sizes.values())
    rates = [(F.count_if(F.col("domain") == d) + 0.5) / (sizes.get(d, 0) + 1) for d in domains]
    seen = (known.select("domain", F.explode_outer("words").alias("word")).groupBy("word")
            .agg(F.array(*rates).alias("rates"), F.count(F.lit(1)).alias("n")).where("n >= 5 and word <> ''"))
    seen, pairs = stored(seen, "seen-words"), list(combinations(range(len(domains)), 2))
    found = {}
    for a, b in pairs:
        # How far a word's presence moves the odds of two domains, weighed by how often it does.
        tells = (F.col("rates")[a] - F.col("rates")[b]) * F.log(F.col("rates")[a] / F.col("rates")[b])
        best = seen.orderBy(F.desc(tells), "word").limit(math.ceil(LEXICON / len(pairs)))
        found |= {r["word"]: r for r in best.collect()}
    top = list(found.values())
    base = [math.log((sizes.get(d, 0) + 1) / (total + len(domains))) + sum(math.log(1 - r["rates"][i]) for r in top)
            for i, d in enumerate(domains)]
    weights = {r["word"]: tuple(math.log(p / (1 - p)) for p in r["rates"]) for r in top}
    return DomainModel(domains, tuple(base), weights)


def with_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """``docs`` with ``_words``, ``_tokens`` (words between white space) and ``_posterior`` (probabilities by domain).

    A null text has no words, so its posterior is that of a text without tell-tale words.  These
    three columns replace any of the same name.
    """
    rows = docs.withColumn("_words", words(F.col("text")))
    rows = rows.withColumn("_odds", model.posteriors("_words"))
    total = F.aggregate("_odds", F.lit(0.0), lambda a, x: a + x)
    return rows.withColumns({"_tokens": count_words(F.col("text")), "_total": total}).withColumn(
        "_posterior", F.transform("_odds", lambda x: F.round(x / F.col("_total"), PLACES))).drop("_odds", "_total")


def rate(posterior: str, steps: list[list[float]]) -> Column:
    """The rate after all gradient steps, each projected to rates of 0 or more."""
    if not steps:
        return F.lit(1.0)
    taken = F.array(*(F.array(*map(F.lit, step)) for step in steps))

    def take(now: Column, step: Column) -> Column:
        n = len(steps[0])
        return F.greatest(now - sum((step[i] * F.col(posterior)[i] for i in range(1, n)), step[0] * F.col(posterior)[0]), F.lit(0.0))

    return F.aggregate(taken, F.lit(1.0), take)


def fit_rates(rows: DataFrame, weights: list[float]) -> tuple[list[list[float]], list[float]]:
    """Gradient steps for :func:`rate` that bring the domains' expected tokens to ``weights``, and what is still missing.

    ``rows`` has ``_tokens`` and ``_posterior``; the targets share out all its tokens.  The second
    list has each domain's tokens above its target as a share of all tokens, below it if negative.  Targets
    that no rates can meet, such as for a domain that no document belongs to, leave such a gap.
    """
    n = range(len(weights))
    groups = stored(rows.groupBy("_posterior").agg(F.sum("_tokens").alias("_tokens")), "posterior-groups")
    total = groups.agg(F.sum("_tokens")).first()[0]
    if not total:
        return [], [0.0 for _ in n]
    steps: list[list[float]] = []
    best, best_gaps, least = 0, [0.0 for _ in n], math.inf
    while len(steps) - best <= PATIENCE:
        now = groups.select("_posterior", "_tokens", rate("_posterior", steps).alias("rate"))
        share = [F.col("_tokens") / total * F.col("_posterior")[i] for i in n]
        # Documents at rate 0 don't follow a step, so the curvature is that of the others.
        read = [F.sum(F.when(F.col("rate") > 0, share[i] * F.col("_posterior")[j])) for i in n for j in n]
        found = [x or 0.0 for x in now.agg(*(F.sum(F.col("rate") * share[i]) for i in n), *read).first()]
        gaps = [found[i] - weights[i] for i in n]
        error = sum(g * g for g in gaps)
        if error < least:
            best, best_gaps, least = len(steps), gaps, error
        if max(map(abs, gaps)) <= TOLERANCE or not math.isfinite(error):
            break
        curvature = np.array(found[len(weights):]).reshape(len(weights), -1)
        steps.append((np.linalg.pinv(curvature, rcond=1e-9, hermitian=True) @ gaps).tolist())
    return steps[:best], best_gaps


def label_domains(labels: DataFrame) -> DataFrame:
    """Domain of each labelled document: toxic, good, or plain."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "plain")
    return labels.select("doc_id", domain.alias("domain")).dropna().dropDuplicates(["doc_id"])


def _fit(spark: SparkSession, docs: DataFrame, folder: str, targets: dict[str, float]) -> tuple[DataFrame, DomainModel, list]:
    model = learn_domains(docs, label_domains(read_corpus(spark, folder, "labels")), tuple(targets))
    rows = stored(with_posteriors(docs.select("doc_id", "text"), model).select("doc_id", "_tokens", "_posterior"), "posteriors")
    steps, gaps = fit_rates(rows, list(targets.values()))
    log.info("words above or below target, as shares of all words: %s", dict(zip(targets, gaps)))
    return rows, model, steps


def mixing_report(spark: SparkSession, folder: str, targets: dict[str, float] | None = None) -> DataFrame:
    """Words, domain probabilities and fitted rate of every document."""
    targets = targets or TARGETS
    rows, _, steps = _fit(spark, read_corpus(spark, folder), folder, targets)
    likely = [F.col("_posterior")[i].alias(f"p_{name}") for i, name in enumerate(targets)]
    return rows.select("doc_id", F.col("_tokens").alias("n_words"), *likely, rate("_posterior", steps).alias("rate"))


def add_mixing_rates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with ``rate``, how often to read each document so that domains meet their target weights.

    Null texts have no words and a rate like any other; repeated rows repeat theirs.  An earlier
    column ``rate`` is replaced, others of any name are carried along.
    """
    _, model, steps = _fit(spark, docs, folder, TARGETS)
    rows = with_posteriors(as_rows(docs).withColumn("text", F.col("row.text")), model).select("row", rate("_posterior", steps).alias("rate"))
    return rows.select(*(F.col("row")[c].alias(c) for c in docs.columns if c != "rate"), "rate")
