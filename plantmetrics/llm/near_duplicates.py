"""Near duplicates: a grouped prefix join on word shingles, exact at a Jaccard threshold."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantmetrics.llm.shingles import shingle_hashes
from plantmetrics.llm.tables import bucket_counts, bucket_repeats, in_slices, is_repeated
from plantmetrics.llm.text import as_rows, read_corpus, stored
from plantmetrics.operators.keys import bounded_broadcast

SHINGLE_WORDS, PERCENT = 5, 80
# Shingles are ranked by how often their hash bucket occurs in the corpus, rare ones first.  The ranking
# decides how many candidates there are, never which links are found.
RANK_BUCKETS = 1 << 23
# Buckets that tell which shingles may occur in two documents.
REPEAT_BUCKETS = 1 << 28
SIGNATURE_BITS = 1024


def prefix_size(n: int, percent: int) -> int:
    """Of n ranked shingles, how many two linked sets must look at to be sure to meet."""
    return n - (percent * n + 99) // 100 + 1


def _all_shingles(frame: pd.DataFrame) -> np.ndarray:
    return np.concatenate([shingle_hashes(text) for text in frame["text"]])


def shingle_ranks(docs: DataFrame, repeats: Broadcast) -> np.ndarray:
    """For each hash bucket, how often the shingle sets of all documents reach it with shingles that repeat.

    Every document counts its whole set.  If a passage were counted in part, the rest of it would
    look rare, and all documents that share it would meet there.
    """

    def hashes(frame: pd.DataFrame) -> np.ndarray:
        found = _all_shingles(frame)
        return found[is_repeated(repeats.value, found)]

    return bucket_counts(docs.select("text"), RANK_BUCKETS, hashes)


def _hash(values: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(values.tobytes(), digest_size=8).digest(), "little", signed=True)


def prefixes(docs: DataFrame, ranks: Broadcast, repeats: Broadcast, percent: int) -> DataFrame:
    """Per document: size and id of its shingle set, its prefix, and the id of the group that shares both.

    Shingles that no other document has are ranked first.  They can't be shared, so ``prefix`` leaves
    them out and ``skipped`` counts them.  A document with enough of them to fill its prefix links with nothing.
    """

    @F.pandas_udf("n long, set_id long, group_id long, skipped int, prefix array<long>")
    def ranked(texts: pd.Series) -> pd.DataFrame:
        out, often = [], ranks.value
        for s in map(shingle_hashes, texts):
            if not len(s):
                out.append((0, None, None, 0, None))
                continue
            again = is_repeated(repeats.value, s)
            rank = np.where(again, often[(s % np.uint64(len(often))).astype(np.int64)] + np.int64(1), 0)
            prefix = s[np.argsort(rank, kind="stable")[:prefix_size(len(s), percent)]]
            skipped = min(len(s) - int(again.sum()), len(prefix))
            out.append((len(s), _hash(s), _hash(np.append(prefix, np.uint64(len(s)))), skipped, prefix[skipped:].view(np.int64)))
        frame = pd.DataFrame(out, columns=["n", "set_id", "group_id", "skipped", "prefix"], dtype=object)
        return frame.astype({"n": "int64", "set_id": "Int64", "group_id": "Int64", "skipped": "int32"})

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), ranked("text").alias("set"))
    return rows.select("doc_id", "text_hash", "set.*")


def postings_of(rows: DataFrame) -> DataFrame:
    """(group_id, place, shingle) of the prefix shingles that two groups share, each once."""
    groups = rows.where((F.col("n") > 0) & (F.size("prefix") > 0)).groupBy("group_id").agg(
        F.any_value("skipped").alias("skipped"), F.any_value("prefix").alias("prefix"))
    listed = groups.select("group_id", "skipped", F.posexplode("prefix").alias("at", "shingle"))
    found = stored(listed.select("group_id", (F.col("skipped") + F.col("at")).alias("place"), "shingle"), "prefix-shingles")
    shared = found.groupBy("shingle").agg(F.min("group_id").alias("low"), F.max("group_id").alias("high")).where("low <> high").select("shingle")
    return stored(found.join(shared, "shingle"), "postings")


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids whose sets are alike enough."""

    @F.pandas_udf("boolean")
    def linked(left: pd.Series, right: pd.Series) -> pd.Series:
        both = [len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(left, right)]
        return pd.Series([100 * k >= percent * (len(a) + len(b) - k) for k, a, b in zip(both, left, right)], dtype=bool)

    def side(name: str) -> DataFrame:
        return sets.select(F.col("set_id").alias(name), F.col("n").alias(f"n_{name}"), F.col("shingles").alias(f"s_{name}"))

    # Sizes alone rule out many pairs, before any set travels.
    sizes = sets.select("set_id", "n")
    near = (pairs.join(sizes.toDF("a", "n_a"), "a").join(sizes.toDF("b", "n_b"), "b")
            .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")).select("a", "b"))
    return near.join(side("a"), "a").join(side("b"), "b").where(linked("s_a", "s_b")).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """(set_id, component) of all sets with a link; a component is named by its smallest set id."""
    both = stored(links.union(links.select("b", "a")).toDF("set_id", "other").distinct(), "links")
    labels = stored(both.groupBy("set_id").agg(F.least("set_id", F.min("other")).alias("component")), "labels")
    while True:
        # Take the least label among the neighbours, then that label's own label.
        heard = (both.join(labels.toDF("other", "heard"), "other").groupBy("set_id").agg(F.min("heard").alias("heard"))
                 .join(labels, "set_id").select("set_id", "component", F.least("component", "heard").alias("next")))
        jump = heard.join(labels.toDF("next", "beyond"), "next").select(
            "set_id", F.least("next", "beyond").alias("next"), (F.least("next", "beyond") != F.col("component")).alias("moved"))
        jump = stored(jump, "labels")
        labels = jump.select("set_id", F.col("next").alias("component"))
        if jump.where("moved").isEmpty():
            return labels


def _prefix(n: str, percent: int) -> Column:
    """:func:`prefix_size` as a column expression."""
    return F.col(n) - F.floor((percent * F.col(n) + 99) / 100) + 1


def _ordered(a: str, b: str) -> tuple[Column, Column]:
    return F.least(a, b).alias("a"), F.greatest(a, b).alias("b")


def _hub_pairs(postings: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """For each group, the one hub it meets in most of its prefix, as set ids (a, b).

    The hub of a shingle is the group whose prefix is most shared by others.  Among edited
    copies that is the original, which is closer to each of them than they are to each other.
    """
    often = postings.groupBy("shingle").agg(F.count(F.lit(1)).alias("often"))
    shared = stored(postings.join(often, "shingle").groupBy("group_id").agg(F.sum("often").alias("shared")), "shared")
    scored = postings.join(shared, "group_id")
    hubs = stored(scored.groupBy("shingle").agg(F.max(F.struct("shared", "group_id")).alias("hub")), "hubs")
    votes = postings.join(hubs, "shingle").where(F.col("group_id") != F.col("hub.group_id")).groupBy(
        "group_id", F.col("hub.group_id").alias("hub")).count()
    best = votes.groupBy("group_id").agg(F.max(F.struct("count", "hub")).alias("best"))
    near = best.join(groups, "group_id").where(F.col("best.count") * 4 >= _prefix("n", percent)).select(
        F.col("best.hub").alias("group_id"), F.col("first").alias("left"))
    return near.join(groups, "group_id").select(*_ordered("left", "first"))


def _open_pairs(postings: DataFrame, members: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """All candidates (a, b) whose components still differ.

    All sets rank their shingles in one order.  From the first one that two sets share, each must
    have enough left to reach the threshold, so later meetings alone make no candidate.
    """
    named = stored(members.join(labels, "set_id", "left").select(
        "group_id", "set_id", "n", F.coalesce("component", "set_id").alias("component")), "named")

    def across(rows: DataFrame) -> DataFrame:
        # Those outside the largest component by id meet all others, so one large component never meets itself.
        top = stored(rows.groupBy("key").agg(F.max("component").alias("top"), F.min("component").alias("low"))
                     .where("low <> top").select("key", "top"), "open")
        rest = stored(rows.join(top, "key"), "across")
        left = rest.where("component <> top").select(
            "key", F.col("set_id").alias("a"), F.col("n").alias("n_a"), F.col("left").alias("left_a"), F.col("component").alias("of_a"))
        right = rest.select(
            "key", "top", F.col("set_id").alias("b"), F.col("n").alias("n_b"), F.col("left").alias("left_b"), F.col("component").alias("of_b"))
        alike = (100 + percent) * F.least("left_a", "left_b") >= percent * (F.col("n_a") + F.col("n_b"))
        return left.join(right, "key").where(alike & (F.col("of_a") != F.col("of_b")) & ((F.col("of_b") == F.col("top")) | (F.col("a") < F.col("b"))))

    by_shingle = postings.select(F.col("shingle").alias("key"), "group_id", "place").join(named, "group_id").select(
        "key", "set_id", "n", (F.col("n") - F.col("place")).alias("left"), "component")
    by_group = named.select(F.col("group_id").alias("key"), "set_id", "n", F.col("n").alias("left"), "component")
    return across(by_shingle).select(*_ordered("a", "b")).union(across(by_group).select(*_ordered("a", "b"))).distinct()


def _plausible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose signatures allow enough shared shingles.

    Each differing bit of two signatures needs a shingle that only one of the sets has, so the bits
    bound the overlap from above; a pair that is left out can't be linked.
    """
    marks = bounded_broadcast(sets.select("set_id", "n", "signature"))
    both = pairs.join(marks.toDF("a", "n_a", "x"), "a").join(marks.toDF("b", "n_b", "y"), "b")
    bits = F.aggregate(F.zip_with("x", "y", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    # Overlap k of sets with sum m links them when (100 + percent) * k >= percent * m, and k <= (m - bits) / 2.
    total = F.col("n_a") + F.col("n_b")
    return stored(both.where((100 + percent) * (total - bits) >= 2 * percent * total).select("a", "b"), "plausible-pairs")


def _sets(docs: DataFrame, members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Shingles of the sets in ``pairs``, each read again from one of its documents."""

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in in_slices(frames):
            sets = [shingle_hashes(t) for t in frame["text"]]
            odd = [np.bincount((s % SIGNATURE_BITS).astype(np.int64), minlength=SIGNATURE_BITS) % 2 == 1 for s in sets]
            yield pd.DataFrame({"set_id": frame["set_id"].to_numpy(), "n": [len(s) for s in sets],
                                "shingles": pd.Series([s.view(np.int64) for s in sets], dtype=object),
                                "signature": pd.Series([np.packbits(bits).view(np.int64) for bits in odd], dtype=object)})

    ids = pairs.select("a").union(pairs.select("b")).distinct().toDF("set_id")
    chosen = bounded_broadcast(stored(members.join(ids, "set_id").select("doc", "set_id"), "chosen"))
    texts = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc"), "text")
    found = texts.join(chosen, "doc").select("set_id", "text").mapInPandas(read, "set_id long, n int, shingles array<long>, signature array<long>")
    return stored(found.dropDuplicates(["set_id"]), "sets")


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Components of documents (doc_id, text) linked by similar shingle sets.

    Two documents link when their shared shingles are at least ``percent`` of all their shingles.
    Returns one row per input row: ``doc_id``, ``text_hash``, ``n_shingles`` and ``component_id``, the
    smallest id reachable by links.  Null texts and texts without words have no shingles and link
    with nothing.  Repeated rows repeat their result.

    Documents whose prefix and set size agree form a group, and candidates are sought between
    groups.  Each group is first compared with one hub, which joins large clusters of copies without
    all their pairs.  Then all candidates from different components are compared, so no link
    between components is lost.
    """
    spark = docs.sparkSession
    repeats = spark.sparkContext.broadcast(bucket_repeats(docs.select("text"), REPEAT_BUCKETS, _all_shingles))
    ranks = spark.sparkContext.broadcast(shingle_ranks(docs, repeats))
    rows = stored(prefixes(docs, ranks, repeats, percent), "prefixes")
    postings = postings_of(rows)
    members = stored(rows.where(F.col("n") > 0).groupBy("group_id", "set_id", "n").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("doc")), "members")
    groups = stored(members.groupBy("group_id", "n").agg(F.min("set_id").alias("first")), "groups")

    within = members.join(groups.select("group_id", "first"), "group_id").where("set_id <> first")
    pairs = stored(_hub_pairs(postings, groups, percent).union(within.select(*_ordered("first", "set_id"))).distinct(), "pairs")
    links = stored(similar(pairs, _sets(docs, members, pairs), percent), "links")
    labels = components(links)
    rest = stored(_open_pairs(postings, members, labels, percent).join(pairs, ["a", "b"], "left_anti"), "open-pairs")
    sets = _sets(docs, members, rest)
    more = stored(similar(_plausible(rest, sets, percent), sets, percent), "links")
    if not more.isEmpty():
        labels = components(links.union(more))

    placed = stored(rows.join(labels, "set_id", "left").select(
        "doc_id", "text_hash", "n", F.coalesce("component", "set_id").alias("component")), "placed")
    least = stored(placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id")), "components")
    alone = placed.where("component is null").select("doc_id", "text_hash", "n", F.col("doc_id").alias("component_id"))
    return placed.join(least, "component").select("doc_id", "text_hash", "n", "component_id").union(alone).withColumnRenamed("n", "n_shingles")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the size of its shingle set and its group of near duplicates."""
    return near_duplicates(read_corpus(spark, folder).select("doc_id", "text")).drop("text_hash")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id.

    Texts without words and rows with a null id stay, repeated rows stay or go together, and extra
    columns of any name are carried along.
    """
    found = near_duplicates(docs.select("doc_id", "text")).where("doc_id <> component_id")
    gone = bounded_broadcast(found.select("doc_id", "text_hash").distinct())
    rows = as_rows(docs).withColumns({"doc_id": F.col("row.doc_id"), "text_hash": F.xxhash64("row.text")})
    return rows.join(gone, ["doc_id", "text_hash"], "left_anti").select("row.*")
