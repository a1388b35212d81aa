"""Benchmark decontamination by winnowed fingerprints, extended to exact windows of words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantmetrics.llm.text import as_rows, over_runs, read_corpus, stored, word_hashes
from plantmetrics.operators.keys import bounded_broadcast

# Words of a window, of the k-grams fingerprinted, and k-grams in a window.
SPAN, GRAM = 10, 5
STEP = SPAN - GRAM + 1


def with_windows(rows: DataFrame) -> DataFrame:
    """For each window of SPAN words: its least k-gram hash (``least``) and its own hash (``whole``)."""
    return (rows.withColumn("grams", over_runs("words", range(GRAM), F.xxhash64))
            .withColumns({"least": over_runs("grams", range(STEP), F.least),
                          "whole": over_runs("grams", (0, SPAN - GRAM), F.xxhash64)}))


PRINT = "struct<print: long, at: int, span: int, windows: array<long>>"


def fingerprints(short: list[int]) -> Column:
    """The fingerprints of a row of :func:`with_windows` as an array.

    A fingerprint is the least k-gram hash of a window of SPAN words.  Neighbouring windows mostly
    share it, so it is kept once, with the hashes of the up to STEP windows it can stand for.
    Two texts that share SPAN words in a row share a window and so its fingerprint.  For each
    length in ``short``, all runs of that many words are fingerprints of their own.
    """

    def chosen(value: Column, i: Column) -> Column:
        # A window takes part when its fingerprint is new.  In repetitive text one hash can
        # outlast STEP windows; the later ones then take part each for itself.
        before, far = F.get("least", i - 1), F.get("least", i - STEP)
        new = before.isNull() | (before != value) | F.coalesce(far == value, F.lit(False))
        # The second use of "whole" keeps the optimizer from moving its computation in here.
        windows = F.slice("whole", i + 1, F.least(F.lit(STEP), F.size("whole")))
        return F.when(new, F.struct(value.alias("print"), i.alias("at"), F.lit(SPAN).alias("span"), windows.alias("windows")))

    parts = [F.filter(F.transform("least", chosen), lambda p: p.isNotNull()).cast(f"array<{PRINT}>")]
    return F.concat(*parts, *(_short_prints(size) for size in short))


def _short_prints(size: int) -> Column:
    def entry(value: Column, i: Column) -> Column:
        return F.struct(value.alias("print"), i.alias("at"), F.lit(size).alias("span"), F.array(value).alias("windows"))

    runs = over_runs("words", range(size), F.xxhash64) if size > 1 else F.transform("words", lambda w: F.xxhash64(w))
    return F.transform(runs, entry).cast(f"array<{PRINT}>")


def benchmark_windows(items: DataFrame) -> tuple[DataFrame, list[int]]:
    """(print, window, item_id) of all windows of the benchmark, and the lengths of its short items.

    An item of fewer than SPAN words is one window by itself.  Items without words have none.
    """
    items = stored(items.select("item_id", word_hashes(F.col("text")).alias("words")), "benchmark-words")
    size = F.size("words")
    short = sorted(r[0] for r in items.where((size > 0) & (size < SPAN)).select(size).distinct().collect())
    pairs = F.explode_outer(F.arrays_zip("least", "whole")).alias("w")
    out = with_windows(items).select("item_id", pairs).where(F.col("w").isNotNull()).select(
        "item_id", F.col("w.least").alias("print"), F.col("w.whole").alias("window"))
    for n in short:
        window = F.xxhash64(*(F.get("words", F.lit(i)) for i in range(n)))
        out = out.unionByName(items.where(size == n).select("item_id", window.alias("print"), window.alias("window")))
    return stored(out.distinct(), "benchmark-windows"), short


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words of each document (doc_id, text) that stand in a window of words of a benchmark item.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (words inside any
    shared window) and ``items`` (ids of the items hit, as sorted strings).  Null texts have no
    words; repeated rows repeat their result.  ``benchmark`` has item_id and text; repeated items
    and items under one id count once.
    """
    windows, short = benchmark_windows(benchmark)
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), word_hashes(F.col("text")).alias("words"))
    # One more entry per row, without windows, keeps documents without a hit.
    mark = F.array(F.struct(F.xxhash64("doc_id", "text_hash").alias("print"), F.lit(-1).alias("at"), F.size("words").alias("span"),
                            F.array().cast("array<long>").alias("windows"))).cast(f"array<{PRINT}>")
    found = fingerprints(short)
    # explode() would also filter on the array's size, and compute everything once more in that filter.
    prints = with_windows(rows).select("doc_id", "text_hash", F.explode_outer(F.concat(mark, found)).alias("p"))
    prints = prints.select("doc_id", "text_hash", "p.*")

    known = bounded_broadcast(windows.select("print").distinct().withColumn("known", F.lit(True)))
    likely = prints.join(known, "print", "left").where(F.col("known") | (F.col("at") < 0))
    # Extend: compare the windows around each shared fingerprint word for word, by their hashes.
    extended = likely.select("doc_id", "text_hash", "at", "span", F.posexplode_outer("windows").alias("shift", "window"))
    items = bounded_broadcast(windows.select("window", "item_id").distinct())
    hits = (extended.withColumn("window", F.coalesce("window", F.xxhash64("doc_id", "text_hash"))).join(items, "window", "left")
            .where(F.col("item_id").isNotNull() | (F.col("at") < 0)))

    hit = F.col("at") >= 0
    start = F.col("at") + F.col("shift")
    per_doc = hits.groupBy("doc_id", "text_hash").agg(
        F.max(F.when(~hit, F.col("span"))).cast("long").alias("n_words"),
        F.count_if(~hit).cast("int").alias("rows"),
        F.collect_set(F.when(hit, F.struct(start.alias("start"), (start + F.col("span")).alias("end")))).alias("spans"),
        F.collect_set(F.when(hit, F.col("item_id").cast("string"))).alias("items"))
    covered = F.aggregate(
        F.sort_array("spans"), F.struct(F.lit(0).alias("n"), F.lit(0).alias("past")),
        lambda a, s: F.struct((a["n"] + F.greatest(s["end"] - F.greatest(s["start"], a["past"]), F.lit(0))).alias("n"),
                              F.greatest(a["past"], s["end"]).alias("past")),
        lambda a: a["n"].cast("long"))
    out = per_doc.select("doc_id", "text_hash", "n_words", covered.alias("n_hit"), F.sort_array("items").alias("items"),
                         F.explode(F.array_repeat(F.lit(0), F.col("rows"))).alias("_copy"))
    return out.drop("_copy")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many of its words also stand in benchmark items, and in which."""
    found = find_contamination(read_corpus(spark, folder), read_corpus(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without those that share a window of words with the benchmark.

    Null texts stay, repeated rows stay or go together, and extra columns of any name are carried along.
    """
    found = find_contamination(docs, read_corpus(spark, folder, "benchmark")).where("n_hit > 0")
    # A null id would match nothing, so it joins as a struct.
    hit = found.select(F.struct("doc_id").alias("id"), "text_hash").distinct()
    rows = as_rows(docs).withColumns({"id": F.struct("row.doc_id"), "text_hash": F.xxhash64("row.text")})
    return rows.join(hit, ["id", "text_hash"], "left_anti").select("row.*")
