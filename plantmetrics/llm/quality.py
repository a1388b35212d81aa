"""Quality rules: counts of each text, and lines that too many documents of one host repeat."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from plantmetrics.llm.shingles import run_hashes, split_words
from plantmetrics.llm.text import read_corpus, stored
from plantmetrics.operators.keys import bounded_broadcast

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
WINDOW_WORDS = 5
# Documents shorter than MIN_WORDS fail, as do those with more than MAX_REPEATED percent of repeated words.
MIN_WORDS, MAX_REPEATED = 10, 20
# A line is boilerplate where over HOST_PERCENT of a host's documents hold it, and at least HOST_DOCUMENTS of them.
HOST_PERCENT, HOST_DOCUMENTS = 10, 20
# A document is depleted when boilerplate leaves it less than this percentage of its words.
MIN_LEFT = 30
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_NUMBER = re.compile(rb"[0-9]+")


def repeated_words(words: list[bytes], size: int = WINDOW_WORDS) -> int:
    """Words that lie in a window of ``size`` words found twice or more in the text."""
    windows = run_hashes(words, size)
    order = np.argsort(windows, kind="stable")
    equal = windows[order[1:]] == windows[order[:-1]]
    if not equal.any():
        return 0
    twice = np.unique(np.concatenate([order[1:][equal], order[:-1][equal]]))
    # Each repeated window covers `size` words, less those the next one covers too.
    return int(np.minimum(np.diff(twice), size).sum()) + size


def normalised(line: list[bytes]) -> bytes:
    """A line's words in lower case with one blank between them and every number as 0."""
    return _NUMBER.sub(b"0", b" ".join(line).lower())


def line_hashes(lines: list[bytes]) -> np.ndarray:
    """Hashes of normalised lines."""
    # A blank would end the run, so each line becomes one word.
    return run_hashes([line.replace(b" ", b"\0") for line in lines], 1).view(np.int64)


def measure(text: str | None) -> tuple:
    """:data:`COUNTS` of a text, then a hash and the word count of each of its different lines."""
    text = text or ""
    words: list[bytes] = []
    lines: dict[bytes, int] = {}
    seen: set[str] = set()
    again = 0
    for line in text.split("\n"):
        if found := split_words(line):
            words += found
            again += line in seen
            seen.add(line)
            key = normalised(found)
            lines[key] = lines.get(key, 0) + len(found)
    chars = len(text) - sum(map(text.count, BLANKS))
    return (len(words), chars, sum(map(text.count, SYMBOLS)), again, repeated_words(words),
            line_hashes(list(lines)), np.fromiter(lines.values(), np.int64, len(lines)))


def _measured(frames: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    names = [*COUNTS, "lines", "line_words"]
    for texts in frames:
        yield pd.DataFrame([measure(text) for text in texts], columns=names)


def text_counts(text: str | Column) -> Column:
    """Struct of :data:`COUNTS` and the arrays ``lines`` (hashes) and ``line_words``; a null text counts as empty."""
    out = StructType()
    for name in COUNTS:
        out = out.add(name, "long")
    out = out.add("lines", ArrayType(LongType())).add("line_words", ArrayType(LongType()))
    return F.pandas_udf(_measured, out)(text)


def common_lines(measured: DataFrame, percent: int = HOST_PERCENT, at_least: int = HOST_DOCUMENTS) -> DataFrame:
    """Per ``host``, the array ``common`` of lines that over ``percent`` of its different documents hold.

    ``measured`` has ``host``, ``text_hash`` and ``lines``.  Equal texts of a host count as one document,
    so a text that was merely stored many times is no boilerplate.
    """
    docs = measured.select("host", "text_hash", "lines").dropDuplicates(["host", "text_hash"])
    sizes = docs.groupBy("host").agg(F.count(F.lit(1)).alias("documents"))
    counts = docs.select("host", F.explode("lines").alias("line")).groupBy("host", "line").agg(F.count(F.lit(1)).alias("holders"))
    # At most 100 / percent times the mean number of lines can be this common, so the arrays stay short.
    often = counts.where(F.col("holders") >= at_least).join(sizes.withColumnRenamed("host", "of"), F.col("host").eqNullSafe(F.col("of")))
    return (often.where(100 * F.col("holders") > percent * F.col("documents"))
            .groupBy("host").agg(F.collect_list("line").alias("common")))


def _with_common(rows: DataFrame, common: DataFrame) -> DataFrame:
    """``rows`` with the array ``common`` of their host, empty where it has none."""
    lines = bounded_broadcast(common.withColumnRenamed("host", "of"))
    joined = rows.join(lines, F.col("host").eqNullSafe(F.col("of")), "left").drop("of")
    return joined.withColumn("common", F.coalesce("common", F.array().cast("array<long>")))


def judge(docs: DataFrame, host: str = "source") -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, host): its :data:`COUNTS`, ``common_words``, ``base_failed`` and ``kept``.

    ``common_words`` counts the words in lines that over a tenth of the host's different documents
    hold.  A document fails if it is very short or mostly repeats itself, and is also dropped if
    the common lines leave less than 30% of its words.  A null text counts as empty and fails; rows
    with a null host belong to one host; repeated rows repeat their result.
    """
    rows = docs.select("doc_id", F.col(host).alias("host"), F.xxhash64("text").alias("text_hash"), text_counts("text").alias("m"))
    rows = stored(rows.select("doc_id", "host", "text_hash", "m.*"), "text-counts")
    found = _with_common(rows, stored(common_lines(rows), "common-lines"))
    words = F.zip_with("lines", "line_words", lambda line, n: F.when(F.array_contains("common", line), n).otherwise(0))
    common = F.aggregate(words, F.lit(0).cast("long"), lambda total, n: total + n)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    judged = found.select("doc_id", "host", "text_hash", *COUNTS, common.alias("common_words"), failed.alias("base_failed"))
    depleted = 100 * (F.col("n_words") - F.col("common_words")) < MIN_LEFT * F.col("n_words")
    return judged.withColumn("kept", ~F.col("base_failed") & ~depleted)


@F.pandas_udf(StringType())
def without_lines(texts: pd.Series, common: pd.Series) -> pd.Series:
    """The text without the lines whose hashes are in ``common``."""
    out = []
    for text, often in zip(texts, common):
        if text is not None and len(often):
            lines = text.split("\n")
            gone = np.isin(line_hashes([normalised(split_words(line)) or b"\n" for line in lines]), often)
            text = "\n".join(line for line, drop in zip(lines, gone) if not drop)
        out.append(text)
    return pd.Series(out, dtype=object)


def remove_common_lines(docs: DataFrame, host: str = "source") -> DataFrame:
    """``docs`` without the lines that too many documents of their host hold; no row is dropped."""
    rows = docs.select(F.col(host).alias("host"), F.xxhash64("text").alias("text_hash"), text_counts("text").alias("m"))
    common = stored(common_lines(rows.select("host", "text_hash", "m.lines")), "common-lines")
    # The row travels as one struct, so none of its columns can clash with those added here.
    whole = _with_common(docs.select(F.struct(*docs.columns).alias("row"), F.col(host).alias("host")), common)
    text = without_lines(F.col("row.text"), F.col("common"))
    return whole.select(F.col("row").withField("text", text).alias("row")).select("row.*")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: counts of words, characters, symbols and repetitions, and whether it stays."""
    return judge(read_corpus(spark, folder)).drop("host", "text_hash")
