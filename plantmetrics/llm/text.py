"""Shared helpers: scans, whole-text word hashes as column expressions, and stored intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantmetrics.session import ensure_checkpoint_dir
from plantmetrics.sources.tables import table_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Everything that separates words: all of ASCII but digits and lower-case letters.
NOT_WORD = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"


def read_corpus(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Scan of a corpus table in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared checkpoint folder and read back.

    It cuts the lineage: later jobs, and tasks rerun after an executor is lost,
    read these files instead of computing the rows again.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def as_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with each row as one struct ``row``, so that none of its columns can clash with added ones."""
    return docs.select(F.struct("*").alias("row"))


def lower_ascii(text: Column) -> Column:
    """A-Z as a-z, all other characters unchanged."""
    # lower() is much faster than translate(), and the same where every character is ASCII.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER))


def word_hashes(text: Column) -> Column:
    """Hashes of the words (ASCII letters in either case, digits, non-ASCII characters), in order."""
    words = F.split(lower_ascii(F.coalesce(text, F.lit(""))), NOT_WORD)
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def over_runs(column: str, offsets: Iterable[int], of: Callable[..., Column]) -> Column:
    """``of`` the values at ``offsets`` (ascending, from 0) from each place of an array column where all exist.

    ``column`` must name a column, not hold an expression: a lambda evaluates what it uses once per element.
    """
    _, *rest = offsets
    n = F.greatest(F.size(column) - rest[-1], F.lit(0))
    return F.transform(F.slice(column, F.lit(1), n),
                       lambda value, i: of(value, *(F.get(column, i + shift) for shift in rest)))
