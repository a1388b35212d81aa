"""Token counts kept up to date by signed changes instead of recounts."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantmetrics.sources.warehouse import Warehouse, new_run_id

# How byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS = ("source", "lang", "tokenizer")
TOTALS = "source string, lang string, tokenizer string, n_docs long, n_tokens long"
AREA, TABLE = "token_counts", "totals"


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("corpus", pat_str=SPLIT, special_tokens={},
                             mergeable_ranks={base64.b64decode(t): int(n) for t, n in pairs})


def count_tokens(docs: DataFrame, vocabulary: str | Path, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text; null and empty texts have 0.

    ``vocabulary`` is a rank file (a base64 token and its rank per line), read once here and sent
    with the tasks.
    """
    ranks = Path(vocabulary).read_bytes()

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = _encoding(ranks)
        for texts in batches:
            yield pd.Series([len(encoding.encode_ordinary(t)) if t else 0 for t in texts], dtype="int64")

    return docs.withColumn(into, count(F.col(text)))


def signed_totals(changes: DataFrame) -> DataFrame:
    """Changes as signed sums per source, language and tokenizer version.

    Each row of ``changes`` has the keys, ``change`` and the counts ``n_tokens`` and
    ``old_tokens``: an ``insert`` adds a document with ``n_tokens``, a ``delete`` takes one with
    ``n_tokens`` away, and a ``revise`` replaces a document's ``old_tokens`` by ``n_tokens``.
    Null counts are 0, null keys form a group of their own, and repeated rows all count.  Another
    kind of change raises an error.
    """
    n = F.coalesce("n_tokens", F.lit(0))
    kind = F.col("change")
    unknown = F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce(kind, F.lit("null"))))
    docs = F.when(kind == "insert", 1).when(kind == "delete", -1).when(kind == "revise", 0).otherwise(unknown.cast("int"))
    tokens = F.when(kind == "delete", -n).when(kind == "revise", n - F.coalesce("old_tokens", F.lit(0))).otherwise(n)
    return changes.groupBy(*KEYS).agg(F.sum(docs).alias("n_docs"), F.sum(tokens).alias("n_tokens"))


class TokenTotals:
    """Additive totals in a warehouse, changed by batches that each take effect once."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse

    @classmethod
    def scratch(cls, spark: SparkSession) -> "TokenTotals":
        """Empty totals in the session's checkpoint folder."""
        warehouse = Warehouse.scratch(spark, "token-counts")
        warehouse.create_area(AREA)
        return cls(warehouse)

    def read(self) -> DataFrame:
        """The totals after all committed batches; groups without documents or tokens are left out."""
        run = self.warehouse.latest(AREA)
        if run is None:
            return self.warehouse.spark.createDataFrame([], TOTALS)
        return self.warehouse.spark.read.schema(TOTALS).parquet(self.warehouse.path(AREA, run, TABLE))

    def apply(self, batch_id: str, changes: DataFrame) -> bool:
        """Add a batch of changes to the totals; returns False, without reading it, if it is committed already.

        New totals and the batch's id become visible in one commit.  A batch that failed before its
        commit left no trace in the totals and can be applied again.
        """
        mark = f"batch:{batch_id}"
        if not self.warehouse.commits(AREA).where(F.col("table_name") == mark).isEmpty():
            return False
        totals = (self.read().unionByName(signed_totals(changes).select(*self.read().columns))
                  .groupBy(*KEYS).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
                  .where((F.col("n_docs") != 0) | (F.col("n_tokens") != 0)))
        run = new_run_id()
        rows = self.warehouse.write(AREA, run, TABLE, totals)
        self.warehouse.commit(AREA, run, {TABLE: rows, mark: rows})
        return True


def count_changes(changes: DataFrame, vocabulary: str | Path) -> DataFrame:
    """Changes of documents as changes of counts, for :meth:`TokenTotals.apply`.

    ``changes`` has ``source``, ``lang``, ``change``, ``text`` (of a deleted document the one it had) and
    ``old_text`` (what a revision replaces).  The vocabulary's file name is the tokenizer version.
    """
    counted = count_tokens(count_tokens(changes, vocabulary), vocabulary, "old_text", "old_tokens")
    return counted.select("source", "lang", F.lit(Path(vocabulary).stem).alias("tokenizer"), "change", "n_tokens", "old_tokens")


def totals_after(spark: SparkSession, batches: Iterable[tuple[str, DataFrame]], vocabulary: str | None = None) -> DataFrame:
    """Documents and tokens by source, language and tokenizer after ``batches``, pairs of an id and document changes.

    The batches are applied in turn to empty totals; an id that comes again changes nothing.  Without
    ``vocabulary``, the rank file is the one in TOKENIZER_DIR.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    totals = TokenTotals.scratch(spark)
    for batch_id, changes in batches:
        totals.apply(batch_id, count_changes(changes, path))
    return totals.read()
