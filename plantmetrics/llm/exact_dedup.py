"""Exact de-duplication against a persistent index of text digests, bucketed and sorted by digest."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantmetrics.llm.text import as_rows, read_corpus, stored
from plantmetrics.session import ensure_checkpoint_dir

BLANKS = (" ", "\t", "\n", "\x0b", "\f", "\r")
ENTRY = "digest binary, keep_id long, keep_chars int"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without ASCII white space; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for blank in BLANKS:
        text = F.replace(text, F.lit(blank), F.lit(""))
    return F.unhex(F.sha2(text, 256))


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``digest`` and ``chars`` (code points of the original text) of each row."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest(F.col("text")).alias("digest"),
                       F.coalesce(F.length("text"), F.lit(0)).alias("chars"))


class DigestIndex:
    """Digests of all texts kept so far, each with the row that stays for it.

    The index is an external table, so a later session opens it again by its path.  Its buckets
    are as many as the shuffle partitions at its creation: new digests, aggregated by digest,
    then meet it in a sort-merge join without another shuffle on either side.  Their number is
    stored with the index, so it stays the same under other settings.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None) -> None:
        self.spark, self.path = spark, path
        self.buckets = self._stored_buckets(buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
        self.table = f"digest_index_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} ({ENTRY}) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{path}'")

    def _stored_buckets(self, wanted: int) -> int:
        """Number of buckets of the index at this path; a new index gets ``wanted``."""
        # Spark leaves out names with an underscore when it reads the table.
        layout = f"{self.path}/_layout"
        try:
            return self.spark.read.schema("buckets int").parquet(layout).first()[0]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        self.spark.range(1, numPartitions=1).select(F.lit(wanted).alias("buckets")).write.parquet(layout)
        return wanted

    @classmethod
    def scratch(cls, spark: SparkSession) -> "DigestIndex":
        """A new, empty index in the session's checkpoint folder."""
        return cls(spark, f"{ensure_checkpoint_dir(spark).rstrip('/')}/digests-{uuid.uuid4().hex}")

    def entries(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, groups: DataFrame) -> None:
        """Append the groups whose digest is not in the index yet.

        A batch that is applied again after a failure finds its own digests and adds nothing.
        """
        fresh = groups.join(self.entries().hint("merge"), "digest", "left_anti")
        (fresh.select("digest", "keep_id", "keep_chars").write.mode("append").format("parquet")
         .bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.table, path=self.path))
        self.spark.catalog.refreshTable(self.table)


def decide(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Which rows of ``docs`` (doc_id, text) stay, after adding their new texts to ``index``.

    Texts are equal when they differ in ASCII white space only.  Of equal texts the row with the
    most code points stays, then the one with the smallest id; a text that the index knows from an
    earlier batch stays with that batch's row.  Returns one row per input row with ``digest``,
    ``chars``, ``keep_id``, ``group_size`` (rows of ``docs`` with an equal text) and ``kept``.
    Null and empty texts are equal; a null id ranks last.  Rows repeated whole are all marked alike.
    """
    rows = stored(keyed(docs), "digests")
    # Copies collapse inside each task before the shuffle, however many share a digest.
    best = F.min(F.struct((-F.col("chars")).alias("chars"), F.col("doc_id").isNull(), "doc_id"))
    groups = (rows.groupBy("digest").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))
              .select("digest", F.col("best.doc_id").alias("keep_id"), (-F.col("best.chars")).alias("keep_chars"),
                      "group_size"))
    index.add(groups)
    kept = index.entries().hint("merge").join(groups.select("digest", "group_size"), "digest")
    # Both sides are now plain files, so adaptive execution can split a digest with very many rows.
    marked = rows.join(stored(kept, "kept-digests"), "digest")
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("chars") == F.col("keep_chars"))
    return marked.select("doc_id", "digest", "chars", "keep_id", "group_size", stays.alias("kept"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the copy that stays and the size of its group of equal texts."""
    found = decide(read_corpus(spark, folder), DigestIndex.scratch(spark))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with one row of each group of equal texts.

    Null and empty texts are equal, a null id ranks last, a row repeated whole stays once, and extra
    columns of any name are carried along.
    """
    kept = decide(docs, DigestIndex.scratch(spark)).where("kept").select("doc_id", "digest", "chars").distinct()
    key = ["id", "digest", "chars"]
    # A null id would match nothing, so it joins as a struct.
    rows = as_rows(docs).withColumns({"id": F.struct(F.col("row.doc_id").cast("long").alias("doc_id")), "digest": text_digest(F.col("row.text")),
                                      "chars": F.coalesce(F.length("row.text"), F.lit(0))})
    # The join brings equal rows together, so repeated ones go without another shuffle.
    return rows.join(kept.select(F.struct("doc_id").alias("id"), "digest", "chars"), key).dropDuplicates(key).select("row.*")
