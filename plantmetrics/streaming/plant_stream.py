"""Staging logs as streams: land every micro-batch and keep the facts current per shift.

The four logs are read as one Structured Streaming query (a union of four
file streams), so one writer sees every arrival in order.  Each micro-batch:

1. lands its rows as received, copies included, in one write: a folder per log
   and batch under ``received``, ordered by ``shift_log_id``;
2. records the shifts it touched;
3. gathers everything received so far for exactly those shifts, once, by
   shift, recomputes their OEE, downtime and scrap rows from it and stores them
   as that batch's version;
4. updates the per-reason unplanned downtime totals by the difference
   between the new and the previous versions of those shifts.

The current fact is, for each shift, the version of the last batch that
touched it.  Late rows of any age simply touch their shift again; a stop that
arrives before its shift is picked up when the shift arrives.  Admission is
applied to the received rows when a version is computed, so copies arriving in
different batches still count once.

Every output of batch *k* is written to folders named by *k* and overwritten
if the batch is replayed after a restart, and reads of earlier state only look
at batches before *k*; with the query's checkpoint this makes each batch take
effect exactly once.

The number of files grows with the number of batches, not with the number of
shifts.  Earlier rows of the touched shifts are found without moving the
others: the touched ids are broadcast as one word of bits per 64 neighbouring
ids, and as received rows are ordered by shift, pages of a file outside the touched
span are skipped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantmetrics.operators import facts
from plantmetrics.operators import reports as R
from plantmetrics.operators.id_blocks import WORD, WORD_LIMIT, bit_of, has_bit, word_of
from plantmetrics.operators.keys import bounded_broadcast
from plantmetrics.sources.schemas import SCHEMAS, STAGING_LOGS
from plantmetrics.sources.tables import Staging

FACT_NAMES = ("oee", "downtime", "scrap")
# Shifts of a batch whose rows one task gathers and turns into facts.
SHIFTS_PER_TASK = 10_000


@dataclass(frozen=True)
class ShiftSet:
    """A set of shift ids: their bits by word of 64 neighbouring ids, the smallest and largest id, and how many there are."""

    words: DataFrame
    low: int | None
    high: int | None
    size: int

    @classmethod
    def of(cls, ids: DataFrame) -> ShiftSet:
        words = ids.groupBy(word_of("shift_log_id")).agg(F.bit_or(bit_of("shift_log_id")).alias("_bits"))
        return cls(bounded_broadcast(words, WORD_LIMIT), *ids.agg(F.min("shift_log_id"), F.max("shift_log_id"), F.count("shift_log_id")).first())

    def rows_of(self, rows: DataFrame) -> DataFrame:
        """The ``rows`` whose ``shift_log_id`` is in the set."""
        span = rows.where(F.col("shift_log_id").between(F.lit(self.low), F.lit(self.high)))
        found = span.withColumn(WORD, word_of("shift_log_id")).join(self.words, WORD)
        return found.where(has_bit(F.col("_bits"), "shift_log_id")).select(*rows.columns)


@dataclass(frozen=True)
class StreamStore:
    """Folders of one streaming deployment."""

    spark: SparkSession
    root: str

    def received(self, table: str) -> str:
        return f"{self.root}/received/table_name={table}"

    def version(self, name: str) -> str:
        return f"{self.root}/versions/{name}"

    @property
    def touched(self) -> str:
        return f"{self.root}/touched"

    @property
    def totals(self) -> str:
        return f"{self.root}/pareto_totals"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def _read(self, path: str, schema: StructType | None = None) -> DataFrame | None:
        """The table at ``path``, or None while no batch has written it; any other failure is raised."""
        try:
            return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(path)
        except AnalysisException as e:
            if e.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def received_rows(self, table: str, before: int | None = None) -> DataFrame:
        """Rows of ``table`` as received (copies included), optionally only of batches ``< before``."""
        schema = StructType([*SCHEMAS[table].fields]).add("batch_id", "long")
        df = self._read(self.received(table), schema)
        if df is None:
            df = self.spark.createDataFrame([], schema)
        if before is not None:
            df = df.where(F.col("batch_id") < before)
        return df

    def received_staging(self, before: int | None = None) -> Staging:
        """The four logs as received, with their declared columns."""
        return Staging(*(self.received_rows(t, before).select(*SCHEMAS[t].fieldNames())
                         for t in STAGING_LOGS))

    def current(self, name: str, before: int | None = None, among: ShiftSet | None = None) -> DataFrame | None:
        """Current rows of a maintained fact: per shift, the version of its last touching batch.

        ``among`` limits them to some shifts.
        """
        touched = self._read(self.touched)
        rows = self._read(self.version(name))
        if touched is None or rows is None:
            return None
        if before is not None:
            touched = touched.where(F.col("batch_id") < before)
            rows = rows.where(F.col("batch_id") < before)
        if among is not None:
            touched, rows = among.rows_of(touched), among.rows_of(rows)
        latest = touched.groupBy("shift_log_id").agg(F.max("batch_id").alias("batch_id"))
        return rows.join(latest, ["shift_log_id", "batch_id"], "left_semi")

    def latest_totals(self, before: int | None = None) -> DataFrame | None:
        """Per-reason unplanned minutes and stops after the last batch (``< before``)."""
        df = self._read(self.totals)
        if df is None:
            return None
        if before is not None:
            df = df.where(F.col("batch_id") < before)
        last = df.agg(F.max("batch_id")).first()[0]
        if last is None:
            return None
        return df.where(F.col("batch_id") == last).drop("batch_id")


def arrivals(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """The four staging logs under ``landing/<log>`` as one stream, tagged with ``table_name``."""
    streams = []
    for table in STAGING_LOGS:
        s = (spark.readStream.schema(SCHEMAS[table])
             .option("maxFilesPerTrigger", files_per_trigger)
             .parquet(f"{landing.rstrip('/')}/{table}")
             .withColumn("table_name", F.lit(table)))
        streams.append(s)
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s, allowMissingColumns=True)
    return out


def _unplanned_totals(downtime: DataFrame | None) -> DataFrame | None:
    if downtime is None:
        return None
    return R.unplanned(downtime).groupBy("reason_code").agg(
        F.sum("downtime_duration_min").cast("decimal(18,2)").alias("minutes"),
        F.count(F.lit(1)).alias("stop_count"))


class FactMaintainer:
    """``foreachBatch`` handler that lands a micro-batch and refreshes the touched shifts."""

    def __init__(self, store: StreamStore, codes: facts.CodeSets, maintain: bool = True):
        self.store = store
        self.codes = codes
        self.maintain = maintain

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self._land(batch, batch_id)
        if self.maintain:
            self._refresh(batch_id)

    def _land(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store
        parts = ["table_name", "batch_id"]
        # Replaces the folders of this batch only.  Reading the arrivals is most of the work, so they are read once.
        (batch.withColumn("batch_id", F.lit(batch_id)).sortWithinPartitions(*parts, "shift_log_id")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(f"{store.root}/received"))
        landed = store.spark.read.schema("shift_log_id long, table_name string, batch_id long").parquet(f"{store.root}/received")
        touched = landed.where((F.col("batch_id") == batch_id) & F.col("shift_log_id").isNotNull()).select("shift_log_id").distinct()
        touched.write.mode("overwrite").parquet(f"{store.touched}/batch_id={batch_id}")

    def _refresh(self, batch_id: int) -> None:
        store = self.store
        spark = store.spark
        touched = ShiftSet.of(spark.read.parquet(f"{store.touched}/batch_id={batch_id}"))

        def of_touched(table: str) -> DataFrame:
            rows = store.received_rows(table).where(F.col("batch_id") <= batch_id)
            return touched.rows_of(rows).select(*SCHEMAS[table].fieldNames())

        data = facts.prepare_by_shift(Staging(*(of_touched(t) for t in STAGING_LOGS)), 1 + touched.size // SHIFTS_PER_TASK)
        logs = (data.shifts, data.stops, data.runs, data.counts)
        for rows in logs:
            rows.persist()
        built = {
            "oee": facts.oee_by_shift(data, self.codes),
            "downtime": facts.downtime_fact(data, self.codes, keep_ids=True),
            "scrap": facts.scrap_fact(data, self.codes, keep_ids=True),
        }
        previous_down = store.current("downtime", before=batch_id, among=touched)
        try:
            for name, df in built.items():
                # Not partitioned, so that a version without rows still has a file with the columns.
                df.write.mode("overwrite").parquet(f"{store.version(name)}/batch_id={batch_id}")
        finally:
            for rows in logs:
                rows.unpersist()
        fresh = spark.read.parquet(f"{store.version('downtime')}/batch_id={batch_id}")
        self._update_totals(batch_id, _unplanned_totals(fresh),
                            _unplanned_totals(previous_down))

    def _update_totals(self, batch_id: int, added: DataFrame, removed: DataFrame | None) -> None:
        store = self.store
        parts = [added]
        if removed is not None:
            parts.append(removed.select("reason_code", (-F.col("minutes")).alias("minutes"),
                                        (-F.col("stop_count")).alias("stop_count")))
        prior = store.latest_totals(before=batch_id)
        if prior is not None:
            parts.append(prior)
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        # One row per reason: the totals table is bounded by the number of reasons.
        totals = union.groupBy("reason_code").agg(
            F.sum("minutes").cast("decimal(18,2)").alias("minutes"),
            F.sum("stop_count").cast("long").alias("stop_count")).where(F.col("stop_count") > 0)
        totals.coalesce(1).write.mode("overwrite").parquet(f"{store.totals}/batch_id={batch_id}")


def run_stream(spark: SparkSession, landing: str, store: StreamStore, codes: facts.CodeSets,
               maintain: bool = True, files_per_trigger: int = 1) -> None:
    """Process everything that has landed, in micro-batches, and stop.

    Progress is kept in the store's checkpoint, so the next call continues
    with files that arrived since, neither losing nor repeating any.
    """
    query = (arrivals(spark, landing, files_per_trigger).writeStream
             .foreachBatch(FactMaintainer(store, codes, maintain))
             .option("checkpointLocation", store.checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def current_oee(store: StreamStore) -> DataFrame:
    """The maintained OEE fact."""
    return store.current("oee").select(*facts.OEE_COLUMNS)


def current_downtime(store: StreamStore) -> DataFrame:
    return store.current("downtime").select(*facts.DOWNTIME_FACT_COLUMNS)


def current_scrap(store: StreamStore) -> DataFrame:
    return store.current("scrap").select(*facts.SCRAP_FACT_COLUMNS)


def current_downtime_pareto(store: StreamStore) -> DataFrame:
    """Unplanned downtime Pareto from the maintained per-reason totals."""
    return R.pareto_from_totals(store.latest_totals(), "reason_code", "minutes", "stop_count", 2)
