"""Parquet warehouse with all-or-nothing publication.

Parquet folders have no transactions, and overwriting a folder that the same
job reads destroys it.  So every run writes its tables into a folder of its
own, ``<root>/<area>/<run_id>/<table>``, and publishes them by appending one
commit record per table to ``<root>/<area>/_commits`` *after* all of them are
written.  Readers take the newest committed run.  A run that fails part way
leaves an uncommitted folder that no reader ever sees; a restart simply
writes a new run.  One writer per area is assumed.

Each commit record keeps the table's schema, so a table without rows, which may
have no file, reads as an empty one, and names the run that wrote the files, so
a run can carry an unchanged table over without writing it again.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantmetrics.session import ensure_checkpoint_dir

COMMITS = "_commits"
COMMIT_SCHEMA = ("run_id string, table_name string, row_count long, committed_at timestamp, "
                 "written_in string, table_schema string")
# About a third smaller than Parquet's usual snappy.
COMPRESSION = "zstd"
AREAS = ("staging", "dimensions", "facts")


def new_run_id() -> str:
    """Sortable, unique run id: nanosecond clock then a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


@dataclass
class Warehouse:
    """Versioned tables under ``root``, grouped in areas (staging, dimensions, facts)."""

    spark: SparkSession
    root: str
    _schemas: dict[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def scratch(cls, spark: SparkSession, name: str = "warehouse") -> "Warehouse":
        """A new, empty warehouse inside the session's checkpoint directory.

        The checkpoint directory is the shared folder the cluster names in
        ``spark.checkpoint.dir``; a private one is created only if none is set.
        """
        base = ensure_checkpoint_dir(spark)
        wh = cls(spark, f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}")
        for area in AREAS:
            wh.create_area(area)
        return wh

    def create_area(self, area: str) -> None:
        """Start an area with an empty commit log, so readers find nothing published."""
        self.spark.createDataFrame([], COMMIT_SCHEMA).write.mode("errorifexists").parquet(
            f"{self.root}/{area}/{COMMITS}")

    def path(self, area: str, run_id: str, table: str) -> str:
        return f"{self.root}/{area}/{run_id}/{table}"

    def write(self, area: str, run_id: str, table: str, df: DataFrame) -> int:
        """Write ``df`` as ``table`` of run ``run_id``; returns the rows written (one pass)."""
        obs = Observation(f"rows_{table}_{uuid.uuid4().hex[:6]}")
        path = self.path(area, run_id, table)
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").option("compression", COMPRESSION).parquet(path)
        self._schemas[path] = df.schema.json()
        return int(obs.get["rows"])

    def write_parts(self, area: str, run_id: str, table: str, df: DataFrame, by: str, values: list) -> None:
        """Write ``df`` in one folder per value of ``by``.

        Each of them can be committed, carried over and read as a table of its own, named by :meth:`part`.
        """
        df.write.mode("errorifexists").option("compression", COMPRESSION).partitionBy(by).parquet(self.path(area, run_id, table))
        schema = df.drop(by).schema.json()
        for value in values:
            self._schemas[self.path(area, run_id, self.part(table, by, value))] = schema

    def write_by(self, area: str, run_id: str, table: str, df: DataFrame, by: str) -> dict[str, int]:
        """Write ``df`` in one folder per value of ``by``; returns the rows of each part by its name.

        Each task writes the values that it meets, without moving rows first: meant for logs by time, of which a task
        holds few months.
        """
        self.write_parts(area, run_id, table, df, by, [])
        self._schemas[self.path(area, run_id, table)] = df.schema.json()
        # Parquet footers hold the counts.
        counts = {self.part(table, by, r[by]): r["count"] for r in self.written(area, run_id, table).groupBy(by).count().collect()}
        self._schemas |= {self.path(area, run_id, part): df.drop(by).schema.json() for part in counts}
        return counts

    @staticmethod
    def part(table: str, by: str, value: object) -> str:
        return f"{table}/{by}={value}"

    def read_records(self, area: str, records: list[Row]) -> DataFrame | None:
        """Rows of several committed tables with one schema, in one scan; None without any."""
        if not records:
            return None
        schema = StructType.fromJson(json.loads(records[0]["table_schema"]))
        return self.spark.read.schema(schema).parquet(*(self.path(area, r["written_in"], r["table_name"]) for r in records))

    def written(self, area: str, run_id: str, table: str) -> DataFrame:
        """A table that this warehouse object has written, whether or not its run is committed."""
        path = self.path(area, run_id, table)
        return self._open(path, self._schemas[path])

    def _open(self, path: str, schema: str) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(json.loads(schema))).parquet(path)

    def record(self, area: str, table: str, run_id: str | None = None) -> Row | None:
        """Commit record of ``table`` in a run (the newest by default), or None if the run has no such table."""
        rid = run_id or self.latest(area)
        return self.commits(area).where((F.col("run_id") == rid) & (F.col("table_name") == table)).first()

    def records(self, area: str, run_id: str | None = None) -> list[Row]:
        """All commit records of a run (the newest by default)."""
        rid = run_id or self.latest(area)
        return self.commits(area).where(F.col("run_id") == rid).collect() if rid else []

    def commit(self, area: str, run_id: str, counts: dict[str, int],
               committed_at: dt.datetime | None = None, carried: list[Row] | None = None) -> None:
        """Publish run ``run_id`` of ``area``: append its commit records.

        ``carried`` are records of earlier runs whose tables belong to this run unchanged.
        """
        stamp = committed_at or dt.datetime.now(dt.timezone.utc)
        rows = [(run_id, t, int(n), stamp, run_id, self._schemas.get(self.path(area, run_id, t))) for t, n in counts.items()]
        rows += [(run_id, r["table_name"], r["row_count"], stamp, r["written_in"], r["table_schema"]) for r in carried or []]
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/{area}/{COMMITS}")

    def commits(self, area: str) -> DataFrame:
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/{area}/{COMMITS}")

    def latest(self, area: str) -> str | None:
        """Newest committed run of ``area``, or None if nothing was published."""
        return self.commits(area).agg(F.max("run_id")).first()[0]

    def read(self, area: str, table: str, run_id: str | None = None) -> DataFrame | None:
        """Table ``table`` of a committed run (the newest by default), or None."""
        found = self.record(area, table, run_id)
        return found and self._open(self.path(area, found["written_in"], table), found["table_schema"])

    def published_counts(self, area: str, run_id: str | None = None) -> DataFrame | None:
        """Commit records (table and row count) of a committed run."""
        rid = run_id or self.latest(area)
        if rid is None:
            return None
        return self.commits(area).where(F.col("run_id") == rid).select("table_name", "row_count")
