"""Typed scans of the staging logs and master feeds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from plantmetrics.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one Parquet dataset per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a staging log or master feed with its declared schema.

    Only the columns a plan uses are read: Catalyst prunes the projection and
    pushes comparisons with constants into the Parquet reader.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class Staging:
    """The four staging logs of the plant, as DataFrames."""

    shift_log: DataFrame
    downtime_events: DataFrame
    production_log: DataFrame
    quality_log: DataFrame

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self):
        for name in ("shift_log", "downtime_events", "production_log", "quality_log"):
            yield name, self.get(name)


@dataclass(frozen=True)
class Masters:
    """The master feeds the dimensions are built from."""

    machine_master: DataFrame
    product_master: DataFrame
    downtime_reasons: DataFrame
    scrap_reasons: DataFrame


def read_staging(spark: SparkSession, root: str) -> Staging:
    """Raw staging logs under ``root``, as sent (copies and bad rows included)."""
    return Staging(*(read_table(spark, root, n) for n in
                     ("shift_log", "downtime_events", "production_log", "quality_log")))


def read_masters(spark: SparkSession, root: str) -> Masters:
    """Master feeds under ``root``."""
    return Masters(*(read_table(spark, root, n) for n in
                     ("machine_master", "product_master", "downtime_reasons", "scrap_reasons")))
