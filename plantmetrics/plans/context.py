"""Shared inputs of the named jobs: the raw tables under one data folder and what is derived from them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from plantmetrics.operators import dimensions as dims
from plantmetrics.operators import facts
from plantmetrics.sources.tables import read_masters, read_staging, read_table


class Plant:
    """Lazy view of one plant's data folder.

    Every attribute is a DataFrame plan; nothing runs until a job asks for rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def staging(self):
        return read_staging(self.spark, self.root)

    @cached_property
    def masters(self):
        return read_masters(self.spark, self.root)

    @cached_property
    def admitted(self) -> facts.Admitted:
        return facts.prepare(self.staging)

    @cached_property
    def codes(self) -> facts.CodeSets:
        return facts.code_sets(self.masters)

    @cached_property
    def oee(self) -> DataFrame:
        return facts.oee_by_shift(self.admitted, self.codes)

    @cached_property
    def downtime(self) -> DataFrame:
        stops = facts.prepare_large(self.staging, ("shift_log", "downtime_events"))
        return facts.downtime_fact(stops, self.codes)

    @cached_property
    def scrap(self) -> DataFrame:
        return facts.scrap_fact(self.admitted, self.codes)

    @cached_property
    def machines(self) -> DataFrame:
        """Machine dimension rows (without keys): one per code, plant default applied."""
        return dims.machine_codes_first(self.masters.machine_master)

    @cached_property
    def reasons(self) -> DataFrame:
        return dims.reason_codes_first(self.masters.downtime_reasons)

    @cached_property
    def defects(self) -> DataFrame:
        return dims.defect_codes_first(self.masters.scrap_reasons)
