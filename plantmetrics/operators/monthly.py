"""Facts stored by month: a refresh rewrites only the months whose rows changed, a reader opens only the months it needs.

Each month of each fact is a folder of its own.  The commit records of a run name the folder that
holds each month, which may belong to an earlier run, so unchanged months are carried over without
being read or written.  A fingerprint per month that ignores the order of rows tells them apart.
Each OEE month also keeps its sums and counts per machine, product and shift type, from which all
reports of averages are formed without reading the fact.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantmetrics.operators import facts
from plantmetrics.operators.loads import MONTH, REFUSED, STAGING, LoadError, staged_inputs
from plantmetrics.operators.reports import FACTORS, mean_parts
from plantmetrics.sources.warehouse import Warehouse, new_run_id

MONTHLY = "monthly_facts"
PRINTS, SUMS, SOURCES = "fingerprints", "oee_sums", "sources"
GRAIN = ["date_key", "machine_code", "product_code", "shift_type"]


def create(warehouse: Warehouse) -> Warehouse:
    """Start the area of the monthly facts in ``warehouse``."""
    warehouse.create_area(MONTHLY)
    return warehouse


def _month() -> Column:
    """Month of a fact row as yyyyMM."""
    return F.floor(F.col("date_key") / 100).cast("int")


def build(data: facts.Admitted, codes: facts.CodeSets) -> dict[str, DataFrame]:
    return {"oee": facts.oee_by_shift(data, codes), "downtime": facts.downtime_fact(data, codes), "scrap": facts.scrap_fact(data, codes)}


def fingerprints(fact: DataFrame) -> DataFrame:
    """Per month: number of rows and two sums of row hashes, equal for equal bags of rows."""
    # Hashing skips nulls, so which columns are null is hashed as well.
    row = [*fact.columns, F.array(*(F.col(c).isNull() for c in fact.columns))]
    sums = [F.sum(F.xxhash64(F.lit(seed), *row).cast("decimal(38,0)")).alias(f"print_{seed}") for seed in (1, 2)]
    return fact.groupBy(_month().alias(MONTH)).agg(F.count(F.lit(1)).alias("row_count"), *sums)


def in_months(shifts: DataFrame, months: list[int]) -> DataFrame:
    """Shifts dated in ``months`` (yyyyMM), as date ranges that reach the scan."""

    def between(month: int) -> Column:
        first = dt.date(month // 100, month % 100, 1)
        after = (first + dt.timedelta(days=31)).replace(day=1)
        return (F.col("shift_date") >= F.lit(first)) & (F.col("shift_date") < F.lit(after))

    return shifts.where(reduce(Column.__or__, map(between, months), F.lit(False)))


def _with_ids(source: DataFrame, previous: DataFrame | None, top: int) -> DataFrame:
    """OEE rows with a ``fact_id``: the stored one of the same grain, or a new one above ``top``."""
    new = F.monotonically_increasing_id() + F.lit(top + 1)
    if previous is None:
        return source.withColumn("fact_id", new)
    return source.join(previous.select(*GRAIN, F.col("fact_id").alias("known_id")), GRAIN, "left").withColumn(
        "fact_id", F.coalesce("known_id", new)).drop("known_id")


def _of_months(data: facts.Admitted, months: list[int]) -> facts.Admitted:
    return replace(data, shifts=in_months(data.shifts, months), unplaced_shifts=data.unplaced_shifts and in_months(data.unplaced_shifts, months))


def refresh_months(warehouse: Warehouse, data: facts.Admitted, codes: facts.CodeSets, months: list[int] | None = None,
                   sources: dict[str, str] | None = None) -> DataFrame:
    """Bring the three facts up to date and publish them together; only changed months are published anew.

    Returns one row per fact and month that has rows: ``fact_name``, ``month`` (yyyyMM), ``row_count``
    and whether it was ``rewritten``.  A run that finds no change publishes nothing.  OEE rows keep
    their ``fact_id`` by grain; a repeated grain raises :class:`LoadError`, and nothing is published.

    With ``months`` (yyyyMM), only these are built and compared, and ``data`` need not hold others.
    ``sources`` are names and versions of what the facts were built from, stored beside them.
    """
    rid = new_run_id()
    scope = data if months is None else _of_months(data, months)
    built = {}
    # Built once: fingerprints and changed months are both read from these rows, which are never published themselves.
    for name, df in build(scope, codes).items():
        warehouse.write(MONTHLY, rid, f"_{name}", df)
        built[name] = warehouse.written(MONTHLY, rid, f"_{name}")
    prints = reduce(DataFrame.unionByName, [fingerprints(df).withColumn("fact_name", F.lit(name)) for name, df in built.items()])
    earlier = {r["table_name"]: r for r in warehouse.records(MONTHLY)}
    known = {} if PRINTS not in earlier else {(r["fact_name"], r[MONTH]): r for r in warehouse.read_records(MONTHLY, [earlier[PRINTS]]).collect()}
    # One row per fact and month, however many rows the facts have.
    now = {(r["fact_name"], r[MONTH]): r for r in prints.collect()}
    if months is not None:
        now |= {key: r for key, r in known.items() if key[1] not in months}
    measures = ("row_count", "print_1", "print_2")
    changed = {key for key, r in now.items() if key not in known or any(r[m] != known[key][m] for m in measures)}
    result = warehouse.spark.createDataFrame([(*key, r["row_count"], key in changed) for key, r in sorted(now.items())],
                                             f"fact_name string, {MONTH} int, row_count long, rewritten boolean")
    if not changed and known.keys() == now.keys():
        return result

    written = {}
    top = max((r["top_id"] for r in known.values()), default=0)
    for name in ("oee", "downtime", "scrap"):
        due = sorted(month for fact, month in changed if fact == name)
        if not due:
            continue
        fact = built[name].where(_month().isin(due))
        if name == "oee":
            stored = [earlier[p] for m in due if (p := warehouse.part(name, MONTH, m)) in earlier]
            fact = _with_ids(fact, warehouse.read_records(MONTHLY, stored), top)
        warehouse.write_parts(MONTHLY, rid, name, fact.withColumn(MONTH, _month()), MONTH, due)
        written |= {warehouse.part(name, MONTH, m): now[name, m]["row_count"] for m in due}
        if name == "oee":
            new = warehouse.spark.read.schema(fact.schema).parquet(warehouse.path(MONTHLY, rid, name))
            if not new.groupBy(*GRAIN).count().where("count > 1").isEmpty():
                raise LoadError("OEE rows repeat a grain; nothing was published")
            day = (_month() * 100 + 1).alias("date_key")
            sums = mean_parts(new, [day, "machine_code", "product_code", "shift_type"], list(FACTORS)).withColumn(MONTH, _month())
            warehouse.write_parts(MONTHLY, rid, SUMS, sums, MONTH, due)
            written |= {warehouse.part(SUMS, MONTH, m): now[name, m]["row_count"] for m in due}
            top = max(top, new.agg(F.max("fact_id")).first()[0] or 0)
    rows = [(*key, *(r[m] for m in measures), top) for key, r in now.items()]
    kept = warehouse.spark.createDataFrame(rows, f"fact_name string, {MONTH} int, row_count long, print_1 decimal(38,0), print_2 decimal(38,0), top_id long")
    written[PRINTS] = warehouse.write(MONTHLY, rid, PRINTS, kept.coalesce(1))
    if sources:
        versions = warehouse.spark.createDataFrame(sorted(sources.items()), "source string, version string")
        written[SOURCES] = warehouse.write(MONTHLY, rid, SOURCES, versions.coalesce(1))
    same = [(name, month) for fact, month in now.keys() - changed for name in ((fact, SUMS) if fact == "oee" else (fact,))]
    carried = [earlier[warehouse.part(name, MONTH, month)] for name, month in same]
    warehouse.commit(MONTHLY, rid, written, carried=carried)
    return result


def _code_versions(codes: facts.CodeSets) -> dict[str, str]:
    """A fingerprint of each code set."""
    sets = [df.select(F.lit(name).alias("source"), F.xxhash64(df.columns[0]).cast("decimal(38,0)").alias("print")) for name, df in vars(codes).items()]
    prints = reduce(DataFrame.unionByName, sets).groupBy("source").agg(F.count(F.lit(1)).alias("n"), F.sum("print").alias("print"))
    return {r["source"]: f"{r['n']}/{r['print']}" for r in prints.collect()}


def refresh_staged(warehouse: Warehouse, codes: facts.CodeSets) -> DataFrame:
    """:func:`refresh_months` over the warehouse's own staging, reading only months that were written since the last refresh.

    Months whose staging files were carried over from run to run, as a purge of shifts does with all
    months but its own, are neither read nor built.  New or dropped codes may touch any month, so
    after such a change every month is built and compared.
    """
    staged = {r["table_name"]: r["written_in"] for r in warehouse.records(STAGING) if f"/{MONTH}=" in r["table_name"]}
    stored = warehouse.read(MONTHLY, SOURCES)
    known = {} if stored is None else {r["source"]: r["version"] for r in stored.collect()}
    now = staged | _code_versions(codes)
    moved = {source for source, _ in now.items() ^ known.items()}
    months = None
    if known and all("=" in source for source in moved):
        months = sorted({int(source.rpartition("=")[2]) for source in moved} - {REFUSED})
    return refresh_months(warehouse, staged_inputs(warehouse, months=months), codes, months, sources=now)


def read_fact(warehouse: Warehouse, name: str, months: list[int] | None = None) -> DataFrame | None:
    """The stored fact ``name``, or only some of its ``months`` (yyyyMM), whose folders alone are opened.

    :data:`SUMS` names the sums behind the averages; their ``date_key`` is the first day of the month.
    """
    parts = [r for r in warehouse.records(MONTHLY) if r["table_name"].startswith(f"{name}/")]
    if months is not None:
        wanted = {warehouse.part(name, MONTH, m) for m in months}
        parts = [r for r in parts if r["table_name"] in wanted]
    return warehouse.read_records(MONTHLY, parts)
