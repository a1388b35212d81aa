"""Loading the warehouse: staging ingest and appends, dimension seeding, fact refreshes.

Transforms elsewhere are lazy; this module is where tables are written.  All
writes go through :class:`~plantmetrics.sources.warehouse.Warehouse`, so a run
publishes every table it writes together or none of them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from plantmetrics.operators import dimensions as dims
from plantmetrics.operators import facts
from plantmetrics.operators.admission import (
    MISSING_SHIFT,
    REQUIRED,
    broken_rule_names,
    collapse_few_copies,
)
from plantmetrics.operators.id_blocks import WORD, WORD_LIMIT, bit_of, has_bit, word_of
from plantmetrics.operators.keys import bounded_broadcast
from plantmetrics.sources.schemas import SCHEMAS, STAGING_LOGS
from plantmetrics.sources.tables import Masters, Staging
from plantmetrics.sources.warehouse import Warehouse, new_run_id

STAGING = "staging"
DIMENSIONS = "dimensions"
FACTS = "facts"
# Stored logs are split by the month of their shifts (yyyyMM); refused rows form a part of their own.
MONTH = "month"
REFUSED = 0


class LoadError(RuntimeError):
    """A load was refused; nothing it wrote was published."""


# ---------------------------------------------------------------- staging


def column_defaults(table: str, now: Column) -> dict[str, Column]:
    """Values of columns a staging batch may omit: counts default to 0, cavities to 1,
    the load time to ``now``."""
    defaults = {"created_at": now}
    if table == "production_log":
        defaults.update(cavities=F.lit(1), total_strokes=F.lit(0))
    if table == "quality_log":
        defaults.update(good_pieces=F.lit(0), scrap_pieces=F.lit(0))
    return defaults


def conform(batch: DataFrame, table: str, now: Column | None = None) -> DataFrame:
    """Cast a batch to the log's schema, filling omitted columns with their defaults."""
    now = F.current_timestamp() if now is None else now
    defaults = column_defaults(table, now)
    cols = []
    for field in SCHEMAS[table].fields:
        if field.name in batch.columns:
            value = F.col(field.name)
        elif field.name in defaults:
            value = defaults[field.name]
        elif field.name in REQUIRED[table]:
            raise LoadError(f"the batch has no column {field.name}, which has no default")
        else:
            value = F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return batch.select(*cols)


def append_staging(log_path: str, table: str, batch: DataFrame,
                   now: Column | None = None) -> int:
    """Append a conformed batch to the stored log at ``log_path``; returns the rows appended.

    A batch that omits a required column or holds a row that breaks a rule of the log raises
    :class:`LoadError`, and nothing is written.
    Stored files are never rewritten: the append adds new files, which appear
    together when the write job commits.
    """
    conformed = conform(batch, table, now)
    broken = conformed.select(F.explode(broken_rule_names(table)).alias("rule")).groupBy("rule").count().collect()
    if broken:
        raise LoadError("refused batch: " + ", ".join(f"{r['count']} rows break {r['rule']}" for r in broken))
    obs = Observation("appended")
    conformed.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(log_path)
    return int(obs.get["rows"])


@dataclass(frozen=True)
class IngestResult:
    run_id: str
    counts: DataFrame


def shift_month() -> Column:
    """Month of a shift row as yyyyMM."""
    return F.year("shift_date") * 100 + F.month("shift_date")


def months_by_word(shifts: DataFrame) -> DataFrame:
    """The ``month`` of each shift id, for :func:`with_month`: per word of 64 neighbouring ids and month, the bits of its ids.

    Shift ids follow time, so a word lies in few months, and the table is small enough to broadcast.
    """
    words = shifts.groupBy(word_of("shift_log_id"), MONTH).agg(F.bit_or(bit_of("shift_log_id")).alias("_bits"))
    return bounded_broadcast(words, WORD_LIMIT)


def with_month(rows: DataFrame, months: DataFrame) -> DataFrame:
    """``rows`` with the ``month`` of their shift, or null if it has none, without moving them."""
    mine = (F.shiftright("shift_log_id", 6) == F.col(WORD)) & has_bit(F.col("_bits"), "shift_log_id")
    return rows.join(months, mine, "left").select(*rows.columns, MONTH)


def _tag(rows: DataFrame, table: str, shifts: DataFrame | None) -> DataFrame:
    """Rows with the rules they break and their month; ``shifts`` gives the months of admitted shifts by word."""
    tagged = rows.withColumn("broken_rules", broken_rule_names(table))
    if shifts is None:
        tagged = tagged.withColumn(MONTH, shift_month())
    else:
        tagged = with_month(tagged, shifts).withColumn(
            "broken_rules",
            F.when(F.col(MONTH).isNull(), F.array_append("broken_rules", F.lit(MISSING_SHIFT)))
            .otherwise(F.col("broken_rules")))
    return tagged.withColumn(MONTH, F.when(F.size("broken_rules") == 0, F.col(MONTH)).otherwise(F.lit(REFUSED)))


def ingest_staging(warehouse: Warehouse, raw: Staging) -> IngestResult:
    """Admit the four raw logs and publish admitted and refused rows as one staging run.

    Each log is written once, split by the month of its shifts; refused rows
    (with ``broken_rules``) form a part of their own.  Shifts are written first,
    so children are checked against the admitted shifts as written, without
    recomputing them.
    """
    rid = new_run_id()
    written: dict[str, int] = {}
    stats = []
    shifts = None
    for table in STAGING_LOGS:
        df = raw.get(table)
        parts = warehouse.write_by(STAGING, rid, table, _tag(collapse_few_copies(df, table), table, shifts), MONTH)
        written |= parts
        if table == "shift_log":
            shifts = months_by_word(warehouse.written(STAGING, rid, table).where(F.col(MONTH) != REFUSED).select("shift_log_id", MONTH))
        kept, refused = sum(parts.values()), parts.get(warehouse.part(table, MONTH, REFUSED), 0)
        # Copies dropped = rows sent minus rows kept (one per id); Parquet footers hold the rows sent.
        stats.append((table, kept - refused, refused, df.count() - kept))
    warehouse.commit(STAGING, rid, written)
    out = warehouse.spark.createDataFrame(
        stats, "table_name string, admitted_rows long, refused_rows long, repeated_copies long")
    return IngestResult(rid, out)


def admitted_log(warehouse: Warehouse, table: str, run_id: str | None = None, months: list[int] | None = None) -> DataFrame:
    """Admitted rows of a published staging log, or only those of some ``months`` (yyyyMM), whose folders alone are opened."""
    refused = warehouse.part(table, MONTH, REFUSED)
    parts = [r for r in warehouse.records(STAGING, run_id) if r["table_name"].startswith(f"{table}/") and r["table_name"] != refused]
    if months is not None:
        wanted = {warehouse.part(table, MONTH, m) for m in months}
        parts = [r for r in parts if r["table_name"] in wanted]
    stored = warehouse.read_records(STAGING, parts)
    return warehouse.spark.createDataFrame([], SCHEMAS[table]) if stored is None else stored.drop("broken_rules")


def admitted_staging(warehouse: Warehouse, run_id: str | None = None, months: list[int] | None = None) -> Staging:
    rid = run_id or warehouse.latest(STAGING)
    return Staging(*(admitted_log(warehouse, t, rid, months) for t in STAGING_LOGS))


def purge_shifts(warehouse: Warehouse, shift_ids: DataFrame) -> str:
    """Publish a staging run without the given shifts and all their stops, runs and quality rows.

    Only months that hold one of these shifts are written again; the files of
    other months and of refused rows are carried over.  Returns the new staging
    run id.
    """
    prev = warehouse.latest(STAGING)
    rid = new_run_id()
    ids = shift_ids.select("shift_log_id").distinct()
    hit = admitted_log(warehouse, "shift_log", prev).join(ids, "shift_log_id", "left_semi")
    months = [r[MONTH] for r in hit.select(shift_month().alias(MONTH)).distinct().collect()]
    earlier = {r["table_name"]: r for r in warehouse.records(STAGING, prev)}
    written = {}
    for table in STAGING_LOGS:
        for month in months:
            part = warehouse.part(table, MONTH, month)
            if part in earlier:
                stored = warehouse.read_records(STAGING, [earlier[part]])
                written[part] = warehouse.write(STAGING, rid, part, stored.join(ids, "shift_log_id", "left_anti").select(*stored.columns))
    warehouse.commit(STAGING, rid, written, carried=[r for part, r in earlier.items() if part not in written])
    return rid


def load_batches(warehouse: Warehouse, raw: Staging) -> DataFrame:
    """Publish the raw logs in batches of one machine and day, each stored whole or refused whole.

    A batch is refused when any of its rows breaks a row rule.  Children that name no shift belong to no batch and
    are not stored.  Returns one row per batch: ids per log, ``broken_rows``, the ``broken_rules`` and ``stored``.
    """
    rid = new_run_id()
    tagged = {t: collapse_few_copies(raw.get(t), t).withColumn("broken_rules", broken_rule_names(t)) for t in STAGING_LOGS}
    batch = ["machine_code", "shift_date"]
    shifts = tagged["shift_log"].select("shift_log_id", *batch)
    # Each log is reduced to one row per shift before it meets the shifts.
    per_shift = [rows.groupBy("shift_log_id").agg(
        F.count(F.lit(1)).alias(t), F.count_if(F.size("broken_rules") > 0).alias("broken_rows"),
        F.flatten(F.collect_set("broken_rules")).alias("broken_rules")) for t, rows in tagged.items()]
    counts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), per_shift)
    batches = shifts.join(counts, "shift_log_id").groupBy(*batch).agg(
        *(F.coalesce(F.sum(t), F.lit(0)).alias(t) for t in STAGING_LOGS), F.sum("broken_rows").alias("broken_rows"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("broken_rules")))).alias("broken_rules"))
    written = {"batches": warehouse.write(STAGING, rid, "batches", batches.withColumn("stored", F.col("broken_rows") == 0))}
    batches = warehouse.written(STAGING, rid, "batches")
    # Rows of a stored batch break no rule, so its machine and date are never null.
    sound = shifts.join(batches.where("stored"), batch, "left_semi").select("shift_log_id", shift_month().alias(MONTH))
    months = months_by_word(sound)
    for table, rows in tagged.items():
        written |= warehouse.write_by(STAGING, rid, table, with_month(rows, months).where(F.col(MONTH).isNotNull()), MONTH)
    warehouse.commit(STAGING, rid, written)
    return batches


# ---------------------------------------------------------------- dimensions

DIMENSION_TABLES = ("date", "machine", "product", "downtime_reason", "scrap_reason")


def seed_dimensions(warehouse: Warehouse, masters: Masters, start: dt.date, end: dt.date,
                    default_plant: str = dims.DEFAULT_PLANT) -> dict[str, int]:
    """Build the five dimensions and publish them; only new codes are added, no key changes.

    The dimensions of the previous published run (if any) are the starting
    point; a rerun on the same feeds publishes the same rows and keys.
    """
    prev = {t: warehouse.read(DIMENSIONS, t) for t in DIMENSION_TABLES}
    spark = warehouse.spark
    calendar = dims.date_dimension(spark, start, end)
    if prev["date"] is not None:
        calendar = prev["date"].unionByName(
            calendar.join(prev["date"].select("date_key"), "date_key", "left_anti"))
    built = {
        "date": calendar,
        "machine": dims.machine_dimension(masters.machine_master, prev["machine"], default_plant),
        "product": dims.product_dimension(masters.product_master, prev["product"]),
        "downtime_reason": dims.downtime_reason_dimension(masters.downtime_reasons,
                                                          prev["downtime_reason"]),
        "scrap_reason": dims.scrap_reason_dimension(masters.scrap_reasons, prev["scrap_reason"]),
    }
    rid = new_run_id()
    counts = {t: warehouse.write(DIMENSIONS, rid, t, df) for t, df in built.items()}
    warehouse.commit(DIMENSIONS, rid, counts)
    return counts


def stored_codes(warehouse: Warehouse) -> facts.CodeSets:
    """Codes of the published dimensions, which also know those that have left the feeds."""
    return facts.code_sets(Masters(
        machine_master=warehouse.read(DIMENSIONS, "machine"), product_master=warehouse.read(DIMENSIONS, "product"),
        downtime_reasons=warehouse.read(DIMENSIONS, "downtime_reason"), scrap_reasons=warehouse.read(DIMENSIONS, "scrap_reason")))


# ---------------------------------------------------------------- facts

# Dimension and key behind each code that facts carry.
FACT_KEYS = {
    "machine_code": ("machine", "machine_key"),
    "product_code": ("product", "product_key"),
    "reason_code": ("downtime_reason", "reason_key"),
    "scrap_reason_code": ("scrap_reason", "scrap_reason_key"),
}


def with_keys(warehouse: Warehouse, fact: DataFrame) -> DataFrame:
    """``fact`` with the keys of its codes, if dimensions are published."""
    if warehouse.latest(DIMENSIONS) is None:
        return fact
    for code in [c for c in fact.columns if c in FACT_KEYS]:
        table, key = FACT_KEYS[code]
        fact = fact.join(bounded_broadcast(warehouse.read(DIMENSIONS, table).select(code, key)), code, "left")
    return fact



def upsert_oee(previous: DataFrame | None, source: DataFrame, now: Column) -> DataFrame:
    """Merge new OEE rows into the fact by grain.

    A new grain is inserted with a fresh ``fact_id`` above the previous
    maximum.  A known grain keeps its ``fact_id`` and ``shift_log_id``; its 13
    measures and ``created_at`` are overwritten.  No row is deleted.
    """
    grain = ["date_key", "machine_code", "product_code", "shift_type"]
    measures = facts.OEE_MEASURES
    if previous is None:
        inserted = source.withColumn("fact_id", F.monotonically_increasing_id() + 1)
        return inserted.select("fact_id", *facts.OEE_COLUMNS, now.alias("created_at"))
    top = previous.agg(F.coalesce(F.max("fact_id"), F.lit(0))).first()[0]
    old = previous.select("fact_id", *grain, F.col("shift_log_id").alias("_old_shift"),
                          *(F.col(m).alias(f"_old_{m}") for m in measures), F.col("created_at").alias("_old_created"))
    new = source.withColumn("_new", F.lit(True))
    merged = old.join(new, grain, "full_outer")
    is_new = F.col("fact_id").isNull()
    matched = F.col("_new").isNotNull()
    fact_id = F.when(is_new, F.monotonically_increasing_id() + F.lit(top + 1)).otherwise(F.col("fact_id"))
    cols = [fact_id.alias("fact_id"), *grain,
            F.coalesce("_old_shift", "shift_log_id").alias("shift_log_id")]
    for m in measures:
        cols.append(F.when(matched, F.col(m)).otherwise(F.col(f"_old_{m}")).alias(m))
    cols.append(F.when(matched, now).otherwise(F.col("_old_created")).alias("created_at"))
    return merged.select(*cols).select("fact_id", *facts.OEE_COLUMNS, "created_at")


@dataclass(frozen=True)
class FactRun:
    run_id: str
    counts: dict[str, int]
    totals: dict[str, object]


def _event_facts(data: facts.Admitted, codes: facts.CodeSets) -> dict[str, DataFrame]:
    down = facts.downtime_fact(data, codes, keep_ids=True)
    scrap = facts.scrap_fact(data, codes, keep_ids=True)
    return {
        "downtime": down.withColumn("downtime_fact_id", F.monotonically_increasing_id() + 1),
        "scrap": scrap.withColumn("scrap_fact_id", F.monotonically_increasing_id() + 1),
    }


def _outside_calendar(df: DataFrame, start: dt.date, end: dt.date) -> Column:
    lo, hi = int(start.strftime("%Y%m%d")), int(end.strftime("%Y%m%d"))
    return (F.col("date_key") < lo) | (F.col("date_key") > hi)


def _repeats(rows: DataFrame, key: list[str]) -> int:
    """How many ``rows`` there are beyond one per ``key``.

    Distinct hashes prove distinct keys and are smaller to shuffle, so the keys themselves are compared only if some hashes are equal.
    """
    n, hashes = rows.agg(F.count(F.lit(1)), F.count_distinct(F.xxhash64(*key))).first()
    return 0 if n == hashes else rows.agg(F.count(F.lit(1)) - F.count_distinct(*key)).first()[0]


def _totals(warehouse: Warehouse, rid: str) -> dict[str, object]:
    d = warehouse.written(FACTS, rid, "downtime").agg(
        F.sum("downtime_duration_min")).first()[0]
    s = warehouse.written(FACTS, rid, "scrap").agg(
        F.sum("scrap_pieces")).first()[0]
    return {"downtime": d, "scrap": s}


def refresh_facts(warehouse: Warehouse, data: facts.Admitted, codes: facts.CodeSets,
                  start: dt.date, end: dt.date, include_oee: bool = True,
                  now: Column | None = None) -> FactRun:
    """Rebuild the facts and publish them together, or raise and publish nothing.

    With ``include_oee`` the OEE fact is upserted into the previous published
    one; otherwise the previous OEE fact is carried over without writing it again.  The event
    facts are always rebuilt from scratch.  Before publishing, the run fails on
    a repeated OEE grain or on any row dated outside ``start``..``end``.
    """
    now = F.current_timestamp() if now is None else now
    rid = new_run_id()
    written: dict[str, int] = {}
    carried = []
    grain = ["date_key", "machine_code", "product_code", "shift_type"]

    if include_oee:
        source, previous = facts.oee_by_shift(data, codes), warehouse.read(FACTS, "oee")
        if previous is None and warehouse.latest(DIMENSIONS) is not None:
            # No merge parts the ratios from the key lookups, and one stage with both is much slower than one after the other.
            warehouse.write(FACTS, rid, "_oee_source", source)
            source = warehouse.written(FACTS, rid, "_oee_source")
        written["oee"] = warehouse.write(FACTS, rid, "oee", with_keys(warehouse, upsert_oee(previous, source, now)))
        # A published fact repeats no grain, so the merged rows tell whether the new ones do.
        fact = warehouse.written(FACTS, rid, "oee")
        if repeated := _repeats(fact, grain):
            raise LoadError(f"{repeated} OEE rows repeat a grain; nothing was published")
        outside = fact.where(_outside_calendar(fact, start, end)).count()
        if outside and previous is not None:
            # Rows published under a wider calendar stay; only new ones are refused.
            outside = source.where(_outside_calendar(source, start, end)).count()
        if outside:
            raise LoadError(f"{outside} OEE rows are dated outside the calendar")
    elif previous := warehouse.record(FACTS, "oee"):
        carried.append(previous)

    for name, df in _event_facts(data, codes).items():
        written[name] = warehouse.write(FACTS, rid, name, with_keys(warehouse, df))
        stored = warehouse.written(FACTS, rid, name)
        outside = stored.where(_outside_calendar(stored, start, end)).limit(1).count()
        if outside:
            raise LoadError(f"{name} fact rows are dated outside the calendar")
    warehouse.commit(FACTS, rid, written, carried=carried)
    return FactRun(rid, written, _totals(warehouse, rid))


def staged_inputs(warehouse: Warehouse, run_id: str | None = None, months: list[int] | None = None) -> facts.Admitted:
    """Admitted staging of a published run, or some of its ``months``, as fact inputs (already admitted: no re-check)."""
    st = admitted_staging(warehouse, run_id, months)
    return facts.Admitted(shifts=st.shift_log, stops=st.downtime_events,
                          runs=st.production_log, counts=st.quality_log)
