"""Admission of staging rows: collapse copies, apply the row rules, keep children of admitted shifts.

Every report and fact is computed over *admitted staging*:

* copies of a row (same id; copies are identical) count once;
* a row breaking a rule below is refused; a null passes every rule except
  ``not_null``; lengths count Unicode code points; nothing is trimmed or
  case-folded;
* a downtime, production or quality row whose ``shift_log_id`` names no
  admitted shift is refused too (``missing_shift``).

Rules are plain column predicates, so a plan that needs only admitted rows
filters before it de-duplicates and the filter reaches the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantmetrics.operators.id_blocks import WORD, WORD_LIMIT, bit_of, has_bit, word_of
from plantmetrics.session import ensure_checkpoint_dir
from plantmetrics.sources.schemas import LOG_IDS, REQUIRED, SHIFT_TYPES
from plantmetrics.sources.tables import Staging

CODE_LENGTH = 50
SHIFT_TYPE_LENGTH = 10
MISSING_SHIFT = "missing_shift"


def _too_long(c: str, limit: int) -> Column:
    return F.char_length(F.col(c)) > limit


def _not_null_broken(table: str) -> Column:
    cols = REQUIRED[table]
    out = F.col(cols[0]).isNull()
    for c in cols[1:]:
        out = out | F.col(c).isNull()
    return out


def row_rules(table: str) -> list[tuple[str, Column]]:
    """``(rule_name, broken)`` pairs for a staging log; ``broken`` is true on a violation.

    A comparison with a null yields null, and a null ``broken`` counts as passing.
    """
    if table == "shift_log":
        rules = [
            ("end_after_start", ~(F.col("shift_end_time") > F.col("shift_start_time"))),
            ("shift_type_valid", ~F.col("shift_type").isin(*SHIFT_TYPES)),
            ("shift_type_length", _too_long("shift_type", SHIFT_TYPE_LENGTH)),
            ("machine_code_length", _too_long("machine_code", CODE_LENGTH)),
            ("operator_id_length", _too_long("operator_id", CODE_LENGTH)),
        ]
    elif table == "downtime_events":
        rules = [
            ("end_not_before_start", F.col("end_time") < F.col("start_time")),
            ("reason_code_length", _too_long("downtime_reason_code", CODE_LENGTH)),
        ]
    elif table == "production_log":
        rules = [
            ("end_not_before_start", F.col("end_time") < F.col("start_time")),
            ("strokes_non_negative", F.col("total_strokes") < 0),
            ("cavities_positive", ~(F.col("cavities") > 0)),
            ("cycle_time_positive", ~(F.col("ideal_cycle_time_sec") > 0)),
            ("product_code_length", _too_long("product_code", CODE_LENGTH)),
        ]
    elif table == "quality_log":
        rules = [
            ("good_non_negative", F.col("good_pieces") < 0),
            ("scrap_non_negative", F.col("scrap_pieces") < 0),
            ("product_code_length", _too_long("product_code", CODE_LENGTH)),
            ("scrap_reason_code_length", _too_long("scrap_reason_code", CODE_LENGTH)),
        ]
    else:
        raise ValueError(f"not a staging log: {table}")
    return [("not_null", _not_null_broken(table))] + [(n, F.coalesce(b, F.lit(False))) for n, b in rules]


def passes_rules(table: str) -> Column:
    """True when a row breaks none of its log's row rules."""
    broken = F.lit(False)
    for _, b in row_rules(table):
        broken = broken | b
    return ~broken


def broken_rule_names(table: str) -> Column:
    """Array of the names of the row rules a row breaks (empty when it passes)."""
    # Unlike a filter with a lambda, array_remove runs as generated code.
    tagged = [F.when(b, F.lit(n)).otherwise(F.lit("")) for n, b in row_rules(table)]
    return F.array_remove(F.array(*tagged), "")


def collapse_copies(df: DataFrame, table: str, columns: list[str] | None = None) -> DataFrame:
    """One row per id of ``table``'s log, keeping ``columns`` (default: all).

    Copies of a row share its id and are identical, so one row per id is kept
    with a hash aggregate on the id alone: copies merge map-side before the
    shuffle, so a group of copies, however large, never lands whole in one
    task; hashing one ``long`` is cheap; and the result comes out partitioned
    by the id, which the shift log's joins on ``shift_log_id`` reuse without
    another shuffle.  Columns not kept are never read.
    """
    kept = df.select(*columns) if columns else df
    key = LOG_IDS[table]
    if key not in kept.columns:
        return kept.distinct()
    # Copies are identical, so any value of each column stands for the row.
    # An explicit aggregate rather than dropDuplicates: Spark 4.1 fails to bind
    # the de-duplicated columns when such a plan later meets exceptAll.
    rest = [F.any_value(c).alias(c) for c in kept.columns if c != key]
    return kept.groupBy(key).agg(*rest).select(*kept.columns)


def collapse_few_copies(df: DataFrame, table: str, columns: list[str] | None = None) -> DataFrame:
    """The rows of :func:`collapse_copies`, for loads of large logs in which few rows are copies.

    A first job finds the words of 64 neighbouring ids that hold more rows than
    ids, a second one the repeated ids among them.  Only rows with these ids, and
    rows without an id, are shuffled to collapse them; all others stay where they
    are.  The log is read four times, twice for its ids alone.
    """
    kept = df.select(*columns) if columns else df
    key = LOG_IDS[table]
    ensure_checkpoint_dir(df.sparkSession)
    words = kept.groupBy(word_of(key)).agg(F.count(F.lit(1)).alias("n"), F.bit_count(F.bit_or(bit_of(key))).alias("ids"))
    crowded = words.where("n > ids").select(WORD).checkpoint()
    if not crowded.limit(WORD_LIMIT + 1).count() <= WORD_LIMIT:
        return collapse_copies(kept, table)
    near = kept.select(key, word_of(key)).join(F.broadcast(crowded), WORD, "left_semi")
    repeated = near.groupBy(key).count().where("count > 1").groupBy(word_of(key)).agg(F.bit_or(bit_of(key)).alias("_again")).checkpoint()
    marked = kept.withColumn(WORD, word_of(key)).join(F.broadcast(repeated), WORD, "left")
    again = F.coalesce(has_bit(F.col("_again"), key), F.col(key).isNull())
    return marked.where(~again).select(*kept.columns).union(collapse_copies(marked.where(again).select(*kept.columns), table))


def rule_admitted(df: DataFrame, table: str, columns: list[str] | None = None, collapse: Callable[..., DataFrame] = collapse_copies) -> DataFrame:
    """Rows passing their log's row rules, one per id (the shift reference is checked separately)."""
    return collapse(df.filter(passes_rules(table)), table, columns)


def admitted_shifts(shift_log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Admitted shifts: every shift row rule holds, copies collapsed."""
    return rule_admitted(shift_log, "shift_log", columns)


def of_admitted_shifts(children: DataFrame, shifts: DataFrame) -> DataFrame:
    """Keep rows whose ``shift_log_id`` names an admitted shift."""
    return children.join(shifts.select("shift_log_id"), "shift_log_id", "left_semi")


def admit(staging: Staging) -> Staging:
    """Admitted staging: the four logs after copies, row rules and the shift reference."""
    shifts = admitted_shifts(staging.shift_log)
    ids = shifts.select("shift_log_id")
    out = {"shift_log": shifts}
    for name in ("downtime_events", "production_log", "quality_log"):
        out[name] = of_admitted_shifts(rule_admitted(staging.get(name), name), ids)
    return Staging(**out)
