"""Sets of ids as bitmaps, one per block of 32,768 neighbouring ids.

A log of any length puts at most one bitmap of 4 KB per block and task into a shuffle, and logs are
written roughly in the order of their ids, so a task meets few blocks.  Comparing bitmaps tells which
blocks hold a repeated or an unmatched id; only rows of those blocks need a look one by one.

Where single ids must be looked up, words of 64 neighbouring ids are used instead, each with one bit per
id in a long.  A table of words is small enough to broadcast for tens of millions of ids.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantmetrics.operators.keys import bounded_broadcasts
from plantmetrics.session import ensure_checkpoint_dir

BLOCK = "id_block"
WORD = "id_word"
# Words that may be broadcast: some 100 MB at most.
WORD_LIMIT = 2_000_000


def word_of(column: str) -> Column:
    """Number of the word that an id lies in."""
    return F.shiftright(column, 6).alias(WORD)


def bit_of(column: str) -> Column:
    """The bit of an id within its word."""
    return F.expr(f"shiftleft(1L, cast({column} & 63 as int))")


def has_bit(bits: Column, column: str) -> Column:
    return bits.bitwiseAND(bit_of(column)) != 0


def _ids_found(ids: Column) -> Column:
    """Number of distinct ids within one block; nulls don't count."""
    return F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(ids)))


def _tagged(ids: dict[str, DataFrame]) -> DataFrame:
    """The ids of several one-column frames as ``log``, ``id`` and :data:`BLOCK`."""
    rows = reduce(DataFrame.union, [df.select(F.lit(log), F.col(df.columns[0]).cast("long")) for log, df in ids.items()])
    return rows.toDF("log", "id").withColumn(BLOCK, F.bitmap_bucket_number("id"))


def _per_log(found: DataFrame, logs: list[str]) -> dict[str, DataFrame]:
    """Blocks of each log, small enough to broadcast or else left to a shuffle join."""
    ensure_checkpoint_dir(found.sparkSession)
    stored = found.select("log", BLOCK).checkpoint()
    return dict(zip(logs, bounded_broadcasts([stored.where(F.col("log") == log).select(BLOCK) for log in logs])))


def count_ids(ids: DataFrame) -> int:
    """Distinct non-null ids of a one-column frame."""
    blocks = _tagged({"": ids}).groupBy(BLOCK).agg(_ids_found(F.col("id")).alias("n"))
    return blocks.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def blocks_of(ids: DataFrame) -> DataFrame:
    """The blocks that the ids of a one-column frame lie in."""
    return _per_log(_tagged({"": ids}).select("log", BLOCK).distinct(), [""])[""]


def blocks_with_repeats(ids: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Per log, the blocks with more rows than distinct ids; rows without an id form a block of their own."""
    found = _tagged(ids).groupBy("log", BLOCK).agg(F.count(F.lit(1)).alias("row_count"), _ids_found(F.col("id")).alias("n"))
    return _per_log(found.where(F.col("row_count") > F.col("n")), list(ids))


def blocks_with_unmatched(children: dict[str, DataFrame], parent: DataFrame) -> dict[str, DataFrame]:
    """Per child log, the blocks where it names an id that ``parent`` lacks; null ids match everything."""

    def ids_of(*logs: str) -> Column:
        return _ids_found(F.when(F.col("log").isin(*logs), F.col("id")))

    # A child adds ids to its parent's set exactly where some of its ids are missing there.
    blocks = _tagged({"": parent} | children).groupBy(BLOCK).agg(
        ids_of("").alias("known"), F.array(*(F.struct(F.lit(log).alias("log"), ids_of("", log).alias("n")) for log in children)).alias("named"))
    found = blocks.select(BLOCK, "known", F.inline("named")).where(F.col("n") > F.col("known"))
    return _per_log(found, list(children))


def in_blocks(df: DataFrame, column: str, blocks: DataFrame) -> DataFrame:
    """Rows whose ``column`` lies in one of ``blocks``."""
    return df.join(blocks, F.bitmap_bucket_number(df[column]).eqNullSafe(blocks[BLOCK]), "left_semi")
