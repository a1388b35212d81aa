"""Surrogate keys and bounded broadcasts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantmetrics.session import ensure_checkpoint_dir

# Rows a side may have to be shipped to every task as a broadcast.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast hint for ``df`` only after checking it has at most ``limit`` rows.

    The check reads at most ``limit + 1`` rows.  Beyond the limit the frame is
    returned unchanged and the join is planned as a shuffle join (adaptive
    execution may still convert it once real sizes are known).
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def bounded_broadcasts(frames: list[DataFrame], bounds: list[DataFrame] | None = None,
                       limit: int = BROADCAST_ROW_LIMIT) -> list[DataFrame]:
    """:func:`bounded_broadcast` for several frames, checked together in one job.

    ``bounds[i]`` may be a cheaper frame with at least as many rows as
    ``frames[i]`` (a raw feed before its ``distinct``); each is read for at most
    ``limit + 1`` rows, and only one count per frame reaches the driver.
    """
    probes = bounds or frames
    probe = reduce(DataFrame.unionByName, [
        df.limit(limit + 1).select(F.lit(i).alias("_frame")) for i, df in enumerate(probes)])
    sizes = {r["_frame"]: r["count"] for r in probe.groupBy("_frame").count().collect()}
    return [F.broadcast(df) if sizes.get(i, 0) <= limit else df for i, df in enumerate(frames)]


def dense_keys(df: DataFrame, key: str, above: int = 0) -> DataFrame:
    """Add ``key``: distinct integers ``above + 1 .. above + n`` to the rows of ``df``.

    The frame is checkpointed first so its partitions are fixed; then each row's
    position is its partition's offset (a prefix sum over one count per
    partition, a table bounded by the partition count) plus its index within
    the partition.  No row moves between tasks and no global sort runs.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    stable = df.checkpoint(eager=True)
    mid = F.monotonically_increasing_id()
    tagged = stable.withColumn("_mid", mid).withColumn(
        "_part", F.shiftright("_mid", 33)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_offset")
    keyed = tagged.join(F.broadcast(offsets), "_part")
    return keyed.withColumn(
        key, (F.lit(above) + F.col("_offset") + F.col("_local") + F.lit(1)).cast("int")
    ).drop("_mid", "_part", "_local", "_offset")


def assign_keys(new_rows: DataFrame, existing: DataFrame | None, key: str) -> DataFrame:
    """Keys for ``new_rows`` above the largest key of ``existing``; existing keys never change."""
    top = 0
    if existing is not None:
        top = existing.agg(F.max(key)).first()[0] or 0
    return dense_keys(new_rows, key, int(top))
