"""Deliveries to the stored staging logs, with the key and reference checks of a database."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantmetrics.operators.admission import collapse_copies, passes_rules
from plantmetrics.operators.id_blocks import blocks_of, count_ids, in_blocks
from plantmetrics.operators.keys import bounded_broadcast
from plantmetrics.session import ensure_checkpoint_dir
from plantmetrics.sources.schemas import LOG_IDS, SCHEMAS, STAGING_LOGS
from plantmetrics.sources.tables import Staging

OUTCOMES = ("known", "broken", "orphan", "appended")


def stored_log(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(f"{root}/{table}")


def append_delivery(spark: SparkSession, root: str, delivery: Staging) -> DataFrame:
    """Append the rows of ``delivery`` that the logs under ``root`` can take.

    Each delivered id gets the first outcome that fits: known (its log holds the id already), broken
    (the row breaks a rule of its log), orphan (its shift is neither stored nor appended here), or
    appended.  Copies count once.  Stored files never change, and a delivery sent again, whole or
    after it was cut off between two logs, adds only what is still missing.

    Returns one row per log: ``table_name``, ``delivered_ids``, one count per outcome and
    ``stored_after``, the number of ids the log then holds.
    """
    ensure_checkpoint_dir(spark)
    counts = []
    # Shifts come first, so that their children find them.
    for table in STAGING_LOGS:
        key, columns = LOG_IDS[table], SCHEMAS[table].names
        # Of the stored log only ids are read, and only those near delivered ones are shuffled.
        stored = in_blocks(stored_log(spark, root, table).select(key), key, blocks_of(delivery.get(table).select(key)))
        known = stored.distinct().withColumn("is_known", F.lit(True))
        rows = collapse_copies(delivery.get(table).select(*columns), table).join(known, key, "left")
        outcome = F.when(F.col("is_known"), "known").when(~passes_rules(table), "broken")
        if table != "shift_log":
            # Each shift is looked up once, however many rows name it.
            named = delivery.get(table).select("shift_log_id").distinct()
            shifts = in_blocks(stored_log(spark, root, "shift_log").select("shift_log_id"), "shift_log_id", blocks_of(named))
            missing = named.join(shifts, "shift_log_id", "left_anti")
            rows = rows.join(bounded_broadcast(missing.withColumn("is_orphan", F.lit(True)).checkpoint()), "shift_log_id", "left")
            outcome = outcome.when(F.col("is_orphan"), "orphan")
        # Fixed before the append, so that the log's new rows can't change the outcome.
        judged = rows.select(*columns, outcome.otherwise("appended").alias("outcome")).checkpoint()
        judged.where("outcome = 'appended'").select(*columns).write.mode("append").parquet(f"{root}/{table}")
        per = [F.count_if(F.col("outcome") == o).alias(f"{o}_ids") for o in OUTCOMES]
        after = count_ids(stored_log(spark, root, table).select(key))
        counts.append(judged.agg(F.count(F.lit(1)).alias("delivered_ids"), *per).select(
            F.lit(table).alias("table_name"), "delivered_ids", *(f"{o}_ids" for o in OUTCOMES), F.lit(after).cast("long").alias("stored_after")))
    return reduce(DataFrame.unionByName, counts)
