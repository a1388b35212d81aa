"""Declared schemas of the staging logs and master feeds.

Reads always apply these schemas, so a file with a missing column fails fast
and a wider file is pruned to what the warehouse uses.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


SHIFT_LOG = _schema(
    ("shift_log_id", LongType()),
    ("shift_date", DateType()),
    ("shift_type", StringType()),
    ("machine_code", StringType()),
    ("shift_start_time", TimestampType()),
    ("shift_end_time", TimestampType()),
    ("operator_id", StringType()),
    ("created_at", TimestampType()),
)

DOWNTIME_EVENTS = _schema(
    ("downtime_event_id", LongType()),
    ("shift_log_id", LongType()),
    ("start_time", TimestampType()),
    ("end_time", TimestampType()),
    ("is_planned", BooleanType()),
    ("downtime_reason_code", StringType()),
    ("remarks", StringType()),
    ("created_at", TimestampType()),
)

PRODUCTION_LOG = _schema(
    ("production_log_id", LongType()),
    ("shift_log_id", LongType()),
    ("product_code", StringType()),
    ("ideal_cycle_time_sec", DecimalType(8, 2)),
    ("cavities", IntegerType()),
    ("total_strokes", IntegerType()),
    ("start_time", TimestampType()),
    ("end_time", TimestampType()),
    ("created_at", TimestampType()),
)

QUALITY_LOG = _schema(
    ("quality_log_id", LongType()),
    ("shift_log_id", LongType()),
    ("product_code", StringType()),
    ("good_pieces", IntegerType()),
    ("scrap_pieces", IntegerType()),
    ("scrap_reason_code", StringType()),
    ("created_at", TimestampType()),
)

MACHINE_MASTER = _schema(
    ("machine_code", StringType()),
    ("machine_name", StringType()),
    ("line_name", StringType()),
    ("workshop_name", StringType()),
    ("plant_name", StringType()),
    ("is_active", BooleanType()),
    ("registered_at", TimestampType()),
)

PRODUCT_MASTER = _schema(
    ("product_code", StringType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("customer_name", StringType()),
    ("default_cavities", IntegerType()),
    ("ideal_cycle_time_sec", DecimalType(8, 2)),
    ("listed_at", TimestampType()),
)

DOWNTIME_REASONS = _schema(
    ("reason_code", StringType()),
    ("reason_name", StringType()),
    ("category", StringType()),
    ("is_planned", BooleanType()),
    ("listed_at", TimestampType()),
)

SCRAP_REASONS = _schema(
    ("scrap_reason_code", StringType()),
    ("scrap_reason_name", StringType()),
    ("category", StringType()),
    ("listed_at", TimestampType()),
)

MACHINE_GROUPS = _schema(
    ("machine_code", StringType()),
    ("tier_name", StringType()),
)

STAGING_LOGS = ("shift_log", "downtime_events", "production_log", "quality_log")

SCHEMAS: dict[str, StructType] = {
    "shift_log": SHIFT_LOG,
    "downtime_events": DOWNTIME_EVENTS,
    "production_log": PRODUCTION_LOG,
    "quality_log": QUALITY_LOG,
    "machine_master": MACHINE_MASTER,
    "product_master": PRODUCT_MASTER,
    "downtime_reasons": DOWNTIME_REASONS,
    "scrap_reasons": SCRAP_REASONS,
    "machine_groups": MACHINE_GROUPS,
}

# Primary key of each staging log; copies of a row share it.
LOG_IDS = {
    "shift_log": "shift_log_id",
    "downtime_events": "downtime_event_id",
    "production_log": "production_log_id",
    "quality_log": "quality_log_id",
}

# Columns a staging row must carry.  A null in any of them refuses the row.
REQUIRED = {
    "shift_log": (
        "shift_log_id", "shift_date", "shift_type", "machine_code",
        "shift_start_time", "shift_end_time",
    ),
    "downtime_events": (
        "downtime_event_id", "shift_log_id", "start_time", "end_time",
        "is_planned", "downtime_reason_code",
    ),
    "production_log": (
        "production_log_id", "shift_log_id", "product_code", "ideal_cycle_time_sec",
        "cavities", "total_strokes", "start_time", "end_time",
    ),
    "quality_log": (
        "quality_log_id", "shift_log_id", "product_code", "good_pieces", "scrap_pieces",
    ),
}

# The three shift types of the plant's shift pattern.
SHIFT_TYPES = ("SHIFT_1", "SHIFT_2", "SHIFT_3")
