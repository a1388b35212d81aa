"""DuckDB reference SQL for the jobs, kept beside them as a second, independent statement of what they return.

Each query file continues the WITH list of ``admitted_staging.sql``, which
states admitted staging and the three facts over the raw tables, registered
as views under their table names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
PRELUDE = "admitted_staging"


def reference_sql(name: str) -> str:
    """The full DuckDB query for job ``name``."""
    body = (SQL_DIR / f"{name}.sql").read_text()
    prelude = (SQL_DIR / f"{PRELUDE}.sql").read_text()
    return prelude + "\n" + body


def reference_names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != PRELUDE)
