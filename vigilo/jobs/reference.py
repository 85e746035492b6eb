"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``sql/<job>.sql`` file holds the final SELECT of one job; the shared prelude
``sql/current_slim_tables.sql`` restates current versions and slim tables with window
functions. The statements are written for DuckDB over views named like the raw tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDE = "current_slim_tables"


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != PRELUDE)


def statement(name: str) -> str:
    """The complete reference statement of one job."""
    prelude = (SQL_DIR / f"{PRELUDE}.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text().lstrip()
    if body.upper().startswith("WITH "):
        # The job's own CTEs continue the prelude's WITH list.
        body = "," + body[len("WITH"):]
    return f"{prelude}\n{body}"
