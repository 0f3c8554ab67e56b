"""Reference SQL of the reports, for checking them on another engine.

Each ``sql/<report>.sql`` file states, in DuckDB's dialect over the input
tables registered as views under their own names, what the report of the
same name returns.  The test-suite runs both and compares the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The reference SQL text of report ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all reports that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
