"""Runnable jobs over a folder of source tables.

Beside the job modules, ``<name>.sql`` files state in DuckDB SQL what several jobs return,
over the source tables registered as views under their own names. The test suite runs both
and compares them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def expected_sql(name: str) -> str | None:
    """The SQL statement of a job's expected result, if one exists."""
    path = SQL_DIR / f"{name}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
