"""Reference SQL of the queries whose results plain SQL can state, one ``.sql`` file each.

The files sit in ``sql/`` beside the jobs and are written for DuckDB over the input tables
registered as views under their own names. They are brute-force statements of what a
job computes (range joins as nested loops, kNN by scoring every pair), used as tests.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
