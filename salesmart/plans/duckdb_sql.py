"""DuckDB statements that state what the star and its reports return.

Each ``sql/<name>.sql`` holds the final SELECT of one query; ``star.sql``
holds the silver star as common table expressions over the raw feeds. The
tests run these on DuckDB over the same feeds and compare with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def available() -> list[str]:
    """Names of the queries that have a DuckDB statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "star")


def duckdb_query(name: str) -> str:
    """The full DuckDB statement for ``name``: the star CTEs, then its SELECT."""
    star = (SQL_DIR / "star.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text()
    return "WITH " + star.strip() + "\n" + body.strip()
