"""DuckDB SQL stating what each query returns, kept beside the queries as ``sql/<name>.sql``.

Run over the same parquet tables registered as views under their
table names, it must give the same rows as the Spark job.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def expected_sql() -> dict[str, str]:
    """Query name → SQL text, for every query that has one."""
    if not SQL_DIR.is_dir():
        return {}
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
