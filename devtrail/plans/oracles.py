"""Expected-result SQL for DuckDB, one file per job in ``plans/sql``.

Each file states, over views named like the landed tables, what a job
returns.  Tests run both and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_expected_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


ORACLE_SQL: dict[str, str] = load_expected_sql()
