"""Reference SQL of the deterministic jobs.

Each ``sql/<job>.sql`` file states, in plain SQL over the raw tables (as views
named like the tables), what the job of the same name returns.  Tests run the
SQL in DuckDB and compare it with the job's rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """{job name: SQL text} for every job that has reference SQL."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
