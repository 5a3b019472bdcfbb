"""Reference SQL for the reports, written for DuckDB over the export tables.

Each ``sql/<name>.sql`` file states, in plain SQL over the raw export tables
(registered as views under their table names), what the query of the same
name returns. The tests run both and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Reference SQL text by query name."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
