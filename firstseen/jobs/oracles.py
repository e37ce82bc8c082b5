"""DuckDB statements of what the fully determined jobs return.

Each `sql/<job>.sql` file states, over the input tables registered as views
under their own names, the rows its job must return. They are independent
restatements used to test the Spark jobs, not code the jobs run.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL of its expected result."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
