"""Jobs that read landed tables, compose operators and write outputs.

``sql/`` holds DuckDB statements that state, in plain SQL over the same
tables, what several jobs compute; the test suite compares each job with
its statement.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """Text of the reference statement ``sql/{name}.sql``."""
    return (SQL_DIR / f"{name}.sql").read_text()
