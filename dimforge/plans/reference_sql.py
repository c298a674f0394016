"""Reference SQL kept beside the queries as ``<query name>.sql`` files.

Each file states, for DuckDB over the same tables registered as views under their
names, what its query returns; the tests compare the Spark query with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def load_reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


REFERENCE_SQL = load_reference_sql()
