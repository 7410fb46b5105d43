"""Reference SQL for queries whose result SQL can state.

Each ``<query>.sql`` file computes the same rows as the Spark query of that
name, written independently over the stored tables registered as views under
their own names.  The tests run them with DuckDB and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def sql_text(name: str) -> str:
    """The reference SQL of one query, by query name."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
