"""DuckDB SQL that states what some queries return, kept beside the query code.

Each ``<query>.sql`` file in this folder computes, from the raw tables
registered under their own names, the rows the query of that name must
return. The test suite runs both and compares them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in available()}
