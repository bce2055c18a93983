"""Independent DuckDB formulations of the queries, used as test oracles.

Each ``<query>.sql`` file states what the query of the same name returns, written
directly in SQL over the raw tables (registered as views under their own names).
Shared stages are kept in ``_stages.sql`` as a chain of common table expressions
and prefixed to each query that needs them.
"""

from __future__ import annotations

from importlib import resources

_HERE = resources.files(__name__)


def _read(name: str) -> str:
    return (_HERE / name).read_text(encoding="utf-8")


def reference_sql(query: str) -> str:
    body = _read(f"{query}.sql")
    if body.lstrip().upper().startswith("WITH"):
        return body
    return _read("_stages.sql") + "\n" + body


def all_reference_sql() -> dict[str, str]:
    return {
        p.name[:-4]: reference_sql(p.name[:-4])
        for p in _HERE.iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    }
