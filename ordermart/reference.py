"""Reference SQL shipped beside the queries.

Some queries come with SQL (``<query>.sql`` beside the code) that states the
same result over the raw sources, for DuckDB or any engine that has the sources
as views under their names. The test suite compares each query with its SQL.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("ordermart.plans", "ordermart.streaming")


def _files():
    for package in PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                yield entry


def reference_sql(name: str) -> str:
    """Text of the reference SQL for query ``name``."""
    for entry in _files():
        if entry.name == f"{name}.sql":
            return entry.read_text(encoding="utf-8")
    raise KeyError(name)


def reference_sql_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(entry.name[: -len(".sql")] for entry in _files())
