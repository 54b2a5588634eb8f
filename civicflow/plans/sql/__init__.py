"""Reference SQL for queries whose result SQL can state exactly.

Each ``<query>.sql`` file computes the same rows as the Spark job of that
name, written independently in plain SQL (DuckDB dialect) over the tables
registered as views under their own names.  Tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all queries with reference SQL."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )
