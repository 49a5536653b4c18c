"""Reference SQL for queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file computes, in standard SQL over the source tables registered as
views under their own names, the same rows its Spark plan computes for the whole order book.
The test suite runs them in an embedded SQL engine and compares results row for row.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text stored for query ``name``."""
    return resources.files("ledgerlens.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
