"""Jobs: each takes ``(spark, root)`` and returns a DataFrame over the tables in ``root``.

Reference SQL for a job, where SQL can state its result, is a top-level constant
in the ``*_sql`` module beside the job's module; :func:`reference_sql` finds it
by job name.
"""

from __future__ import annotations

import importlib

SQL_MODULES = ("fleet_sql", "geo_sql", "driving_sql")


def _registry() -> dict[str, str]:
    out: dict[str, str] = {}
    for mod in SQL_MODULES:
        out.update(importlib.import_module(f"fleetlens.plans.{mod}").BY_JOB)
    return out


def reference_sql(name: str) -> str:
    """SQL (DuckDB dialect, tables as views under their names) stating a job's result."""
    return _registry()[name]


def reference_sql_names() -> list[str]:
    return sorted(_registry())
