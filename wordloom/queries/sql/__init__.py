"""DuckDB SQL reference implementations of the exact queries, used to cross-check the Spark plans.

Each ``<query>.sql`` reads the input tables as views of the same name. It may use the common table
expressions in ``shared.sql`` and define its own.
"""

from __future__ import annotations

from importlib.resources import files

_SHARED = "shared"


def load_statements() -> dict[str, str]:
    """Return the complete SQL statement for each query that has one, keyed by query name."""
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    }
    shared_ctes = sql_by_name.pop(_SHARED)
    return {
        name: f"{shared_ctes}SELECT * FROM (\n{sql_by_name[name]})"
        for name in sorted(sql_by_name)
    }
