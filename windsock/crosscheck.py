"""Build the DuckDB reference SQL that tests use to cross-check query results.

Each query's reference SQL is `sql/NAME.sql` in its package. The files in `feeds/sql` are shared
CTEs, such as the valid messages of a topic, which any statement can reference by name.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib.resources import files
from pathlib import Path


def build_query_sql(query: Callable) -> str | None:
    """Return the full reference SQL for a `queries` module function, or None if it has none."""
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not sql_path.is_file():
        return None
    sql = sql_path.read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{cte_sql})"
        for name, cte_sql in _resolve_shared_ctes(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_shared_ctes(sql: str) -> dict[str, str]:
    """Recursively resolve the shared CTEs referenced by `sql`, in dependency order."""
    ctes = {}
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        cte_path = files("windsock.feeds") / "sql" / f"{name}.sql"
        if cte_path.is_file():
            cte_sql = cte_path.read_text(encoding="utf-8")
            ctes |= _resolve_shared_ctes(cte_sql) | {name: cte_sql}
    return ctes
