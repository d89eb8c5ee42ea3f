"""Reference SQL for the queries, used to validate the Spark jobs on small datasets.

Each package stores its statements in a ``sql`` folder. They use the DuckDB dialect and read views
named after the extracts. A statement declares its dependencies in a ``-- needs:`` comment.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_DEPENDENCY_PATTERN = re.compile(r"^-- needs: (.*)$", re.MULTILINE)

STATEMENT_NAMES = frozenset(_SQL_FILES)


def load_statement(name: str) -> str:
    """Load the statement ``name`` and its dependencies as a single runnable query."""
    return compose_query(_SQL_FILES[name].read_text(encoding="utf-8"))


def compose_query(sql: str) -> str:
    """Return ``sql`` with its dependencies prepended as common table expressions."""
    dependencies = _resolve_dependencies(sql, {})
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


def _resolve_dependencies(sql: str, resolved: dict[str, str]) -> dict[str, str]:
    for name in re.findall(r"\w+", " ".join(_DEPENDENCY_PATTERN.findall(sql))):
        if name not in resolved:
            cte_sql = _SQL_FILES[name].read_text(encoding="utf-8")
            _resolve_dependencies(cte_sql, resolved)
            resolved[name] = cte_sql
    return resolved
