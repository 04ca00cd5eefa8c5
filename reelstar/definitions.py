"""Reference implementations of the jobs in plain DuckDB SQL.

Each `sql/<name>.sql` next to a job's code is a single SELECT over the input tables and other SQL
definitions. Tests compare job output against these queries; the jobs never run them.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

SQL_DEFINITIONS = {
    path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")
}
_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def build_query(name: str) -> str:
    """Build a single query for the named definition, including its dependencies as CTEs."""
    queries: dict[str, str] = {}
    deps: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        queries[current] = SQL_DEFINITIONS[current].read_text(encoding="utf-8")
        deps[current] = [
            dep
            for dep in _TABLE_NAME.findall(queries[current])
            if dep in SQL_DEFINITIONS
        ]
        pending += [dep for dep in deps[current] if dep not in queries]
    ctes = (
        f"{cte} AS (\n{queries[cte]})" for cte in TopologicalSorter(deps).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
