"""Reference DuckDB SQL queries that define the expected output of each job.

Each package stores its queries in its `sql` directory. They read the landed tables as views, are
not optimized for scale, and serve as an independent check of the Spark code. A first line of the
form `-- uses: a, b` declares a query's dependencies.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_query_names() -> list[str]:
    """List the jobs and shared steps that have a reference query."""
    return sorted(_SQL_FILES)


def load_query(name: str) -> str:
    """Return a self-contained query for `name`, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        uses_match = re.match(r"-- uses: (.*)", sql)
        for dependency in uses_match[1].split(", ") if uses_match else []:
            add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
