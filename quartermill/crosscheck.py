"""Independent DuckDB reference SQL for cross-checking query results on the same input tables.

Each query's SQL file is stored next to its module and named after the query function. It may reference
the shared CTEs in ``crosscheck.sql``, such as ``clean_rows``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_CTE_PATTERN = re.compile(r"^(\w+) AS \($.*?^\)", re.MULTILINE | re.DOTALL)


def build_duckdb_sql(query: Callable) -> str | None:
    """Return a self-contained SQL statement for the query, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    if not path.exists():
        return None
    statement = path.read_text()
    required_ctes = []
    # A CTE only references earlier ones, so a single reverse pass resolves all dependencies.
    for cte_match in reversed(
        list(_CTE_PATTERN.finditer(Path(__file__).with_suffix(".sql").read_text()))
    ):
        if any(
            re.search(rf"\b{cte_match[1]}\b", sql)
            for sql in [statement, *required_ctes]
        ):
            required_ctes.insert(0, cte_match[0])
    cte_sql = ",\n".join(required_ctes)
    return (
        f"WITH {cte_sql}\nSELECT * FROM (\n{statement})" if required_ctes else statement
    )
