"""Loader for the DuckDB reference SQL stored alongside the queries."""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_duckdb_sql(name: str, *extra_dirs: Path) -> str:
    """Return the SQL in ``<name>.sql``, ready to run against views named after the input tables.

    A file declares dependencies on other SQL files in a ``-- uses: a, b`` comment. These are
    resolved recursively and prepended as common table expressions (CTEs).
    """
    search_dirs = (Path(__file__).parent, *extra_dirs)
    paths = {
        path.stem: path
        for directory in search_dirs
        for path in directory.rglob("*.sql")
    }
    statements: dict[str, str] = {}

    def load_with_dependencies(cte_name: str) -> None:
        if cte_name not in statements:
            sql = paths[cte_name].read_text(encoding="utf-8")
            for dependencies in _USES_PATTERN.findall(sql):
                for dependency in dependencies.split(", "):
                    load_with_dependencies(dependency)
            statements[cte_name] = sql

    load_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
