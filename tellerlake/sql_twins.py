"""Reference implementations of the queries in DuckDB SQL, written against an archive's tables.

The SQL favours clear correctness over performance. Each file is named after its query and lives in the adjacent
``sql`` folder. A ``-- uses: a, b`` header line makes other SQL files available to it as CTEs.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_equivalent_sql(query: Callable) -> str | None:
    """Return the query's SQL equivalent as a self-contained statement, or None if it has none."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return (
        prepend_dependency_ctes(path.read_text(encoding="utf-8"))
        if path.exists()
        else None
    )


def prepend_dependency_ctes(statement: str) -> str:
    """Prepend the direct and transitive dependencies of ``statement`` as common table expressions."""
    sql_files = {path.stem: path for path in _PACKAGE_DIR.glob("*/sql/*.sql")}
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in ", ".join(_USES_PATTERN.findall(sql)).split(", "):
            if name and name not in ctes:
                definition = sql_files[name].read_text(encoding="utf-8")
                collect_dependencies(definition)
                ctes[name] = definition

    collect_dependencies(statement)
    definitions = ",\n".join(
        f"{name} AS (\n{definition})" for name, definition in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{statement}\n)" if ctes else statement
