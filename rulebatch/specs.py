"""Reference SQL for validating query results in DuckDB.

Each ``.sql`` file is named after its query and stored next to the implementation. It reads the
extracts as views. An optional first line, ``-- uses: a, b``, lists the SQL files it depends on.
"""

from pathlib import Path

_USES_PREFIX = "-- uses:"
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql(name: str) -> bool:
    """Return whether the query has reference SQL. Estimates and models do not."""
    return name in _SQL_FILES


def sql_for(name: str) -> str:
    """Return the reference SQL for the named query, with its dependencies inlined."""
    return with_dependencies(_SQL_FILES[name].read_text(encoding="utf-8"))


def with_dependencies(statement: str) -> str:
    """Prepend a statement's dependencies as common table expressions (CTEs)."""
    header, _, body = statement.partition("\n")
    if not header.startswith(_USES_PREFIX):
        return statement
    dependencies = [
        name.strip() for name in header.removeprefix(_USES_PREFIX).split(",")
    ]
    ctes = ",\n".join(f"{name} AS (\n{sql_for(name)})" for name in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{body})\n"
