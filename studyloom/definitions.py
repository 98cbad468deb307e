"""Reference SQL definitions of the queries, in DuckDB's dialect.

``<package>/sql/<query>.sql`` defines a query's expected result over views named after the input
tables, without optimising for scale. The tests compare each query with its definition. A first line
such as ``-- uses: clean_accounts`` declares dependencies on other definitions.
"""

from functools import cache
from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


def has_definition(name: str) -> bool:
    """Return whether the query has a reference SQL definition."""
    return name in _files()


def definition(name: str) -> str:
    """Build a self-contained SQL statement for a query, with its dependencies as CTEs."""
    *dependencies, query_name = _resolve_dependencies(name)
    if not dependencies:
        return _read_sql(query_name)
    ctes = ",\n".join(f"{table} AS (\n{_read_sql(table)})" for table in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{_read_sql(query_name)})"


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order, then ``name`` itself."""
    first_line = _read_sql(name).partition("\n")[0]
    direct_deps = (
        first_line.removeprefix(_DEPENDENCY_PREFIX).split(",")
        if first_line.startswith(_DEPENDENCY_PREFIX)
        else []
    )
    all_deps = [
        table for dep in direct_deps for table in _resolve_dependencies(dep.strip())
    ]
    return list(dict.fromkeys([*all_deps, name]))


def _read_sql(name: str) -> str:
    return _files()[name].read_text(encoding="utf-8")


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
