"""DuckDB reference statements that define each query's expected result independently of Spark.

Each statement is a ``.sql`` file named after its query. A first line like ``-- uses: a, b as c`` declares
dependencies on other statements, which become available as CTEs under their own name or an alias.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses: "


def names() -> set[str]:
    """Return the names of all statements, including those only used as dependencies."""
    return set(_load_sql_files())


def build_statement(name: str) -> str:
    """Build a statement that needs only the input tables, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{alias} AS (\n{_load_sql_files()[dep]})"
        for alias, dep in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        file.stem: file.read_text(encoding="utf-8")
        for file in Path(__file__).parent.glob("*/*.sql")
    }


def _resolve_dependencies(reference: str) -> dict[str, str]:
    name, _, alias = reference.partition(" as ")
    first_line = _load_sql_files()[name].partition("\n")[0]
    dependencies: dict[str, str] = {}
    if first_line.startswith(_USES_PREFIX):
        for dep in first_line.removeprefix(_USES_PREFIX).split(", "):
            dependencies |= _resolve_dependencies(dep)
    return dependencies | {alias or name: name}
