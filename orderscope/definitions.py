"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each lives in an `sql` directory next to the code it describes and reads the source tables by name.
They are written for readability on a single machine; tests compare the Spark jobs to their results.
"""

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


@cache
def _load_statements() -> dict[str, str]:
    files = sorted(Path(__file__).parent.glob("**/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's transitive `-- uses:` dependencies in topological order."""
    dependencies = []
    for line in _load_statements()[name].splitlines():
        if line.startswith(_USES_DIRECTIVE):
            for dep in line.removeprefix(_USES_DIRECTIVE).replace(",", " ").split():
                dependencies += [*_resolve_dependencies(dep), dep]
    return list(dict.fromkeys(dependencies))


def list_definition_names() -> list[str]:
    return list(_load_statements())


def build_definition_sql(name: str) -> str:
    """Build a self-contained query with its dependencies inlined as common table expressions."""
    statements = _load_statements()
    ctes = ",\n".join(
        f"{dep} AS (\n{statements[dep]})" for dep in _resolve_dependencies(name)
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{statements[name]})"
        if ctes
        else statements[name]
    )
