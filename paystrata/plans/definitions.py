"""Reference SQL definitions of the jobs' outputs, in the DuckDB dialect.

Each ``<name>.sql`` file sits next to the job it describes and references the input tables by name. A
``-- uses: a, b`` directive makes the definitions ``a.sql`` and ``b.sql`` available to it as CTEs.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        part.strip()
        for line in _USES_PATTERN.findall(_load_statements()[name])
        for part in line.split(",")
    ]
    return list(
        dict.fromkeys(
            resolved
            for dep in direct_deps
            for resolved in (*_resolve_dependencies(dep), dep)
        )
    )


def has_definition(name: str) -> bool:
    return name in _load_statements()


def definition(name: str) -> str:
    """Return the SQL statement for ``name``, with its dependencies inlined as CTEs."""
    statements = _load_statements()
    ctes = ",\n".join(
        f"{dep} AS (\n{statements[dep]})" for dep in _resolve_dependencies(name)
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{statements[name]})"
        if ctes
        else statements[name]
    )
