"""Reference DuckDB SQL for the exact queries, run against the tables of a data folder.

The statements favour readability over performance: they use global windows and all-pairs joins freely. The tests
compare each query with its reference statement. A file may depend on others, which it declares in lines such as
``-- uses: normalise_responses``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for a query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in _resolve_ctes(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_ctes(name: str) -> dict[str, str]:
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    for dependency in " ".join(_USES_PATTERN.findall(sql)).split():
        ctes |= _resolve_ctes(dependency)
    return ctes | {name: sql}
