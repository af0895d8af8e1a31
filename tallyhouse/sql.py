"""Reference DuckDB queries that define each job's expected output. They are not designed to scale.

The queries live next to the jobs, one file per result, and the tests compare their outputs. They read
the source tables as views. A first line of `-- uses: a, b` declares dependencies on other queries.
"""

from __future__ import annotations

import functools
import re
from pathlib import Path


@functools.cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    return name in _files()


def statement(name: str) -> str:
    """Return the named SQL statement with its dependencies prepended as CTEs."""
    query = _files()[name].read_text(encoding="utf-8")
    uses_match = re.match(r"-- uses: (.+)", query)
    if not uses_match:
        return query
    ctes = ",\n".join(
        f"{dependency} AS (\n{statement(dependency)})"
        for dependency in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})\n"
