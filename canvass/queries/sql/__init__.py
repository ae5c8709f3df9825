"""What the queries compute, stated the naive way in DuckDB SQL. Tests compare the two.

Each ``<name>.sql`` holds one ``SELECT`` over the input tables. It may also read from another
file's result, by that file's name.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from importlib import resources


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in resources.files(__name__).iterdir()
        if entry.name.endswith(".sql")
    }


def names() -> list[str]:
    return sorted(_load_sql_files())


def _resolve_dependencies(name: str) -> dict[str, list[str]]:
    """The files that a file reads from, directly or not, each with its own inputs."""
    read = sorted(
        set(re.findall(r"\b(?:FROM|JOIN) (\w+)", _load_sql_files()[name]))
        & set(_load_sql_files())
    )
    return {name: read} | {
        key: value
        for other in read
        for key, value in _resolve_dependencies(other).items()
    }


def build_statement(name: str) -> str:
    """A complete statement for the named result, with all that it reads as common tables."""
    order = TopologicalSorter(_resolve_dependencies(name)).static_order()
    tables = ",\n".join(
        f"{part} AS MATERIALIZED (\n{_load_sql_files()[part]})" for part in order
    )
    return f"WITH {tables}\nSELECT * FROM {name}"
