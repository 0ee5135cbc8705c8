"""Naive DuckDB SQL reference implementations that the tests compare job results against.

Each file in the `sql` folders next to the jobs defines one relation over the input tables, with default
settings. A `-- uses: a, b` line declares its dependencies on other relations, and a `-- include: c` line
is replaced with a shared SQL fragment. No job runs this SQL.
"""

import re
from functools import cache
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_INCLUDE_PATTERN = re.compile(r"^-- include: (\w+)$", re.MULTILINE)


@cache
def _files() -> dict[str, str]:
    folders = (
        files("shelfrank") / package / "sql" for package in ("plans", "streaming")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for folder in folders
        for file in folder.iterdir()
    }


def _load_sql(name: str) -> str:
    return _INCLUDE_PATTERN.sub(lambda match: _load_sql(match[1]), _files()[name])


def resolve_relations(name: str) -> dict[str, str]:
    """Return the queries for the named relation and its transitive dependencies, in topological order."""
    queries = {}
    for dependencies in _USES_PATTERN.findall(_load_sql(name)):
        for dependency in dependencies.split(", "):
            queries |= resolve_relations(dependency)
    return queries | {name: _load_sql(name)}


def has_definition(name: str) -> bool:
    """Return whether the named job has a reference SQL definition."""
    return name in _files()


def build_definition_query(name: str) -> str:
    """Build a self-contained query for the named relation, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{relation} AS MATERIALIZED (\n{query})"
        for relation, query in resolve_relations(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
