"""Naive DuckDB SQL reference implementations of selected reports, used to verify results in tests."""

from collections.abc import Callable
from importlib.resources import files

from shelfrank.llm import queries


def load_sql_definitions() -> dict[Callable, str]:
    """Load the reference SQL for each report that has a file of the same name in the `sql` directory."""
    sql_files = (files("shelfrank.llm") / "sql").iterdir()
    return {
        getattr(queries, file.name.removesuffix(".sql")): file.read_text("utf-8")
        for file in sql_files
    }
