"""The optional TOML file that holds what stays the same from run to run. `config.example.toml` shows it."""

import os
import re
import tomllib
from dataclasses import dataclass, field, fields
from pathlib import Path

from shelfrank.sources.tables import TableSource


@dataclass(frozen=True)
class Config:
    """Default input and output directories, per-table source overrides, job settings and Spark settings."""

    input: str | None = None
    output: str | None = None
    tables: dict[str, TableSource] = field(default_factory=dict)
    params: dict = field(default_factory=dict)
    training: dict = field(default_factory=dict)
    spark: dict = field(default_factory=dict)


def _get_env_value(match: re.Match) -> str:
    if match[1] not in os.environ:
        raise ValueError(f"the configuration needs the environment variable {match[1]}")
    return os.environ[match[1]]


def _expand_env_vars(value):
    if isinstance(value, dict):
        return {
            key: _expand_env_vars(nested_value) for key, nested_value in value.items()
        }
    return (
        re.sub(r"\$\{(\w+)}", _get_env_value, value)
        if isinstance(value, str)
        else value
    )


def load_config(path: str) -> Config:
    """Load a config file, expanding `${NAME}` from the environment so that secrets can stay out of the file."""
    raw_config = _expand_env_vars(tomllib.loads(Path(path).read_text("utf-8")))
    if unknown_keys := sorted(
        set(raw_config) - {setting.name for setting in fields(Config)}
    ):
        raise ValueError(f"unknown entries in {path}: {unknown_keys}")
    tables = {
        name: TableSource(**table)
        for name, table in raw_config.pop("tables", {}).items()
    }
    return Config(tables=tables, **raw_config)
