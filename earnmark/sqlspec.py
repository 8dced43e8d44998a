"""Reference DuckDB SQL that specifies each job's expected output under default settings.

Statements live in the ``sql`` folder next to each job's code. A statement can include another with
``{{name}}``, or with ``{{name with part=other}}`` to override one of its dependencies.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?: with (\w+)=(\w+))?\}\}")


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def render_statement(name: str, overrides: Mapping[str, str] | None = None) -> str:
    """Render a statement with all includes expanded. It queries views named after the tables."""
    overrides = overrides or {}

    def expand_include(match: re.Match) -> str:
        included, dependency, replacement = match.groups()
        return f"(\n{render_statement(included, {**overrides, dependency: replacement} if dependency else overrides)})"

    return _INCLUDE_PATTERN.sub(
        expand_include,
        _SQL_FILES[overrides.get(name, name)].read_text(encoding="utf-8"),
    )
