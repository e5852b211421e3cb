"""Load the DuckDB reference SQL that defines a query's expected result."""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def has_expected_sql(name: str) -> bool:
    """Return whether `sql/<name>.sql` exists."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_expected_sql(name: str) -> str:
    """Read `sql/<name>.sql`, recursively expanding each `{{other}}` include as a subquery."""
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_expected_sql(match[1])})", template
    )
