"""Independent reference implementations of the queries in plain DuckDB SQL.

There is one file per query, plus a few for shared steps. Each file reads the input tables through views of
the same name, and can include another file as a subquery with `$name`.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE_PATTERN = re.compile(r"\$([a-z_]+)")


def names() -> list[str]:
    """Return the sorted names of the available SQL statements."""
    files = resources.files(__name__).iterdir()
    return sorted(
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load the named SQL statement and expand its includes."""
    return expand_includes(
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_includes(sql: str) -> str:
    """Recursively replace each `$name` include with the named statement as a subquery."""
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_statement(match[1])})", sql)
