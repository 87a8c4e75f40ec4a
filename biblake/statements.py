"""Reference SQL statements for validating query results against DuckDB.

Each is stored in the ``sql`` directory of its query's package and is written for clarity, not for
scale. A statement can include another with a ``{{name}}`` placeholder.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with the given name exists."""
    return name in _SQL_FILES


def statement(name: str) -> str:
    """Return the fully expanded DuckDB statement, which queries views named after the tables."""
    return expand_sql(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_sql(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder in ``sql`` with the named statement."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: statement(match[1]), sql)
