"""Reference implementations of the queries in plain DuckDB SQL.

These statements favor clarity over scalability, and the tests validate the Spark jobs against
them. Each is named after its job and lives in the ``sql`` directory next to it; this directory
holds the shared subqueries. In a statement, ``$name`` expands to the named statement as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.parent.rglob("*.sql")}


def has_reference_sql(name: str) -> bool:
    return name in _SQL_FILES


def load_reference_sql(name: str) -> str:
    """Return a self-contained SQL statement over views named after the input tables."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8").strip()
    return re.sub(
        r"\$([a-z_]+)", lambda match: f"(\n{load_reference_sql(match[1])}\n)", sql
    )
