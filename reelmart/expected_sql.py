"""Independent reference implementations in DuckDB SQL that define each query's expected result.

The SQL files live in the `sql` directory of the package that defines the query. A statement can include another as a
subquery with a `${name}` placeholder.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_PATHS = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_expected_sql(name: str) -> bool:
    """Return whether the query has reference SQL. Approximate queries and ML models have no SQL equivalent."""
    return name in _SQL_PATHS


def load_expected_sql(name: str) -> str:
    """Load the named SQL statement with its subqueries inlined. It expects views named after the input tables."""
    sql = _SQL_PATHS[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_expected_sql(match[1])})", sql
    )
