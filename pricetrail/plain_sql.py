"""Load the plain SQL equivalent of a named query, which the tests run on DuckDB.

A query's SQL is in the file of the same name in the ``sql`` directory next to its module.
A ``{{package/name}}`` placeholder expands to another statement as a subquery.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def load_query_sql(query: Callable) -> str | None:
    """Return the expanded SQL for ``query``, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return _expand_sql_template(path) if path.exists() else None


def _expand_sql_template(path: Path) -> str:
    def render_subquery(match: re.Match) -> str:
        relative_path = Path(match[1], "sql", f"{match[2]}.sql")
        sibling_path = path.parents[2] / relative_path
        return f"(\n{_expand_sql_template(sibling_path if sibling_path.exists() else _SQL_DIR / relative_path)})"

    return re.sub(
        r"\{\{(\w+)/(\w+)\}\}", render_subquery, path.read_text(encoding="utf-8")
    )
