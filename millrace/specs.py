"""Reference SQL that specifies each query's expected result, written for DuckDB and not tuned for performance.

A query's specification is the file `<function name>.sql` next to its module. It reads the exports as
tables of the same names, and its `$terms` placeholder expands to the shared definitions in `terms.sql`.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_TERMS_PATH = Path(__file__).with_name("terms.sql")


def get_query_spec(query: Callable[..., object]) -> str | None:
    """Return the query's SQL specification, or None if it has none because SQL cannot express its result."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return expand_terms(path.read_text(encoding="utf-8")) if path.exists() else None


def expand_terms(sql: str) -> str:
    return sql.replace("$terms", _TERMS_PATH.read_text(encoding="utf-8").strip())
