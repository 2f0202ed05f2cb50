"""Plain-SQL statements of what several queries return, kept beside their Spark code.

Each `<query>.sql` file states a query's result as straightforward SQL over the
input tables registered under their own names (range joins and distinct
counts written the obvious way), in DuckDB's dialect. They document the
semantics and serve as independent checks of the Spark implementations, which
compute the same results with a different, scalable plan.

`{as_of}` in a file stands for the report date as a SQL expression, and
`{include:<query>}` for the statement of another query, used as a subquery.
"""

from __future__ import annotations

import re
from datetime import date
from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_FOLDERS = ("operators", "plans")
_INCLUDE = re.compile(r"\{include:(\w+)\}")


def available() -> list[str]:
    """Names of the queries that have a reference statement."""
    return sorted(p.stem for folder in _FOLDERS for p in (_ROOT / folder).glob("*.sql"))


def as_of_literal(as_of: date | str | None) -> str:
    if as_of is None:
        return "CURRENT_DATE"
    return f"DATE '{as_of.isoformat() if isinstance(as_of, date) else as_of}'"


def reference_sql(name: str, as_of: date | str | None = None) -> str:
    """The reference statement of query `name` with the report date and included statements filled in."""
    for folder in _FOLDERS:
        path = _ROOT / folder / f"{name}.sql"
        if path.exists():
            text = _INCLUDE.sub(lambda m: reference_sql(m.group(1), as_of), path.read_text())
            return text.replace("{as_of}", as_of_literal(as_of))
    raise KeyError(f"no reference statement for {name}")
