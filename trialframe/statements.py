"""Reference SQL implementations of the jobs, in the DuckDB dialect.

Regulated analyses require double programming. These statements are the second, deliberately naive
implementation, and the tests compare each job's output against them. Each is stored in the ``sql``
folder next to its job, and a ``${name}`` placeholder expands to the named statement as a subquery.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path
from string import Template


def load_statement(name: str) -> str:
    """Load a statement and expand its placeholders. It queries views named after the input tables."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8").strip())
    subqueries = {
        identifier: f"({load_statement(identifier)})"
        for identifier in template.get_identifiers()
    }
    return template.substitute(subqueries)


def has_statement(name: str) -> bool:
    """Return whether a reference SQL statement with this name exists."""
    return name in _find_sql_files()


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}
