"""Reference implementations of the reports in plain SQL (DuckDB dialect), used as a test oracle.

Each statement is stored next to the corresponding code as ``NAME.sql``. A ``$name`` placeholder expands to
the shared subquery in ``name.sql``.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    """Return whether the statement exists. Results SQL cannot express, like estimates and predictions, have none."""
    return name in _files()


def get_statement(name: str) -> str:
    """Return the named statement with subqueries expanded. It reads from views named after the input tables."""
    template = Template(_files()[name].read_text(encoding="utf-8").strip())
    return template.safe_substitute(
        {key: f"({get_statement(key)})" for key in template.get_identifiers()}
    )
