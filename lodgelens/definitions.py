"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each package stores them in its `sql` directory. They are written for clarity rather than
scalability, and the tests validate the Spark jobs against them.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(FROM|JOIN) (\w+)")


def load_sql_definition(name: str) -> str:
    """Return the SQL file `name` as one statement, with referenced definitions inlined as subqueries."""

    def inline_reference(match: re.Match[str]) -> str:
        keyword, table = match.groups()
        return (
            f"{keyword} (\n{load_sql_definition(table)})"
            if table in _SQL_FILES
            else match.group()
        )

    return _TABLE_REFERENCE_PATTERN.sub(
        inline_reference, _SQL_FILES[name].read_text(encoding="utf-8")
    )
