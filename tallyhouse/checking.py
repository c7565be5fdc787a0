"""Load the DuckDB reference SQL that defines each query's expected result.

The SQL files live in each package's ``sql`` directory. They read the input tables through views of
the same names, and a ``{{name}}`` placeholder expands to the text of another statement.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def has_sql_query(name: str) -> bool:
    """Return whether the query has reference SQL. Models and estimates have no SQL equivalent."""
    return name in _SQL_FILES


def load_sql_query(name: str) -> str:
    """Load a query's reference SQL, recursively expanding its placeholders."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"\n{load_sql_query(match[1])}", template
    )
