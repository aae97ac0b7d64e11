"""Load the reference DuckDB queries in the ``sql`` directory that define expected job output.

The queries are written for clarity and share no logic with the Spark jobs, so comparing their
results validates both. They read the input tables by name. A ``{name}`` placeholder expands to
the query with that name; an enclosing ``WITH`` clause can override its input tables.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files("mimicwatch.plans") / "sql"


def has_statement(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Load the named SQL statement, recursively expanding placeholders into subqueries."""
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
