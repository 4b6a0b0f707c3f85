"""Reference SQL (DuckDB dialect) that defines each job's expected output for the tests.

Each statement is a `.sql` file next to its job. A `${name}` placeholder includes another statement as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def expand_statements(sql: str) -> str:
    """Replace each `${name}` placeholder with the named statement as a subquery."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", sql)


def load_statement(name: str) -> str:
    """Load `<name>.sql` and recursively expand its placeholders."""
    return expand_statements(SQL_FILES[name].read_text(encoding="utf-8"))
