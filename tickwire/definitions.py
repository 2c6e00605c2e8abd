"""Reference query definitions, written as simple, unoptimized DuckDB SQL over views named after the tables.

Each package stores these statements in its `sql` directory. Tests validate the Spark jobs against them; the
jobs never run them. A `{{name}}` placeholder expands to the statement with that name.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def expand_sql(statement: str) -> str:
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_definition(match[1])})", statement
    )


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def load_definition(name: str) -> str:
    return expand_sql(_SQL_FILES[name].read_text(encoding="utf-8"))
