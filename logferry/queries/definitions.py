"""Reference SQL, in the DuckDB dialect, for each query with an exactly defined result.

The statements favor clarity and use naive self-joins and recursion, so they serve as an independent
check on the Spark plans. A `{{name}}` placeholder expands to the common table expressions in
`sql/shared/name.sql`.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def load_sql_definitions() -> dict[str, str]:
    """Return SQL statements by query name. They expect tables registered under their own names."""
    filenames = sorted(
        entry.name for entry in _SQL_DIR.iterdir() if entry.name.endswith(".sql")
    )
    return {name.removesuffix(".sql"): _read(name) for name in filenames}


def _read(name: str) -> str:
    sql = _SQL_DIR.joinpath(name).read_text(encoding="utf-8").strip()
    return re.sub(r"\{\{(\w+)\}\}", lambda match: _read(f"shared/{match[1]}.sql"), sql)
