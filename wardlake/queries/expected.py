"""Plain DuckDB SQL for what each query with a fixed result returns. The tests compare the two.

``sql/<query>.sql`` states the result in the simplest way, with no regard for scale. A line
``-- with: a, b=c`` puts ``sql/shared/a.sql`` and ``sql/shared/c.sql`` before it as the tables ``a`` and ``b``.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def has_expected_sql(query: str) -> bool:
    """Whether SQL can state the result of ``query``."""
    return (_SQL_DIR / f"{query}.sql").is_file()


def expected_sql(query: str) -> str:
    """One self-contained statement over views that are named like the input tables."""
    return prepend_shared_ctes((_SQL_DIR / f"{query}.sql").read_text("utf-8"))


def prepend_shared_ctes(statement: str) -> str:
    """``statement`` after the shared tables that its ``-- with:`` line names."""
    shared = re.search(r"^-- with: (.+)$", statement, re.MULTILINE)
    if not shared:
        return statement
    tables = []
    for entry in shared[1].split(", "):
        name, _, source = entry.partition("=")
        tables.append(
            f"{name} AS (\n{(_SQL_DIR / 'shared' / f'{source or name}.sql').read_text('utf-8')})"
        )
    return f"WITH {', '.join(tables)}\nSELECT * FROM (\n{statement})"
