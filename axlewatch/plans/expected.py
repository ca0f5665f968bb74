"""Reference DuckDB SQL for validating the named queries that can be expressed in SQL.

The statements are written for clarity rather than scalability. They read the tables in the data
directory through views of the same names.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def load_expected_sql(name: str) -> str:
    """Load a query's reference SQL, expanding each `$snippet` from its file in `sql/shared`."""
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$(\w+)",
        lambda match: f"(\n{load_expected_sql(f'shared/{match[1]}')})",
        template,
    )


def list_sql_query_names() -> list[str]:
    return sorted(
        file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir() if file.is_file()
    )
