"""Named queries and jobs that read tables from a directory and compose the operators.

Queries that can be expressed in plain SQL have a ``.sql`` file of the same name next to the code.
It targets DuckDB, favours clarity over speed, and is an independent reference for the tests.
"""

from importlib import resources


def get_sql_definition(name: str) -> str:
    """Return the DuckDB SQL that defines the named query."""
    for subpackage in resources.files(__name__).iterdir():
        sql_file = subpackage / f"{name}.sql"
        if subpackage.is_dir() and sql_file.is_file():
            return sql_file.read_text(encoding="utf-8")
    raise KeyError(f"{name} has no SQL definition")
