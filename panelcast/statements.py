"""Reference SQL statements that define the expected output of jobs with exact results.

They live in a ``sql`` folder next to the jobs, use the DuckDB dialect, and are written for clarity rather than speed.
The tests validate each job against its statement. ``${name}`` in a file expands to another statement as a subquery.
"""

import re
from importlib.resources import files

SQL_FOLDERS = [files("panelcast.plans") / "sql", files("panelcast.streaming") / "sql"]


def load_statement(name: str) -> str:
    """Load a SQL statement and expand its placeholders. It queries views named after the input tables."""
    for folder in SQL_FOLDERS:
        if (file := folder / f"{name}.sql").is_file():
            return re.sub(
                r"\$\{(\w+)\}",
                lambda match: f"(\n{load_statement(match[1])})",
                file.read_text("utf-8"),
            )
    raise KeyError(f"There is no SQL statement named {name}.")


def list_statement_names() -> list[str]:
    return sorted(
        file.name.removesuffix(".sql")
        for folder in SQL_FOLDERS
        for file in folder.iterdir()
    )
