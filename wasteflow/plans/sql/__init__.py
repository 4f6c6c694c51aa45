"""DuckDB SQL that states what a query returns, one file per query.

Each file reads the input tables as views named after them.  They are the
independent statement of a query's result that the tests compare with.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text of `<name>.sql`."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
