"""Query-level jobs: each takes a Spark session and the folder holding the
tables, and returns a DataFrame.

Queries whose result SQL can state exactly have a DuckDB reference query in
``sql/<name>.sql`` over views named after the tables; ``reference_sql``
returns it.  The tests compare each such query with its reference.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB reference query for ``name``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    return sorted(p.name[: -len(".sql")] for p in resources.files(__package__).joinpath("sql").iterdir() if p.name.endswith(".sql"))
