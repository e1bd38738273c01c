"""DataFrame operators: pages, hits, staging, upserts, cleaning, report and sketches.

Every query with a fixed answer also has a DuckDB statement of that answer in
``sql/<query>.sql``, over the tables registered as views under their names.
The tests compare each query's Spark plan with it.
"""

from __future__ import annotations

from importlib import resources


def answer_sql(name: str) -> str:
    """The DuckDB statement of what query ``name`` returns."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def answer_sql_names() -> list[str]:
    """Names of the queries that have a DuckDB statement."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
