"""Jobs: functions of (SparkSession, tables folder) returning a DataFrame, one per query.

Beside them, ``sql/<query>.sql`` states what a query returns as DuckDB SQL over the same tables; the
tests compare each job with its statement.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """The DuckDB statement of what query ``name`` returns."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def expected_sql_names() -> list[str]:
    """Queries that have an expected-result statement."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
