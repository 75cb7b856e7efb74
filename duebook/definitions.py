"""Reference implementations of the jobs in plain DuckDB SQL, using the standard settings.

Each job's query is in ``sql/<job>.sql`` in the job's package. The queries favour readability over performance,
and the tests check that each job returns the same rows as its query.
"""

from collections.abc import Callable
from importlib.resources import files


def get_sql_definition(job: Callable) -> str | None:
    """Return the job's self-contained query over the source views, or None if it has no SQL equivalent."""
    sql_file = files(job.__module__.rpartition(".")[0]) / "sql" / f"{job.__name__}.sql"
    return with_shared_ctes(sql_file.read_text("utf-8")) if sql_file.is_file() else None


def with_shared_ctes(query: str) -> str:
    """Prepend the CTEs shared by all SQL definitions to the query."""
    ctes = (files(__package__) / "sql" / "shared_terms.sql").read_text("utf-8")
    return f"WITH\n{ctes}\nSELECT * FROM (\n{query}\n)"
