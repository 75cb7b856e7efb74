from collections.abc import Callable

import duckdb
import pyarrow as pa
import pytest

from duebook.llm.queries import get_sql_definition


@pytest.fixture(scope="session")
def sample_corpus(sample_books) -> str:
    """Return the path to a corpus of 1,000 documents, their labels and a benchmark."""
    return sample_books


@pytest.fixture
def defined_rows() -> Callable[[Callable, str], pa.Table]:
    """Return a function that runs a query's reference SQL in DuckDB on a directory's documents table."""

    def run_reference_sql(query: Callable, data_dir: str) -> pa.Table:
        with duckdb.connect() as connection:
            connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
                "documents"
            )
            return connection.sql(get_sql_definition(query)).to_arrow_table()

    return run_reference_sql
