"""Fixtures for loading the sample corpus as Python rows and running SQL job definitions in DuckDB."""

import duckdb
import pyarrow.parquet as pq
import pytest

from hexloom.llm.jobs import load_definition


@pytest.fixture(scope="session")
def sample_rows(data_dir):
    return lambda table_name: pq.read_table(
        f"{data_dir}/{table_name}.parquet"
    ).to_pylist()


@pytest.fixture(scope="session")
def defined():
    """Provide a function that runs a job's SQL definition on one corpus table and returns the sorted rows."""

    def run_definition(job_name: str, corpus_dir: str, table_name: str) -> list[tuple]:
        with duckdb.connect() as connection:
            connection.register(
                table_name, pq.read_table(f"{corpus_dir}/{table_name}.parquet")
            )
            return sorted(connection.sql(load_definition(job_name)).fetchall())

    return run_definition
