"""Pytest fixtures for the Spark session and sample tables.

Set ``TEST_DATA_DIR`` to the directory containing the sample data lakes and, optionally, ``TEST_SCALE`` to select one.
"""

import os
from pathlib import Path

import duckdb
import pytest

from hexloom.session import build_session
from tests.support.brute_force import ReferenceLake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    return build_session("hexloom-tests", spark_conf)


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(
        Path(os.environ["TEST_DATA_DIR"]) / os.environ.get("TEST_SCALE", "sf0.01")
    )


@pytest.fixture(scope="session")
def plain(data_dir) -> ReferenceLake:
    return ReferenceLake(data_dir)


@pytest.fixture(scope="session")
def run_sql():
    """Provide a function that runs a DuckDB statement against a data lake and returns an Arrow table."""

    def run(statement: str, lake_dir: str):
        with duckdb.connect() as connection:
            for table_path in Path(lake_dir).glob("*.parquet"):
                file_pattern = (
                    table_path / "*.parquet" if table_path.is_dir() else table_path
                )
                connection.execute(
                    f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'"
                )
            return connection.sql(statement).to_arrow_table()

    return run


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them on teardown."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
