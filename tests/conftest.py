import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from matchlake.session import build_session
from matchlake.sources.stored_table import StoredTable
from tests.league import generate_league
from tests.support import write_tables

# Thousands of small queries put pressure on the garbage collector and the JIT code cache.
JVM_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def league(tmp_path_factory) -> str:
    """Write the input tables for a small synthetic league, including malformed rows."""
    return write_tables(tmp_path_factory.mktemp("league"), **generate_league())


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes input tables and returns their directory.

    Unspecified tables are empty. The function can be called more than once.
    """
    return lambda **tables: write_tables(tmp_path / "data", **tables)


@pytest.fixture
def warehouse(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def configure(spark):
    """Override Spark session options for the duration of one test."""
    original_conf = {}

    def set_options(options: dict[str, object]) -> None:
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_options
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Spread even small inputs over many tasks and Arrow batches, as on a cluster."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        }
    )


class SimulatedCrash(Exception):
    """Simulates a run that crashes after writing its files but before committing them."""


@pytest.fixture
def stopped_at(monkeypatch):
    """Return a context manager that injects and expects a crash at a table's nth commit (1-based)."""

    @contextmanager
    def inject_crash(table_name: str, commit: int = 1):
        original = StoredTable._point_to
        commit_attempts = []

        def failing_point_to(table, state):
            if table.root.path.endswith(f"/{table_name}"):
                commit_attempts.append(state)
                if len(commit_attempts) == commit:
                    raise SimulatedCrash(f"stopped at {table_name}")
            original(table, state)

        with monkeypatch.context() as patch:
            patch.setattr(StoredTable, "_point_to", failing_point_to)
            with pytest.raises(
                (SimulatedCrash, StreamingQueryException), match="stopped at"
            ):
                yield

    return inject_crash
