"""Shared fixtures for the Spark session and source data directories."""

import os
from collections.abc import Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from spokehouse.session import create_session
from spokehouse.sources.warehouse import Table
from tests.awkward import generate_edge_case_tables
from tests.rows import write_sources
from tests.sessions import (
    SIMULATED_LARGE_DATA_CONF,
    NON_UTC_TIMEZONE_CONF,
    SMALL_SESSION_CONF,
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = create_session("local[4]", SMALL_SESSION_CONF)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure) -> None:
    configure(SIMULATED_LARGE_DATA_CONF)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("awkward"), files=3, **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def source_dir(request, configure) -> str:
    """Provide sample data with default config, or edge cases with large-data, non-UTC config."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
        configure(NON_UTC_TIMEZONE_CONF)
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def stop_at(monkeypatch):
    """Return a function that fails the nth upcoming write to a table to simulate a job crash.

    The write fails just before it is published, or just after if ``published`` is true.
    """
    original_publish = Table._publish

    def inject_failure(name: str, *, write: int = 1, published: bool = False) -> None:
        write_counter = count(1)

        def publish_or_fail(table: Table, *args) -> None:
            should_fail = (
                table.location.endswith(f"/{name}") and next(write_counter) == write
            )
            if published or not should_fail:
                original_publish(table, *args)
            if should_fail:
                raise RuntimeError("stopped by the test")

        monkeypatch.setattr(Table, "_publish", publish_or_fail)

    return inject_failure


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "warehouse")
