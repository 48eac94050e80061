"""Shared fixtures: a local Spark session, sample tables, and temporary output locations."""

from __future__ import annotations

import os
from contextlib import ExitStack

import pytest

from tests.odd_tables import write_edge_case_tables, write_tables
from tieout.plans import pairing, pattern_counts
from tieout.queries import insurer
from tieout.session import local_session
from tieout.sources.scratch import create_literal_df
from tieout.sources.workspace import Workspace


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        # Coalescing small tables into one partition would hide bugs at partition boundaries.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.driver.memory": "4g",
        # Many tests run the same plan on different data, so a large codegen cache avoids recompilation.
        "spark.sql.codegen.cache.maxEntries": "10000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A time zone with DST exposes code that treats a local timestamp as an instant.
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    session = local_session(4, spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_tables(scale_factor: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return sample_tables("sf0.001")


@pytest.fixture(scope="session")
def small_tables() -> str:
    return sample_tables("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return sample_tables("sf0.1")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory, tiny_tables) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), tiny_tables, seed=1)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory, tiny_tables) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), tiny_tables, {})


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_literal_df(spark, rows, schema)


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def schema(spark) -> str:
    """Create an empty catalog schema and return its name."""
    return insurer.create_catalog_schema(spark)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    with ExitStack() as stack:

        def set_conf(overrides: dict[str, str]) -> None:
            for key, value in overrides.items():
                stack.callback(spark.conf.set, key, spark.conf.get(key))
                spark.conf.set(key, value)

        yield set_conf


@pytest.fixture
def crowded_keys(monkeypatch):
    """Lower the skew threshold to three rows per key and split skewed keys as finely as possible."""
    monkeypatch.setattr(pairing, "SAMPLE_SHARE", 1.0)
    monkeypatch.setattr(pairing, "CROWDED_ROWS", 3)
    monkeypatch.setattr(pairing, "ROWS_PER_STRIPE", 1)
    monkeypatch.setattr(pattern_counts, "FEW_ROWS", 1)
