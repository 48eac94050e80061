"""Predefined checks for an insurer's warehouse migration, which also serve as usage examples.

Each query takes a SparkSession and the directory of the insurer's Parquet tables. ``X_new`` is the migrated
table (left) and ``X_old`` is the legacy table (right). Queries that write tables create a new directory or
schema under ``spark.checkpoint.dir`` on each run; call the underlying job to choose the output location.

Queries that can be expressed in plain SQL have a matching ``<QUERY>_SQL`` constant in DuckDB's
dialect, which the tests use as the reference implementation.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tieout.queries import (
    building_blocks,
    cell_causes,
    comparisons,
    histories,
    identities,
    key_checks,
    learned,
    ledgers,
    mismatch_summaries,
    operations,
    statistics,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    comparisons,
    building_blocks,
    operations,
    key_checks,
    mismatch_summaries,
    cell_causes,
    statistics,
    histories,
    ledgers,
    identities,
    streams,
    learned,
)


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in topic order."""
    return {
        name: member
        for topic in TOPICS
        for name, member in vars(topic).items()
        if inspect.isfunction(member)
        and member.__module__ == topic.__name__
        and not name.startswith("_")
    }
