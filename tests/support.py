"""Helpers shared by the tests."""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Iterable
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from tieout.sources.workspace import Workspace

TABLES = (
    *(
        f"{entity}_{side}"
        for entity in ("policy", "posting", "holder", "claim")
        for side in ("new", "old")
    ),
    "posting_export",
    "holder_merges",
    "policy_feed",
    "diff_reviews",
)


def comparable(value):
    """Normalize a value to a hashable form that compares equal across Spark, DuckDB and Python."""
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.12g}")
    if isinstance(value, dict):
        return comparable(list(value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(comparable, value))
    return value


def to_multiset(rows: DataFrame | pa.Table | Iterable) -> Counter:
    """Convert rows to a multiset for order-insensitive comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    elif isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)
    return Counter(map(comparable, rows))


def assert_same_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = actual - expected
    missing = expected - actual
    assert not unexpected and not missing, (
        f"{unexpected.total()} unexpected rows, such as {list(unexpected)[:3]}; "
        f"{missing.total()} missing rows, such as {list(missing)[:3]}"
    )


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each of the insurer's tables."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')"
        )
    return connection


def get_reference_sql(query) -> str | None:
    """Return the reference SQL defined as ``<QUERY_NAME>_SQL`` in the query's module, if any."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)


def assert_matches_sql(
    actual_df: DataFrame, statement: str, data_dir: str | Path
) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB result, ignoring row order."""
    expected = connect_duckdb(data_dir).sql(statement).to_arrow_table()
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schema
    ]
    assert_same_rows(actual_df, expected)


def with_read_counter(df: DataFrame, column: str) -> tuple[DataFrame, Accumulator]:
    """Return the same rows along with an accumulator that counts values read from ``column`` across all jobs."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_reads(values: pa.Array) -> pa.Array:
        read_counter.add(len(values))
        return values

    return (
        df.withColumn(
            column,
            arrow_udf(count_reads, df.schema[column].dataType).asNondeterministic()(
                column
            ),
        ),
        read_counter,
    )


def get_partition_sizes(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition, largest first."""
    return sorted(
        (row["count"] for row in df.groupBy(spark_partition_id()).count().collect()),
        reverse=True,
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action, this is the final adaptive query execution (AQE) plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def edit_distance(left: str, right: str) -> int:
    """Compute the standard Levenshtein distance over code points."""
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


class Stop(BaseException):
    """Simulates a killed process. Extends ``BaseException`` so that ``except Exception`` cannot catch it."""


@contextmanager
def stopped_at(table: str):
    """Inject a crash partway through writing the given workspace table and assert that the enclosed job hits it."""

    def inject_crash(write):
        def crashing_write(workspace: Workspace, name: str, df: DataFrame, *options):
            if name != table:
                return write(workspace, name, df, *options)
            write(workspace, name, df.limit(1), *options)
            Path(workspace.path(name), "_SUCCESS").unlink()
            raise Stop

        return crashing_write

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stop):
        for method in ("write", "write_partitioned"):
            patch.setattr(Workspace, method, inject_crash(getattr(Workspace, method)))
        yield
