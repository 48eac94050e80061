"""Main entry points for comparing two tables: by full row, for a single record, or by key.

``**alignment`` accepts the options of ``tieout.align``: ``columns``, ``ignore``, ``left_map`` and
``right_map``. Results are returned and logged at INFO level. Skipped columns are logged as warnings.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from tieout.errors import ComparisonError
from tieout.functions.names import LIST_SEPARATOR, format_names
from tieout.operators.cells import (
    keyed_diff_long,
    keyed_diff_wide,
    long_layout,
    wide_layout,
)
from tieout.operators.rows import (
    DEFAULT_LABELS,
    one_sided_rows,
    order_diff,
    count_distinct_rows_by_side,
    row_count_aggregates,
)
from tieout.plans.alignment import TablePair, align, slots
from tieout.plans.concurrency import run_concurrently
from tieout.plans.pairing import CROWDED_ROWS
from tieout.sources.catalog import CatalogTable
from tieout.sources.files import ParquetTable
from tieout.sources.scratch import checkpointed, counted, store_with_metrics

logger = logging.getLogger(__name__)

Table = CatalogTable | ParquetTable


@dataclass(frozen=True)
class TableComparison:
    """Rows found in only one of two tables, with the metrics collected during the comparison."""

    differences: DataFrame
    left_rows: int
    right_rows: int
    left_only: int
    right_only: int
    left_only_columns: list[str]
    right_only_columns: list[str]
    ignored_columns: list[str]

    @property
    def diff_rows(self) -> int:
        return self.left_only + self.right_only


@dataclass(frozen=True)
class StoredTable:
    """A saved catalog table with its contents and row count."""

    table: CatalogTable
    rows: DataFrame
    row_count: int


def compare_tables(
    spark: SparkSession,
    left: Table,
    right: Table,
    *,
    into: CatalogTable | None = None,
    order_by: Sequence[Column | str] = (),
    labels: tuple[str, str] = DEFAULT_LABELS,
    rename: Mapping[str, str] | None = None,
    **alignment: Any,
) -> TableComparison:
    """Find the distinct rows present in only one of two tables, sorted by ``order_by`` and then by side.

    Each table is scanned once. Row counts are collected in the same pass, and the diff is materialized
    to avoid recomputation. If ``into`` is given, the diff overwrites that table, which works on any
    session. Otherwise it is written to the cluster's checkpoint directory.
    """
    if into and str(into).lower() in (str(left).lower(), str(right).lower()):
        raise ComparisonError(f"Refusing to overwrite {into}, which is being compared")
    pair = align(left.read(spark), right.read(spark), **alignment)
    for table, other, unmatched_columns in (
        (left, right, pair.left_only_columns),
        (right, left, pair.right_only_columns),
    ):
        if unmatched_columns:
            logger.warning(
                "Not comparing the columns of %s that %s lacks: %s",
                table,
                other,
                format_names(unmatched_columns),
            )
    if ignored := pair.ignored_columns:
        logger.warning(
            "Not comparing the ignored columns of %s and %s: %s",
            left,
            right,
            format_names(ignored),
        )

    def materialize_and_sort(diff_df: DataFrame) -> DataFrame:
        # Resolve the sort first so that an invalid column name fails before the tables are scanned.
        order_diff(diff_df, order_by)
        return order_diff(
            into.save(diff_df, replace=True) if into else checkpointed(diff_df),
            order_by,
        )

    comparison = store_table_diff(
        pair, materialize_and_sort, labels=labels, rename=rename
    )
    logger.info(
        "%s has %d rows and %s has %d",
        left,
        comparison.left_rows,
        right,
        comparison.right_rows,
    )
    logger.info("Found %d differences", comparison.diff_rows)
    return comparison


def store_table_diff(
    pair: TablePair,
    store: Callable[[DataFrame], DataFrame],
    *,
    labels: tuple[str, str] = DEFAULT_LABELS,
    rename: Mapping[str, str] | None = None,
) -> TableComparison:
    """Pass the rows found on only one side to ``store``, collecting diff and input row counts in the same pass."""
    diff_df, metrics = store_with_metrics(
        count_distinct_rows_by_side(pair),
        lambda counts_df: store(one_sided_rows(pair, counts_df, labels, rename)),
        **row_count_aggregates(),
    )
    return TableComparison(
        diff_df,
        **metrics,
        left_only_columns=pair.left_only_columns,
        right_only_columns=pair.right_only_columns,
        ignored_columns=pair.ignored_columns,
    )


def compare_record_wide(
    spark: SparkSession,
    left: CatalogTable,
    right: CatalogTable,
    where: Mapping[str, Any],
    *,
    work_schema: str | None = None,
    **alignment: Any,
) -> StoredTable:
    """Compare one record and store its values side by side, with a match status for each column.

    Writes ``<left>_src_t1``, ``<right>_src_t2`` and ``<left>_diff`` to ``work_schema`` (by default the
    current schema), overwriting them if they exist. Raises an error if a requested column is missing.
    """
    record_pair = align(left.read(spark), right.read(spark), **alignment).record(where)
    return _store_record_diff(
        record_pair,
        _get_work_tables(spark, left, right, work_schema),
        wide_layout,
        replace=True,
    )


def compare_record_long(
    spark: SparkSession,
    left: CatalogTable,
    right: CatalogTable,
    where: Mapping[str, Any],
    *,
    work_schema: str | None = None,
    **alignment: Any,
) -> StoredTable:
    """Compare one record and store the result with one row per column.

    Writes the same three tables as ``compare_record_wide``, but fails before writing if any of them
    exists. A requested column that is missing is skipped with a warning.
    """
    record_pair = align(
        left.read(spark), right.read(spark), **{"on_missing": "warn", **alignment}
    ).record(where)
    tables = _get_work_tables(spark, left, right, work_schema)
    _require_absent(spark, tables)
    return _store_record_diff(record_pair, tables, long_layout, replace=False)


def store_keyed_diff_wide(pair: TablePair, target: CatalogTable) -> StoredTable:
    """Compare all records by key and overwrite ``target`` with the result in wide format."""
    return save_diff(keyed_diff_wide(pair), target, replace=True)


def store_keyed_diff_long(pair: TablePair, target: CatalogTable) -> StoredTable:
    """Compare all records by key and write the result in long format to ``target``, which must not exist."""
    _require_absent(pair.spark, [target])
    return save_diff(keyed_diff_long(pair), target, replace=False)


def save_diff(
    differences: DataFrame, target: CatalogTable, *, replace: bool
) -> StoredTable:
    """Save a comparison result as a catalog table and report its row count."""
    saved_df, row_count = counted(differences, partial(target.save, replace=replace))
    logger.info("Stored %d rows in %s", row_count, target)
    return StoredTable(target, saved_df, row_count)


def save_snapshots(
    pair: TablePair, targets: Sequence[CatalogTable], *, replace: bool
) -> list[StoredTable]:
    """Save an audit snapshot of each side's compared columns, with raw values and original names."""
    tasks = (
        partial(save_diff, side.original(pair.columns), target, replace=replace)
        for side, target in zip(pair.sides, targets, strict=True)
    )
    return run_concurrently(pair.spark, tasks)


def _store_record_diff(
    record_pair: TablePair,
    tables: Sequence[CatalogTable],
    layout: Callable[[TablePair], DataFrame],
    *,
    replace: bool,
) -> StoredTable:
    *snapshot_tables, diff_table = tables
    column_labels = [column.label for column in record_pair.columns]
    logger.info(
        "Comparing %d columns: %s",
        len(column_labels),
        LIST_SEPARATOR.join(column_labels),
    )
    snapshots = save_snapshots(record_pair, snapshot_tables, replace=replace)
    # Reuse the snapshots to avoid rescanning the tables, provided they contain all the join keys.
    if set(slots(record_pair.keys)) <= set(slots(record_pair.columns)):
        record_pair = record_pair.with_rows(
            *(snapshot.rows.toDF(*slots(record_pair.columns)) for snapshot in snapshots)
        )
    if sum(snapshot.row_count for snapshot in snapshots) < CROWDED_ROWS:
        record_pair = record_pair.with_calm_keys()
    return save_diff(layout(record_pair), diff_table, replace=replace)


def _get_work_tables(
    spark: SparkSession, left: CatalogTable, right: CatalogTable, schema: str | None
) -> list[CatalogTable]:
    schema = schema or spark.catalog.currentDatabase()
    return [
        CatalogTable(schema, name)
        for name in (f"{left.name}_src_t1", f"{right.name}_src_t2", f"{left.name}_diff")
    ]


def _require_absent(spark: SparkSession, tables: Sequence[CatalogTable]) -> None:
    if existing := [str(table) for table in tables if table.exists(spark)]:
        raise ComparisonError(f"Refusing to overwrite {LIST_SEPARATOR.join(existing)}")
