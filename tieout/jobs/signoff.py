"""Reconciles a ledger month by month and publishes only the months that pass.

Each run stages its output in ``published/run=N`` and ``held_back/run=N`` in the workspace, both
partitioned by ``month_start``. It then commits ``verdicts/run=N``, which maps each month to the run that
holds its rows. ``read_published_rows`` and ``read_quarantined_rows`` use the latest committed verdicts,
so a run is atomic on any file system. An interrupted run can safely be rerun.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import add_months, col, expr, isnotnull, isnull, lit, when

from tieout.errors import ComparisonError
from tieout.functions.names import with_distinct_names
from tieout.functions.timestamps import month_start
from tieout.functions.values import any_of
from tieout.operators.rows import count_distinct_rows_by_side, row_count_aggregates
from tieout.plans.alignment import AlignedColumn, TablePair, distinct_columns
from tieout.plans.concurrency import run_concurrently
from tieout.sources.scratch import create_literal_df
from tieout.sources.workspace import Workspace

logger = logging.getLogger(__name__)

MONTH_COLUMN = "month_start"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Months = Collection[date | None]


def sign_off_months(
    pair: TablePair,
    date_column: str,
    workspace: Workspace,
    *,
    tolerance_percent: float = 1,
    months: Months | None = None,
) -> DataFrame:
    """Validate each month, publish or quarantine its left rows, and return the verdicts for all months.

    A month passes if neither its unmatched row count nor the difference between its row counts exceeds
    ``tolerance_percent`` of its right row count. Rows with a null date never pass.

    Args:
        months: Reprocess only these months, each identified by any date within it, or ``None`` for rows with
            a null date. All other months keep their rows and verdicts. Defaults to a full refresh.
    """
    date_col = pair.shared(date_column)
    if months is not None:
        months = {month and month.replace(day=1) for month in months}
        pair = pair.where(_date_range_filter(date_col.value, months))
    results_df = _evaluate_months(pair, date_col, tolerance_percent)
    monthly_results = results_df.collect()
    passed = {row[MONTH_COLUMN] for row in monthly_results if row["passed"]}
    failed = {row[MONTH_COLUMN] for row in monthly_results} - passed
    committed_runs = workspace.parts("verdicts")
    run = f"run={len(committed_runs):06d}"

    def write_months(table: str, target_months: Months) -> None:
        df = pair.left.rows.where(
            _date_range_filter(date_col.value, target_months)
        ).withColumn(MONTH_COLUMN, month_start(date_col.value))
        df = with_distinct_names(df.select(*pair.left.original_columns(), MONTH_COLUMN))
        workspace.write_partitioned(f"{table}/{run}", df, MONTH_COLUMN)

    write_schema = partial(
        workspace.write, f"layout/{run}", pair.left.original().limit(0)
    )
    run_concurrently(
        pair.spark,
        [
            partial(write_months, "published", passed),
            partial(write_months, "held_back", failed),
            write_schema,
        ],
    )

    verdicts_df = create_literal_df(
        pair.spark, monthly_results, results_df.schema
    ).withColumn("run", lit(run))
    if committed_runs and months is not None:
        verdicts_df = verdicts_df.union(
            workspace.read(f"verdicts/{committed_runs[-1]}", verdicts_df.schema).where(
                ~_month_filter(months)
            )
        )
    verdicts_df = workspace.write(f"verdicts/{run}", verdicts_df.hint("rebalance"))
    logger.info("Published %d months and held back %d", len(passed), len(failed))
    return verdicts_df.drop("run")


def read_published_rows(workspace: Workspace) -> DataFrame:
    """Return the left rows of the months that passed. The result may be empty."""
    return _read_signoff_rows(workspace, "published", "passed")


def read_quarantined_rows(workspace: Workspace) -> DataFrame:
    """Return the left rows of the months that did not pass."""
    return _read_signoff_rows(workspace, "held_back", "NOT passed")


def _read_signoff_rows(workspace: Workspace, table: str, condition: str) -> DataFrame:
    committed_runs = workspace.parts("verdicts")
    if not committed_runs:
        raise ComparisonError(f"No sign-off has finished in {workspace.root}")
    months = (
        workspace.read(f"verdicts/{committed_runs[-1]}")
        .where(f"{condition} AND left_rows > 0")
        .collect()
    )
    partitions = [
        f"{month.run}/{MONTH_COLUMN}={month[MONTH_COLUMN] or _NULL_PARTITION}"
        for month in months
    ]
    return workspace.read_parts(
        table, partitions, workspace.read(f"layout/{committed_runs[-1]}").schema
    )


def _evaluate_months(
    pair: TablePair, date_col: AlignedColumn, tolerance_percent: float
) -> DataFrame:
    totals = row_count_aggregates()
    max_discrepancy = expr("greatest(diff_rows, abs(left_rows - right_rows))")
    return (
        count_distinct_rows_by_side(
            pair.comparing(distinct_columns(*pair.columns, date_col))
        )
        .groupBy(month_start(date_col.value).alias(MONTH_COLUMN))
        .agg(
            totals["left_rows"].alias("left_rows"),
            totals["right_rows"].alias("right_rows"),
            (totals["left_only"] + totals["right_only"]).alias("diff_rows"),
        )
        .withColumn(
            "passed",
            isnotnull(MONTH_COLUMN)
            & (max_discrepancy * 100 <= col("right_rows") * tolerance_percent),
        )
        .withColumn("published_rows", expr("IF(passed, left_rows, 0)"))
    )


def _month_filter(months: Months) -> Column:
    return when(isnull(MONTH_COLUMN), None in months).otherwise(
        col(MONTH_COLUMN).isin([month for month in months if month])
    )


def _date_range_filter(date_col: Column, months: Months) -> Column:
    """Build range predicates on the raw column so that predicate pushdown can skip other months' data."""
    return any_of(
        (
            (date_col >= month) & (date_col < add_months(lit(month), 1))
            if month
            else date_col.isNull()
        )
        for month in months
    )
