"""Synchronizes a copy of the left table with the right table. The inputs are never modified.

Workspace tables, in write order: ``key_actions``, ``conflicting_keys``, ``changes``, ``repaired``
and ``remaining_differences``. Each is derived from the inputs and the preceding tables, never from
itself, so reruns are idempotent: an interrupted run resumes at the first incomplete table and
cannot apply a change twice.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, struct, when

from tieout.functions.names import with_distinct_names
from tieout.functions.values import trimmed_columns
from tieout.jobs.compare import TableComparison, store_table_diff
from tieout.plans.alignment import AlignedColumn, TablePair, is_left, named, slots
from tieout.plans.concurrency import run_concurrently
from tieout.plans.joins import lookup_join
from tieout.sources.workspace import Workspace

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RepairResult:
    """The stored results of a repair. ``remaining`` compares the repaired copy with the right table."""

    repaired: DataFrame
    changes: DataFrame
    conflicting_keys: DataFrame
    remaining: TableComparison


def repair_copy(pair: TablePair, workspace: Workspace) -> RepairResult:
    """Repair a copy of the left table by merging in the right table's compared columns by key.

    Rows whose key is missing on the right are deleted, mismatched rows are updated, and right-only
    keys are inserted with nulls in the uncompared columns. Keys with conflicting right-side rows are
    reported separately. Their rows, and rows with a null key, are left unchanged. The copy has an
    additional ``outcome`` column: ``kept``, ``updated`` or ``inserted``.
    """
    actions_df = workspace.write_once("key_actions", lambda: _plan_key_actions(pair))
    conflicts_df = actions_df.where("action = 'conflict'").drop("action", "after")
    conflicts_df, changes_df = run_concurrently(
        pair.spark,
        [
            lambda: workspace.write_once("conflicting_keys", lambda: conflicts_df),
            lambda: workspace.write_once(
                "changes", lambda: _plan_row_changes(pair, actions_df)
            ),
        ],
    )
    repaired_df = workspace.write_once(
        "repaired", lambda: _apply_changes(pair, changes_df)
    )
    repaired_pair = pair.with_rows(
        repaired_df.drop("outcome").toDF(*pair.left.fields), pair.right.rows
    )
    remaining = store_table_diff(
        repaired_pair, partial(workspace.write, "remaining_differences")
    )
    logger.info("%d distinct rows still differ after the repair", remaining.diff_rows)
    return RepairResult(repaired_df, changes_df, conflicts_df, remaining)


def _plan_key_actions(pair: TablePair) -> DataFrame:
    """Return each mismatched or conflicting key with its ``action`` and target values (``after``)."""
    values = struct(
        *(
            column.value.cast(column.left_field.dataType).alias(column.name)
            for column in pair.columns
        )
    )
    bounds = (
        agg_func(when(side_filter, values)).alias(f"{side}_{bound}")
        for side, side_filter in (("left", is_left()), ("right", ~is_left()))
        for bound, agg_func in (("low", F.min), ("high", F.max))
    )
    action_sql = """CASE
        WHEN right_low IS NULL THEN 'delete'
        WHEN right_low <> right_high THEN 'conflict'
        WHEN left_low IS NULL THEN 'insert'
        WHEN left_low <> right_low OR left_high <> right_low THEN 'update'
    END"""
    return (
        pair.keyed()
        .stacked()
        .groupBy(*slots(pair.keys))
        .agg(*bounds)
        .select(
            *named(pair.keys),
            expr(action_sql).alias("action"),
            col("right_low").alias("after"),
        )
        .transform(with_distinct_names)
        .where("action IS NOT NULL")
    )


def _plan_row_changes(pair: TablePair, actions_df: DataFrame) -> DataFrame:
    """Return one change record per row to insert, update or delete, with the full left row in ``before``."""
    actions_df = _rename_keys_to_slots(actions_df, pair.keys)
    current_values = struct(*trimmed_columns(pair.left.rows, slots(pair.columns))).cast(
        actions_df.schema["after"].dataType
    )
    updates_and_deletes_df = (
        lookup_join(
            pair.left.rows,
            actions_df.where("action IN ('update', 'delete')"),
            slots(pair.keys),
            "inner",
        )
        .where(~current_values.eqNullSafe(col("after")))
        .select(
            *slots(pair.keys),
            "action",
            struct(*pair.left.original_columns()).alias("before"),
            "after",
        )
    )
    changes_df = updates_and_deletes_df.unionByName(
        actions_df.where("action = 'insert'"), allowMissingColumns=True
    )
    return changes_df.select(*named(pair.keys), "action", "before", "after")


def _apply_changes(pair: TablePair, changes_df: DataFrame) -> DataFrame:
    changes_df = _rename_keys_to_slots(changes_df, pair.keys)
    old_values = (
        col("before")[column.left_field.name].alias(column.slot)
        for column in pair.columns
    )
    updates_and_deletes_df = (
        changes_df.where("action <> 'insert'")
        .select(*slots(pair.keys), *old_values, "action", "after")
        .distinct()
    )
    inserts_df = changes_df.where("action = 'insert'").drop("before")
    new_values = {
        column.slot: when(isnull("action"), column.value).otherwise(
            col("after")[column.name]
        )
        for column in pair.columns
    }
    outcome_sql = "CASE action WHEN 'insert' THEN 'inserted' WHEN 'update' THEN 'updated' ELSE 'kept' END AS outcome"
    return (
        lookup_join(pair.left.rows, updates_and_deletes_df, slots(pair.row_columns))
        .where("action IS DISTINCT FROM 'delete'")
        .unionByName(inserts_df, allowMissingColumns=True)
        .withColumns(new_values)
        .select(*pair.left.original_columns(), expr(outcome_sql))
        .transform(with_distinct_names)
    )


def _rename_keys_to_slots(
    stored_df: DataFrame, keys: Sequence[AlignedColumn]
) -> DataFrame:
    """Rename a stored table's key columns, which must come first, back to their slot names."""
    return stored_df.toDF(*slots(keys), *stored_df.columns[len(keys) :])
