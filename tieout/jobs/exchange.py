"""Comparisons that store a compact summary of each side and exchange only the summaries.

Workspace tables: ``<side>_fingerprints``, ``<side>_row_sketches`` and ``<side>_key_filter``.
To run the two sides on different clusters, call the functions in ``tieout.operators.summaries`` on
each cluster and copy the stored summaries between them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType, IntegralType

from tieout.functions.names import quoted
from tieout.functions.values import all_of
from tieout.operators import summaries
from tieout.operators.rows import SRC, multiset_diff
from tieout.plans.alignment import (
    AlignedColumn,
    Side,
    TablePair,
    distinct_columns,
    slots,
)
from tieout.plans.concurrency import run_concurrently
from tieout.plans.joins import broadcast_if_small, lookup_join
from tieout.sources.workspace import Workspace

_MAX_IN_LIST_VALUES = 4000


def partition_fingerprint_diff(
    pair: TablePair, by: Sequence[str], workspace: Workspace
) -> DataFrame:
    """Compare fingerprints per group, so that only mismatched groups need a row-level comparison."""
    columns = distinct_columns(*pair.row_columns, *pair.all_shared(by))
    summarize = partial(summaries.summarize_partitions, by=by)
    return summaries.compare_partitions(
        *_store_side_summaries(pair, columns, summarize, workspace, "fingerprints")
    )


def changed_partitions_diff(
    pair: TablePair, by: Sequence[str], workspace: Workspace
) -> DataFrame:
    """Compute ``multiset_diff``, shuffling only the rows of groups whose fingerprints differ.

    Most effective when most groups match, such as closed accounting periods. Changed date and integer group values
    are pushed down as predicates on the raw columns, so the second scan prunes other partitions and row groups.
    """
    group_columns = pair.all_shared(by)
    changed_df = partition_fingerprint_diff(pair, by, workspace).where("NOT agrees")
    changed_df = broadcast_if_small(
        changed_df.select(
            *(col(quoted(column.name)).alias(column.slot) for column in group_columns)
        )
    )
    pair = pair.comparing(distinct_columns(*pair.columns, *group_columns))
    pair = pair.where(
        all_of(_build_pushdown_filter(changed_df, column) for column in group_columns)
    )
    filtered_dfs = (
        lookup_join(
            pair.normalized(side), changed_df, slots(group_columns), "left_semi"
        )
        for side in pair.sides
    )
    return multiset_diff(pair.with_rows(*filtered_dfs))


def approx_row_overlap(
    pair: TablePair, by: Sequence[str], workspace: Workspace
) -> DataFrame:
    """Estimate the fraction of each group's distinct rows that are present on both sides."""
    columns = distinct_columns(*pair.row_columns, *pair.all_shared(by))
    summarize = partial(summaries.summarize_row_sets, by=by)
    return summaries.compare_row_sets(
        *_store_side_summaries(pair, columns, summarize, workspace, "row_sketches")
    )


def approx_missing_keys(pair: TablePair, workspace: Workspace) -> DataFrame:
    """Find keys present on only one side by checking each side against the other's Bloom filter.

    Every reported key is definitely missing. Bloom filter false positives hide about 1 in 3,000 missing keys.
    """
    keys_by_side = {
        side.name: summaries.comparable_rows(pair, side, pair.keys)
        for side in pair.keyed().sides
    }

    def store_filter(side: Side) -> DataFrame:
        # Count all rows, including those with null keys, to avoid reading any columns.
        key_filter = summaries.summarize_keys(
            keys_by_side[side.name], side.rows.count()
        )
        return workspace.write(f"{side.name}_key_filter", key_filter)

    left_filter, right_filter = run_concurrently(
        pair.spark, (partial(store_filter, side) for side in pair.sides)
    )

    def find_missing_keys(side: Side, other_filter: DataFrame) -> DataFrame:
        keys_df = keys_by_side[side.name]
        missing_df = summaries.keys_missing_from(keys_df, other_filter)
        return missing_df.select(
            *map(quoted, keys_df.columns), lit(side.name).alias(SRC), "row_count"
        )

    return find_missing_keys(pair.left, right_filter).union(
        find_missing_keys(pair.right, left_filter)
    )


def _build_pushdown_filter(groups_df: DataFrame, column: AlignedColumn) -> Column:
    """Build a pushdown IN predicate on the group values, or a no-op for unsupported types or too many values."""
    if not isinstance(groups_df.schema[column.slot].dataType, (DateType, IntegralType)):
        return lit(True)
    values = [
        value
        for (value,) in groups_df.select(column.slot)
        .distinct()
        .head(_MAX_IN_LIST_VALUES + 1)
    ]
    if len(values) > _MAX_IN_LIST_VALUES:
        return lit(True)
    in_predicate = column.value.isin([value for value in values if value is not None])
    return in_predicate | column.value.isNull() if None in values else in_predicate


def _store_side_summaries(
    pair: TablePair,
    columns: Sequence[AlignedColumn],
    summarize: Callable[[DataFrame], DataFrame],
    workspace: Workspace,
    table_suffix: str,
) -> list[DataFrame]:
    def store_summary(side: Side) -> DataFrame:
        return workspace.write(
            f"{side.name}_{table_suffix}",
            summarize(summaries.comparable_rows(pair, side, columns)),
        )

    return run_concurrently(
        pair.spark, (partial(store_summary, side) for side in pair.sides)
    )
