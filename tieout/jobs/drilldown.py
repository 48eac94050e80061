"""Drills down from a row-level diff to cell-level differences.

Workspace tables: ``one_sided_rows`` and ``differing_cells``.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tieout.functions.values import any_of, total
from tieout.operators.cells import differing_cells
from tieout.operators.rows import DEFAULT_LABELS, ONE_SIDED, SRC, table_diff
from tieout.plans.alignment import (
    TablePair,
    align,
    distinct_columns,
    side_counts,
    slots,
)
from tieout.plans.concurrency import run_concurrently
from tieout.sources.workspace import Workspace

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DrilldownResult:
    """The stored row and cell diffs, and the number of diff rows with no matching key on the other side."""

    one_sided_rows: DataFrame
    cells: DataFrame
    unpaired_rows: int


def drill_down(
    pair: TablePair, keys: Sequence[str], workspace: Workspace
) -> DrilldownResult:
    """Find the rows present on only one side, join them on ``keys`` and list the cells that differ.

    Only the diff rows are joined, so the join is small when the tables mostly match.
    """
    full_row_pair = pair.comparing(
        distinct_columns(*pair.columns, *pair.all_shared(keys))
    )
    row_diff_df = workspace.write("one_sided_rows", table_diff(full_row_pair))
    diff_pair = align(
        *(row_diff_df.where(col(SRC) == label).drop(SRC) for label in DEFAULT_LABELS),
        keys=keys,
    )
    cell_diff_df, unpaired_count = run_concurrently(
        pair.spark,
        [
            lambda: workspace.write("differing_cells", differing_cells(diff_pair)),
            lambda: _count_unpaired(diff_pair),
        ],
    )
    logger.info("%d one-sided rows found no partner", unpaired_count)
    return DrilldownResult(row_diff_df, cell_diff_df, unpaired_count)


def _count_unpaired(pair: TablePair) -> int:
    key_counts_df = (
        pair.stacked(pair.keys).groupBy(*slots(pair.keys)).agg(*side_counts())
    )
    is_unpaired = expr(ONE_SIDED) | any_of(key.value.isNull() for key in pair.keys)
    return key_counts_df.agg(
        total(expr("left_rows + right_rows"), is_unpaired)
    ).first()[0]
