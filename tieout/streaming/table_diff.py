"""Track the rows present in only one of two tables while both are still being loaded.

Workspace table: ``one_sided_rows``.
"""

from __future__ import annotations

from pyspark.sql.functions import expr

from tieout.functions.names import with_distinct_names
from tieout.operators.rows import ONE_SIDED, count_distinct_rows_by_side, side_label
from tieout.plans.alignment import TablePair, named
from tieout.sources.batch_tables import REMOVED_COLUMN, MergeTable
from tieout.sources.workspace import Workspace
from tieout.streaming.job import StreamJob


def stream_table_diff(pair: TablePair, workspace: Workspace) -> StreamJob:
    """Compute ``table_diff`` incrementally for a pair of streaming DataFrames.

    The state holds per-side counts for each distinct row, as in the batch version. There is no watermark,
    because a match may arrive at any time and a matched row must stay matched when it is redelivered.
    """
    updates = count_distinct_rows_by_side(pair).select(
        side_label(expr("right_rows = 0")),
        *named(pair.row_columns),
        (~expr(ONE_SIDED)).alias(REMOVED_COLUMN),
    )
    schema = with_distinct_names(updates).drop(REMOVED_COLUMN).schema
    table = MergeTable(
        workspace,
        "one_sided_rows",
        schema,
        keys=[column.name for column in pair.row_columns],
    )
    return StreamJob(workspace, updates, "update", table.merge, table.read)
