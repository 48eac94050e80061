"""Excludes differences that analysts have waived from the open differences.

Workspace table: ``waived_keys``, kept for auditing.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, coalesce, col, lit, max_by, struct

from tieout.functions.names import LIST_SEPARATOR, quoted
from tieout.operators.mismatches import DIFFERING, differing_keys
from tieout.plans.alignment import TablePair, labels, named, slots
from tieout.plans.joins import lookup_join
from tieout.sources.scratch import checkpointed
from tieout.sources.workspace import Workspace

logger = logging.getLogger(__name__)

DEFECT = "defect"
BENIGN = "benign"


def get_latest_reviews(pair: TablePair, reviews_df: DataFrame) -> DataFrame:
    """Return the latest conclusive ``review`` struct per key, with key columns aliased to their slot names.

    ``reviews_df`` has the pair's key columns, ``review_id``, ``verdict`` and ``reviewed_at``. Verdicts
    other than ``defect`` and ``benign`` are ignored, so they do not override an earlier verdict.
    """
    review_struct = struct(
        *(
            quoted(name)
            for name in reviews_df.columns
            if name.upper() not in labels(pair.keys)
        )
    )
    return (
        reviews_df.where(col("verdict").isin(DEFECT, BENIGN))
        .groupBy(*(col(quoted(key.name)).alias(key.slot) for key in pair.keys))
        .agg(max_by(review_struct, struct("reviewed_at", "review_id")).alias("review"))
    )


def open_diffs_after_waivers(
    pair: TablePair, reviews_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the mismatched keys that are a known ``defect`` or still ``unreviewed``, with their differing columns."""
    diffs_df = checkpointed(
        lookup_join(
            differing_keys(pair), get_latest_reviews(pair, reviews_df), slots(pair.keys)
        ).select(
            *named(pair.keys),
            array_join(DIFFERING, LIST_SEPARATOR).alias("diff_columns"),
            "review",
        )
    )
    is_waived = col("review.verdict").eqNullSafe(BENIGN)
    _, waived_count = workspace.write_counted(
        "waived_keys", diffs_df.where(is_waived).select("*", "review.*").drop("review")
    )
    logger.info("%d differing keys are waived", waived_count)
    outcome = coalesce("review.verdict", lit("unreviewed"))
    return (
        diffs_df.where(~is_waived)
        .select("*", "review.review_id", outcome.alias("outcome"))
        .drop("review")
    )
