"""Checks cutover readiness per owner (a parent entity such as a contract): its rows must match in every table."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from tieout.functions.names import quoted
from tieout.functions.values import all_of, total
from tieout.operators.rows import ONE_SIDED, count_distinct_rows_by_side
from tieout.plans.alignment import TablePair, distinct_columns
from tieout.plans.joins import lookup_join
from tieout.plans.reshaping import union_by_name
from tieout.sources.catalog import CatalogTable
from tieout.sources.scratch import store_with_metrics

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CutoverResult:
    """The stored readiness results and, for each check, the number of differences with a null owner."""

    verdicts: DataFrame
    unowned: dict[str, int]


def count_one_sided_per_owner(pair: TablePair, owner_key: str) -> DataFrame:
    """Build a check that counts each owner's distinct rows found on only one side."""
    return _count_diffs_per_owner(pair, owner_key, f"bigint({ONE_SIDED})")


def count_surplus_per_owner(pair: TablePair, owner_key: str) -> DataFrame:
    """Build a check that counts each owner's rows in the multiset diff, where equal rows match one-to-one."""
    return _count_diffs_per_owner(pair, owner_key, "abs(left_rows - right_rows)")


def count_broken_references_per_owner(
    pair: TablePair, owner_key: str, foreign_key: str, referenced: TablePair
) -> DataFrame:
    """Build a check that counts the mismatched keys of ``referenced`` that each owner refers to on either side."""
    (key,) = referenced.require_keys()
    mismatched_keys_df = (
        count_distinct_rows_by_side(referenced.keyed())
        .where(ONE_SIDED)
        .select(key.value.alias("reference"))
        .distinct()
    )
    references_df = (
        pair.stacked(pair.all_shared([owner_key, foreign_key]))
        .toDF("owner", "reference", "side")
        .drop("side")
    )
    return lookup_join(
        references_df.distinct(), mismatched_keys_df, ["reference"], "left_semi"
    ).selectExpr("owner", "1L AS differences")


def check_cutover(
    checks: Mapping[str, DataFrame], owner_key: str, into: CatalogTable
) -> CutoverResult:
    """Store each owner's difference count per check, with a ``ready`` flag that is true if all counts are zero.

    Overwrites the table ``into``. Differences in rows with a null owner do not block any cutover, so their
    counts are returned separately and logged as a warning.
    """
    check_results_df = union_by_name(
        df.withColumnRenamed("differences", name) for name, df in checks.items()
    )
    totals_df = check_results_df.groupBy("owner").agg(
        *(total(quoted(name)).alias(name) for name in checks)
    )
    readiness_df = totals_df.withColumn(
        "ready", all_of(col(quoted(name)) == 0 for name in checks)
    )

    def store(df: DataFrame) -> DataFrame:
        return into.save(
            df.where("owner IS NOT NULL").withColumnRenamed("owner", owner_key),
            replace=True,
        )

    stored_df, unowned_counts = store_with_metrics(
        readiness_df,
        store,
        **{name: total(quoted(name), isnull("owner")) for name in checks},
    )
    if any(unowned_counts.values()):
        logger.warning("Differences in rows without %s: %s", owner_key, unowned_counts)
    return CutoverResult(stored_df, unowned_counts)


def _count_diffs_per_owner(
    pair: TablePair, owner_key: str, diff_count_sql: str
) -> DataFrame:
    owner_column = pair.shared(owner_key)
    counts_df = count_distinct_rows_by_side(
        pair.comparing(distinct_columns(*pair.columns, owner_column))
    )
    return counts_df.selectExpr(
        f"{owner_column.slot} AS owner", f"{diff_count_sql} AS differences"
    )
