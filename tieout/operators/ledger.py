"""Ledger reconciliation: control totals, running balances and the largest gaps.

Rows are not deduplicated, since identical entries can be separate, valid postings. Gaps are left minus right.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, grouping

from tieout.functions.timestamps import month_start
from tieout.functions.values import total, verdict
from tieout.plans.alignment import (
    AlignedColumn,
    TablePair,
    is_left,
    named,
    side_counts,
    signed_amount,
    slots,
)
from tieout.plans.reshaping import top_per_group


def control_totals_rollup(
    pair: TablePair, *, amount: str, by: Sequence[str], month_of: str
) -> DataFrame:
    """Compare row counts and totals for each prefix of ``by`` and, at the finest grain, each month of ``month_of``.

    ``depth`` is the number of grouping columns in use, which distinguishes a null value from a rolled-up
    column. The tables are aggregated once at the finest grain, and only that result is rolled up.
    """
    amount_col = pair.shared(amount)
    date_col = pair.shared(month_of)
    group_cols = pair.all_shared(by)
    monthly_totals = (
        pair.stacked([*group_cols, date_col, amount_col])
        .groupBy(*slots(group_cols), month_start(date_col.value).alias("month_start"))
        .agg(*side_counts(), *_side_totals(amount_col))
    )
    levels = [*slots(group_cols), "month_start"]
    depth = sum(1 - grouping(level) for level in levels)
    return (
        monthly_totals.groupingSets(
            [levels[:size] for size in range(1, len(levels) + 1)], *levels
        )
        .agg(depth.alias("depth"), *_sum_subtotals(monthly_totals))
        .select(
            "depth",
            *named(group_cols),
            "month_start",
            "left_rows",
            "right_rows",
            "left_total",
            "right_total",
            expr("left_total - right_total")
            .cast(monthly_totals.schema["left_total"].dataType)
            .alias("gap"),
            verdict(expr("left_rows = right_rows AND left_total = right_total")).alias(
                "COMP"
            ),
        )
    )


def largest_gaps(
    pair: TablePair, *, amount: str, owner: str, within: Sequence[str], limit: int
) -> DataFrame:
    """Return the top ``limit`` values of ``owner`` by gross gap within each group.

    A record's gap is its left total minus its right total. ``gross_gap`` sums the absolute gaps,
    so that errors cannot cancel out; ``net_gap`` sums the signed gaps; ``records`` counts the records with a gap.
    """
    amount_col = pair.shared(amount)
    owner_col = pair.shared(owner)
    group_cols = pair.all_shared(within)
    stacked_df = pair.keyed().stacked([*group_cols, owner_col, *pair.keys, amount_col])
    record_gaps = (
        stacked_df.groupBy(*stacked_df.columns[:-2])
        .agg(total(signed_amount(amount_col)).alias("gap"))
        .where("gap <> 0")
    )
    amount_type = record_gaps.schema["gap"].dataType
    owner_gaps = record_gaps.groupBy(*slots(group_cols), owner_col.slot).agg(
        count("*").alias("records"),
        F.sum(F.abs("gap")).cast(amount_type).alias("gross_gap"),
        F.sum("gap").cast(amount_type).alias("net_gap"),
    )
    top_owners = top_per_group(
        owner_gaps, slots(group_cols), [desc("gross_gap"), owner_col.slot], limit
    )
    return top_owners.select(
        *named(group_cols), "place", owner_col.named, "records", "gross_gap", "net_gap"
    )


def running_balance_breaks(
    pair: TablePair, *, account: Sequence[str], day: str, amount: str
) -> DataFrame:
    """Find the date ranges in which an account's running balance differs between the sides.

    A break with a ``closed_on`` was a timing difference; one without is still outstanding. Entries are
    netted per account and day first, so even the busiest account's window partition has at most one
    row per day, and days on which the sides agree are filtered out before the window.
    """
    amount_col = pair.shared(amount)
    date_col = pair.shared_day(day)
    account_cols = pair.all_shared(account)
    daily_movements = (
        pair.filled(date_col, amount_col)
        .stacked([*account_cols, date_col, amount_col])
        .groupBy(*slots(account_cols), date_col.value.alias("day"))
        .agg(F.sum(signed_amount(amount_col)).alias("movement"))
        .where("movement <> 0")
    )
    running_window = Window.partitionBy(*slots(account_cols)).orderBy("day")
    return (
        daily_movements.withColumn(
            "gap",
            F.sum("movement")
            .over(running_window)
            .cast(daily_movements.schema["movement"].dataType),
        )
        .withColumn(
            "opened_on",
            F.max(expr("IF(gap = movement, day, NULL)")).over(running_window),
        )
        .groupBy(*named(account_cols), "opened_on")
        .agg(
            expr("min(IF(gap = 0, day, NULL)) AS closed_on"),
            F.max(F.abs("gap")).alias("peak_gap"),
            expr("max_by(gap, IF(gap = 0, NULL, day)) AS last_gap"),
        )
    )


def split_entry_match(
    pair: TablePair, *, document: Sequence[str], amount: str
) -> DataFrame:
    """Find documents whose two sides do not have the same multiset of amounts.

    The ``outcome`` distinguishes missing or ``unbalanced`` documents from those that balance and were only
    ``split``, ``combined`` or ``redistributed``. Entries without an amount are excluded.
    """
    amount_col = pair.shared(amount)
    document_cols = pair.all_shared(document)
    amount_subtotals = (
        pair.filled(amount_col)
        .stacked([*document_cols, amount_col])
        .groupBy(*slots(document_cols), amount_col.slot)
        .agg(*side_counts(), *_side_totals(amount_col))
    )
    outcome = """CASE
        WHEN right_rows = 0 THEN 'left_only'
        WHEN left_rows = 0 THEN 'right_only'
        WHEN left_total <> right_total THEN 'unbalanced'
        WHEN left_rows > right_rows THEN 'split'
        WHEN left_rows < right_rows THEN 'combined'
        ELSE 'redistributed'
    END"""
    return (
        amount_subtotals.groupBy(*named(document_cols))
        .agg(
            *_sum_subtotals(amount_subtotals),
            expr("bool_or(left_rows <> right_rows) AS uneven"),
        )
        .where("uneven")
        .drop("uneven")
        .withColumn("outcome", expr(outcome))
    )


def _side_totals(amount_col: AlignedColumn) -> list[Column]:
    return [
        total(amount_col.slot, is_left()).alias("left_total"),
        total(amount_col.slot, ~is_left()).alias("right_total"),
    ]


def _sum_subtotals(subtotals: DataFrame) -> list[Column]:
    """Sum counts and totals without widening their types a second time."""
    names = ("left_rows", "right_rows", "left_total", "right_total")
    return [
        F.sum(name).cast(subtotals.schema[name].dataType).alias(name) for name in names
    ]
