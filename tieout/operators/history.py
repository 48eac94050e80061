"""Compares versioned tables by latest version, date coverage, and the version effective on a date.

The windows here run over at most one row per entity and calendar day, because rows are aggregated by
day first. However many versions a hot key has, its window size is bounded by the number of days.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    date_add,
    date_sub,
    datediff,
    expr,
    isnull,
    lag,
    last,
    lead,
    least,
    lit,
    struct,
    when,
)

from tieout.functions.names import quoted
from tieout.functions.values import any_of, total
from tieout.operators.rows import side_label
from tieout.plans.alignment import (
    IS_LEFT,
    AlignedColumn,
    TablePair,
    distinct_columns,
    is_left,
    named,
    slots,
)
from tieout.plans.joins import lookup_join
from tieout.plans.reshaping import cell, melt


def latest_version_diff(
    pair: TablePair, *, version: str, newest_by: Sequence[str]
) -> DataFrame:
    """Compare only each key's latest row: the greatest by ``newest_by``, with nulls sorting lowest.

    Returns the keys that are ``left_only`` or ``right_only``, whose latest versions differ
    (``other_version``), or whose compared columns ``changed``, with both sides' latest values.
    """
    version_column = pair.shared(version)
    output_columns = distinct_columns(version_column, *pair.columns)
    sort_columns = distinct_columns(*pair.all_shared(newest_by), *output_columns)
    latest_rows = (
        pair.keyed()
        .filled(version_column)
        .stacked([*pair.keys, *sort_columns])
        .groupBy(*slots(pair.keys))
        .agg(*_latest_row_per_side(sort_columns))
    )

    def differs(column: AlignedColumn) -> Column:
        return expr(f"NOT left_row.{column.slot} <=> right_row.{column.slot}")

    outcome = (
        when(isnull("right_row"), "left_only")
        .when(isnull("left_row"), "right_only")
        .when(differs(version_column), "other_version")
        .when(any_of(map(differs, pair.columns)), "changed")
    )
    values = (
        _side_value(side.name, column)
        for column in output_columns
        for side in pair.sides
    )
    return latest_rows.where(outcome.isNotNull()).select(
        *named(pair.keys), outcome.alias("outcome"), *values
    )


def coverage_period_diff(
    pair: TablePair, *, first_day: str, last_day: str, horizon: date
) -> DataFrame:
    """Return the maximal date ranges in which only one side covers a key.

    Each row covers ``first_day`` to ``last_day`` inclusive; null or later end dates are capped at
    ``horizon``. Periods are never exploded into days: each emits +1 at its start and -1 on the day
    after its end, and a running sum shows where a side's coverage begins and ends.
    """
    start = pair.shared_day(first_day)
    end = pair.shared_day(last_day)
    key_slots = slots(pair.keys)
    capped_end = least(end.value, lit(horizon))
    periods = (
        pair.keyed().stacked([*pair.keys, start, end]).where(start.value <= capped_end)
    )
    boundaries = [
        cell(day=start.value, step=lit(1)),
        cell(day=date_add(capped_end, 1), step=lit(-1)),
    ]
    day_window = Window.partitionBy(*key_slots).orderBy("day")

    def build_coverage_flag(step_column: str) -> Column:
        return (F.sum(step_column).over(day_window) > 0).cast("int")

    return (
        melt(periods, boundaries, keep=[*key_slots, IS_LEFT])
        .groupBy(*key_slots, "day")
        .agg(
            total("step", is_left()).alias("left_steps"),
            total("step", ~is_left()).alias("right_steps"),
        )
        .withColumn(
            "lead",
            build_coverage_flag("left_steps") - build_coverage_flag("right_steps"),
        )
        .withColumn("lead_before", lag("lead", default=0).over(day_window))
        .where("lead <> lead_before")
        .withColumn("next_change", lead("day").over(day_window))
        .where("lead <> 0")
        .select(
            *named(pair.keys),
            side_label(expr("lead > 0")),
            col("day").alias("first_day"),
            date_sub("next_change", 1).alias("last_day"),
            datediff("next_change", "day").alias("day_count"),
        )
    )


def as_of_version_diff(
    pair: TablePair, lookups: DataFrame, *, as_of: str, effective_from: str
) -> DataFrame:
    """Return the point-in-time lookups for which the two sides have different effective rows.

    ``lookups`` has the pair's key columns and the date column ``as_of``. The effective row is the
    key's row with the latest ``effective_from`` on or before that date; ties go to the greatest
    compared columns, in their order. The result adds both sides' compared values to the lookup.
    """
    start = pair.shared_day(effective_from)
    key_slots = slots(pair.require_keys())
    join_keys = [*key_slots, start.slot]
    aligned_lookups = lookups.withColumns(
        {
            **{key.slot: col(quoted(key.name)) for key in pair.keys},
            start.slot: col(quoted(as_of)).cast("date"),
        }
    )
    versions = pair.keyed().filled(start).stacked([*pair.keys, start, *pair.columns])
    as_of_window = Window.partitionBy(*key_slots).orderBy(start.slot)
    mismatches = (
        versions.unionByName(
            aligned_lookups.select(*join_keys), allowMissingColumns=True
        )
        .groupBy(*join_keys)
        .agg(
            *_latest_row_per_side(pair.columns), bool_or(isnull(IS_LEFT)).alias("asked")
        )
        .withColumns(
            {
                row: last(row, ignorenulls=True).over(as_of_window)
                for row in ("left_row", "right_row")
            }
        )
        .where("asked AND NOT left_row <=> right_row")
        .select(
            *join_keys,
            *(
                _side_value(side.name, column)
                for column in pair.columns
                for side in pair.sides
            ),
        )
    )
    return lookup_join(aligned_lookups, mismatches, join_keys, "inner").drop(*join_keys)


def _latest_row_per_side(sort_columns: Sequence[AlignedColumn]) -> list[Column]:
    row = struct(*slots(sort_columns))
    return [
        F.max(when(is_left(), row)).alias("left_row"),
        F.max(when(~is_left(), row)).alias("right_row"),
    ]


def _side_value(side: str, column: AlignedColumn) -> Column:
    return col(f"{side}_row.{column.slot}").alias(f"{side}_{column.name}")
