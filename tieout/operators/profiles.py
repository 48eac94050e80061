"""Exact column profile and distribution comparisons that do not require row pairing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    expr,
    isnull,
    lit,
    posexplode,
    try_divide,
    when,
)
from pyspark.sql.types import DataType

from tieout.functions.values import all_of, as_text, choose_by_index, total
from tieout.plans.alignment import IS_LEFT, TablePair, labels, named, side_counts, slots
from tieout.plans.ordered import prepare_ordered_rows
from tieout.plans.reshaping import union_by_name
from tieout.sources.scratch import create_literal_df

_PROFILE_METRICS = ("nulls", "distinct", "min", "max")


def column_profile_diff(pair: TablePair) -> DataFrame:
    """Compare the null count, distinct count, minimum and maximum of every column in either table.

    The ``outcome`` is ``left_only``, ``right_only``, ``same`` or ``changed``. Columns of the same type
    are profiled together, which preserves data types and keeps shuffled rows narrow; a columnar file
    is still read only once.
    """
    data_types = dict.fromkeys(
        field.dataType for side in pair.sides for field in side.fields.values()
    )
    profiles = [
        *(_profile_columns(pair, data_type) for data_type in data_types),
        _build_empty_profile(pair),
    ]
    metrics_match = all_of(
        expr(f"left_{metric} <=> right_{metric}") for metric in _PROFILE_METRICS
    )
    outcome = (
        when(isnull("right_nulls"), "left_only")
        .when(isnull("left_nulls"), "right_only")
        .when(metrics_match, "same")
        .otherwise("changed")
    )
    metric_names = (
        f"{side.name}_{metric}" for metric in _PROFILE_METRICS for side in pair.sides
    )
    merged_df = (
        union_by_name(profiles)
        .groupBy("slot")
        .agg(*(F.max(name).alias(name) for name in ("COL_NM", *metric_names)))
    )
    return merged_df.drop("slot").withColumn("outcome", outcome)


def value_frequency_diff(pair: TablePair) -> DataFrame:
    """Return the per-side count and relative frequency of each value in each compared column."""
    values = posexplode(
        array(*(as_text(column.value) for column in pair.columns))
    ).alias("position", "col_value")
    counts_df = (
        pair.stacked(pair.columns)
        .select(values, IS_LEFT)
        .groupBy("position", "col_value")
        .agg(*side_counts())
    )
    shares = (
        try_divide(f"{side.name}_rows", side.rows.agg(count("*")).scalar()).alias(
            f"{side.name}_share"
        )
        for side in pair.sides
    )
    outcome = "CASE WHEN right_rows = 0 THEN 'left_only' WHEN left_rows = 0 THEN 'right_only' ELSE 'both' END"
    return counts_df.select(
        choose_by_index("position", labels(pair.columns)).alias("COL_NM"),
        "col_value",
        "left_rows",
        "right_rows",
        *shares,
        expr(outcome).alias("outcome"),
    )


def distribution_distance(
    pair: TablePair, column_name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov ``distance`` of a column within each group.

    Nulls are excluded; the distance is null if either side has no values in the group.
    """
    column = pair.shared(column_name)
    group_columns = pair.all_shared(by)
    counts_df = (
        pair.filled(column)
        .stacked([*group_columns, column])
        .groupBy(*slots(group_columns), column.slot)
        .agg(*side_counts())
    )
    cumulative_df = (
        prepare_ordered_rows(counts_df, slots(group_columns), [column.slot])
        .with_sums("left_rows", "right_rows")
        .rows
    )
    left_cdf, right_cdf = (
        expr(
            f"try_divide({side.name}_rows_before + {side.name}_rows, {side.name}_rows_total)"
        )
        for side in pair.sides
    )
    return cumulative_df.groupBy(*named(group_columns)).agg(
        total("left_rows").alias("left_rows"),
        total("right_rows").alias("right_rows"),
        F.max(F.abs(left_cdf - right_cdf)).alias("distance"),
    )


def _profile_columns(pair: TablePair, data_type: DataType) -> DataFrame:
    """Compute metrics per ``slot`` for columns of one type. A metric is null if its side has no qualifying rows."""
    unpivoted_dfs, metric_exprs = [], []
    for side in pair.sides:
        columns = [
            c
            for c in pair.all_columns
            if c.slot in side.fields and side.fields[c.slot].dataType == data_type
        ]
        if columns:
            unpivoted_df = pair.normalized(side, columns).unpivot(
                [], slots(columns), "slot", "value"
            )
            unpivoted_dfs.append(
                unpivoted_df.withColumn(IS_LEFT, lit(side is pair.left))
            )
        count_column = f"{side.name}_rows"
        metric_exprs += [
            f"sum(IF({count_column} > 0 AND value IS NULL, {count_column}, NULL)) AS {side.name}_nulls",
            f"sum(IF({count_column} > 0 AND value IS NOT NULL, 1, NULL)) AS {side.name}_distinct",
            f"string(min(IF({count_column} > 0, value, NULL))) AS {side.name}_min",
            f"string(max(IF({count_column} > 0, value, NULL))) AS {side.name}_max",
        ]
    return (
        union_by_name(unpivoted_dfs)
        .groupBy("slot", "value")
        .agg(*side_counts())
        .groupBy("slot")
        .agg(*map(expr, metric_exprs))
    )


def _build_empty_profile(pair: TablePair) -> DataFrame:
    """Build a default profile with each column's name and zero counts for the sides that have it."""
    rows = []
    for column in pair.all_columns:
        default_counts = [
            0 if column.slot in side.fields else None for side in pair.sides
        ]
        rows.append((column.slot, column.label, *default_counts, *default_counts))
    counts_schema = (
        "left_nulls long, right_nulls long, left_distinct long, right_distinct long"
    )
    return create_literal_df(
        pair.spark, rows, f"slot string, COL_NM string, {counts_schema}"
    )
