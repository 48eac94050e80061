"""Counts each key's pairs by mismatch pattern: the set of columns in which they differ.

The pairs of a skewed key are counted without being materialized. For any column,

    mismatching pairs = all pairs - matching pairs.

Both terms are smaller subproblems. For matching pairs the column is *pinned*: the rows are split into one
group per value. For all pairs it is *freed*: its values are nulled out, and the resulting duplicate rows
are merged. Large groups are split this way, one column at a time, until one side has few distinct
rows. Only then are the rows joined and the subtractions applied (inclusion-exclusion).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    concat,
    count_if,
    explode,
    expr,
    lit,
    struct,
    when,
)

from tieout.functions.values import any_of, names_where
from tieout.plans.alignment import TablePair, side_counts, slots, summed_counts
from tieout.plans.joins import lookup_join
from tieout.plans.pairing import PAIRS, route_by_skew, plain_pairs
from tieout.plans.reshaping import union_by_name
from tieout.sources.scratch import store_with_metrics, staged

PATTERN = "pattern"
FEW_ROWS = 8

_PINNED, _FREED = "=", "*"


def pattern_counts(pair: TablePair) -> DataFrame:
    """Return the keys under their slot names, with a sorted, non-empty ``PATTERN`` and a ``pairs`` count to be summed."""
    mismatch_flags = {column.label: column.value for column in pair.columns}
    return (
        route_by_skew(pair, calm=_flag_each_pair, crowded=_flag_by_splitting)
        .where(any_of(mismatch_flags.values()))
        .select(*slots(pair.keys), names_where(mismatch_flags).alias(PATTERN), "pairs")
    )


def _flag_each_pair(pair: TablePair) -> DataFrame:
    """Return the key, ``pairs``, and a mismatch flag under each compared column's slot name."""
    return plain_pairs(pair).select(
        *(key.left.alias(key.slot) for key in pair.keys),
        *(column.differs.alias(column.slot) for column in pair.columns),
        col(PAIRS).alias("pairs"),
    )


def _flag_by_splitting(pair: TablePair) -> DataFrame:
    key = slots(pair.keys)
    values = slots(pair.columns)
    counts_df = pair.stacked().groupBy(*key, *values).agg(*side_counts())
    counts_df, cardinalities = store_with_metrics(
        counts_df, staged, **{slot: approx_count_distinct(slot) for slot in values}
    )
    # Split on high-cardinality columns first, since pinning them immediately produces small groups.
    values.sort(key=cardinalities.get, reverse=True)
    small_group_dfs = _split_until_small(counts_df, key, values)
    terms_df = _pair_within_groups(union_by_name(small_group_dfs), key, values)
    for position, slot in enumerate(values[: len(small_group_dfs) - 1], start=1):
        subtract_sql = f"explode(IF(substr(splits, {position}, 1) = '{_PINNED}', array(false, true), array(false)))"
        terms_df = terms_df.withColumn("subtract", expr(subtract_sql)).withColumns(
            {
                slot: expr(f"{slot} OR subtract"),
                "pairs": expr("IF(subtract, -pairs, pairs)"),
            }
        )
    return (
        terms_df.groupBy(*key, *values)
        .agg(F.sum("pairs").alias("pairs"))
        .where("pairs > 0")
    )


def _split_until_small(
    counts_df: DataFrame, key: Sequence[str], values: Sequence[str]
) -> list[DataFrame]:
    """Return one DataFrame per split depth, from 0, with the rows of the groups that become small at that depth.

    ``splits`` has one marker character for each column that has been split on.
    """
    current_df = counts_df.withColumn("splits", lit(""))
    small_group_dfs = []
    while True:
        group_cols = [*key, "splits", *values[: len(small_group_dfs)]]
        group_sizes_df = current_df.groupBy(*group_cols).agg(
            expr("least(count_if(left_rows > 0), count_if(right_rows > 0)) AS size")
        )
        is_large = col("size") > FEW_ROWS
        with_size_df = lookup_join(
            current_df, group_sizes_df.where("size > 0"), group_cols, "inner"
        )
        with_size_df, metrics = store_with_metrics(
            with_size_df, staged, large=count_if(is_large)
        )
        small_group_dfs.append(with_size_df.where(~is_large))
        if not metrics["large"]:
            return small_group_dfs
        split_col = values[len(small_group_dfs) - 1]
        current_df = (
            with_size_df.where(is_large)
            .withColumn("mark", explode(lit([_PINNED, _FREED])))
            .withColumns(
                {
                    split_col: when(col("mark") == _PINNED, col(split_col)),
                    "splits": concat("splits", "mark"),
                }
            )
            .groupBy(*key, "splits", *values)
            .agg(*summed_counts())
        )


def _pair_within_groups(
    rows: DataFrame, key: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Count pairs by mismatch flags. Pinned columns always match; freed columns provisionally count as mismatches."""
    split_values_sql = ", ".join(
        f"IF(length(splits) >= {n}, {slot}, NULL)"
        for n, slot in enumerate(values, start=1)
    )
    keyed_df = rows.withColumns(
        {"split_values": expr(f"struct({split_values_sql})"), "row": struct(*values)}
    )
    join_keys = [*key, "splits", "split_values"]
    left_df, right_df = (
        keyed_df.where(f"{side}_rows > 0").selectExpr(
            *join_keys, f"row AS {side}", f"{side}_rows"
        )
        for side in ("left", "right")
    )
    mismatch_flags = (
        expr(
            f"substr(splits, {n}, 1) = '{_FREED}' OR NOT left.{slot} <=> right.{slot} AS {slot}"
        )
        for n, slot in enumerate(values, start=1)
    )
    return (
        left_df.join(right_df, join_keys)
        .groupBy(*key, "splits", *mismatch_flags)
        .agg(expr("sum(left_rows * right_rows) AS pairs"))
    )
