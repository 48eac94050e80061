"""Fast approximate comparisons using sketches: every row is read once, and only the sketches are shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    first,
    get,
    inline,
    lit,
    nullif,
    percentile_approx,
    posexplode,
    sort_array,
    transform,
    trim,
    when,
    zeroifnull,
)

from tieout.functions.sketches import distinct_estimate, jaccard_estimate, theta_sketch
from tieout.functions.values import as_text
from tieout.plans.alignment import (
    AlignedColumn,
    Side,
    TablePair,
    is_left,
    named,
    side_counts,
    slots,
)
from tieout.plans.reshaping import cell

_QUANTILE_ACCURACY = 2000


def approx_distinct_diff(pair: TablePair, tolerance: float = 0.1) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count, per side.

    A column is ``suspect`` if the estimates differ by more than ``tolerance`` times the larger one.
    """

    def build_stats(column: AlignedColumn) -> Column:
        return cell(
            COL_NM=lit(column.label),
            filled=count(column.slot),
            estimate=distinct_estimate(column.value),
        )

    def profile_columns(side: Side) -> DataFrame:
        stats = pair.hashable(side).agg(
            array(*map(build_stats, pair.row_columns)).alias("columns")
        )
        return stats.select(inline("columns")).toDF(
            "COL_NM", f"{side.name}_filled", f"{side.name}_distinct"
        )

    stat_names = ("left_filled", "right_filled", "left_distinct", "right_distinct")
    relative_diff = expr(
        "try_divide(abs(left_distinct - right_distinct), greatest(left_distinct, right_distinct))"
    )
    return (
        profile_columns(pair.left)
        .unionByName(profile_columns(pair.right), allowMissingColumns=True)
        .groupBy("COL_NM")
        .agg(*(F.max(name).alias(name) for name in stat_names))
        .withColumn("suspect", zeroifnull(relative_diff) > tolerance)
    )


def approx_quantile_diff(
    pair: TablePair,
    column_name: str,
    by: Sequence[str] = (),
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Compute approximate percentiles of a column per group and side, to expose scaling and sign errors.

    Each value occurs in the data, and its rank error is at most 0.05% of the group's rows.
    """
    column = pair.shared(column_name)
    group_columns = pair.all_shared(by)

    def estimate_percentiles(side_filter: Column) -> Column:
        return percentile_approx(
            when(side_filter, column.value),
            [pct / 100 for pct in percentiles],
            _QUANTILE_ACCURACY,
        )

    return (
        pair.filled(column)
        .stacked([*group_columns, column])
        .groupBy(*slots(group_columns))
        .agg(
            *side_counts(),
            estimate_percentiles(is_left()).alias("left_values"),
            estimate_percentiles(~is_left()).alias("right_values"),
        )
        .select("*", posexplode(lit(list(percentiles))).alias("position", "pct"))
        .select(
            *named(group_columns),
            "pct",
            "left_rows",
            "right_rows",
            get("left_values", "position").alias("left_value"),
            get("right_values", "position").alias("right_value"),
        )
    )


def column_map_suggestions(
    left: DataFrame, right: DataFrame, min_similarity: float = 0.2
) -> DataFrame:
    """Suggest a column mapping based only on the overlap of the columns' distinct values.

    Returns one row per left and right column, with the estimated Jaccard ``similarity`` of their values
    as trimmed strings. A left column's best match is ``suggested`` if it reaches ``min_similarity``.
    The tables need not share any column names, so this takes unaligned DataFrames.
    """

    def build_sketches(df: DataFrame, alias: str) -> DataFrame:
        positional_df = df.toDF(
            *(f"c{position}" for position in range(len(df.columns)))
        )
        sketches = (
            cell(
                label=lit(label.upper()),
                sketch=theta_sketch(nullif(trim(as_text(col(slot))), lit(""))),
            )
            for label, slot in zip(df.columns, positional_df.columns, strict=True)
        )
        return positional_df.agg(array(*sketches).alias(alias))

    def score_candidate(candidate: Column) -> Column:
        return cell(
            rank=-jaccard_estimate(col("own.sketch"), candidate["sketch"]),
            label=candidate["label"],
        )

    return (
        build_sketches(left, "lefts")
        .unionByName(build_sketches(right, "rights"), allowMissingColumns=True)
        .agg(
            first("lefts", ignorenulls=True).alias("lefts"),
            first("rights", ignorenulls=True).alias("rights"),
        )
        .select(explode("lefts").alias("own"), "rights")
        .select(
            "own.label",
            posexplode(sort_array(transform("rights", score_candidate))).alias(
                "place", "partner"
            ),
        )
        .select(
            col("label").alias("left_column"),
            col("partner.label").alias("right_column"),
            F.abs("partner.rank").alias("similarity"),
            ((col("place") == 0) & (F.abs("partner.rank") >= min_similarity)).alias(
                "suggested"
            ),
        )
    )
