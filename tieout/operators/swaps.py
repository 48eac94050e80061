"""Detects values that were moved or swapped between columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, explode, expr, lit

from tieout.functions.values import as_text
from tieout.operators.causes import texts_if_differing
from tieout.plans.alignment import IS_LEFT, TablePair, side_counts, slots
from tieout.plans.pairing import route_by_skew, plain_pairs
from tieout.plans.reshaping import cell


def swapped_column_check(pair: TablePair) -> DataFrame:
    """Count the row pairs in which a right value ``moved`` to a different left column, or ``swapped`` with it.

    Only a pair's mismatched columns are considered. Null and empty values never count as moved.
    """
    return (
        route_by_skew(
            pair, calm=_count_swaps_from_pairs, crowded=_count_swaps_from_value_counts
        )
        .groupBy("from_column", "to_column")
        .agg(F.sum("moved").alias("moved"), F.sum("swapped").alias("swapped"))
        .where("moved > 0")
    )


def _count_swaps_from_pairs(pair: TablePair) -> DataFrame:
    candidates_df = plain_pairs(pair).where(
        sum(column.differs.cast("int") for column in pair.columns) >= 2
    )
    return (
        _explode_cell_pairs(
            candidates_df, array_compact(array(*map(texts_if_differing, pair.columns)))
        )
        .where("one.right_text <> '' AND one.right_text = other.left_text")
        .selectExpr(
            "one.COL_NM AS from_column",
            "other.COL_NM AS to_column",
            "1L AS moved",
            "IF(other.right_text <> '' AND other.right_text = one.left_text, 1L, 0L) AS swapped",
        )
    )


def _count_swaps_from_value_counts(pair: TablePair) -> DataFrame:
    """Count a move from each right row with a value in column A but not B to each left row with it in B but not A."""
    key_slots = slots(pair.keys)
    move_columns = ["from_column", "to_column"]
    cells = array(
        *(
            cell(name=lit(column.label), text=as_text(column.value))
            for column in pair.columns
        )
    )
    return (
        _explode_cell_pairs(pair.stacked(), cells, keep=[*key_slots, IS_LEFT])
        .where("one.text <> '' AND NOT one.text <=> other.text")
        .groupBy(
            *key_slots,
            expr(f"IF({IS_LEFT}, other.name, one.name) AS from_column"),
            expr(f"IF({IS_LEFT}, one.name, other.name) AS to_column"),
            expr("one.text AS value"),
            expr("other.text AS returning"),
        )
        .agg(*side_counts())
        .groupBy(*key_slots, *move_columns, "value")
        .agg(
            expr("sum(left_rows) * sum(right_rows) AS moved"),
            expr("sum(IF(returning <> '', left_rows * right_rows, 0)) AS swapped"),
        )
        .select(*move_columns, "moved", "swapped")
    )


def _explode_cell_pairs(
    df: DataFrame, cells: Column, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each row into all ordered pairs of its cells, as columns ``one`` and ``other``."""
    cells_df = df.select(*keep, cells.alias("cells"))
    return cells_df.withColumn("one", explode("cells")).withColumn(
        "other", explode("cells")
    )
