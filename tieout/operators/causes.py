"""Diagnoses why paired values differ: corrupted text or floating-point noise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from tieout.functions.text import mismatch_cause
from tieout.functions.values import as_text, is_finite, within_tolerance
from tieout.operators.cells import unpivot_cells
from tieout.plans.alignment import AlignedColumn, TablePair
from tieout.plans.pairing import PAIRS, map_pairs
from tieout.plans.reshaping import cell, melt


def text_mismatch_causes(pair: TablePair) -> DataFrame:
    """Label each differing text cell with its likely ``cause``, such as letter case or truncation."""

    def classify_mismatches(pairs: DataFrame) -> DataFrame:
        passthrough_columns = [*(key.left_slot for key in pair.keys), PAIRS]
        cause = mismatch_cause(col("left_text"), col("right_text"))
        return melt(
            pairs, map(texts_if_differing, pair.columns), passthrough_columns
        ).select(*pair.paired_keys, "COL_NM", cause.alias("cause"), PAIRS)

    return map_pairs(pair, classify_mismatches)


def numeric_tolerance_diff(
    pair: TablePair, *, absolute: float, relative: float
) -> DataFrame:
    """Return the numeric cells that differ by more than both tolerances, with the difference as ``gap``.

    Values are compared as doubles; ``relative`` is a fraction of the right value.
    """

    def check_tolerance(column: AlignedColumn) -> Column:
        left = column.left.cast("double")
        right = column.right.cast("double")
        delta = when(is_finite(left) & is_finite(right), left - right)
        diff = cell(
            COL_NM=lit(column.label), left_value=left, right_value=right, gap=delta
        )
        return when(~within_tolerance(left, right, absolute, relative), diff)

    return unpivot_cells(pair, check_tolerance, pair.paired_keys)


def texts_if_differing(column: AlignedColumn) -> Column:
    """Build a struct of ``COL_NM``, ``left_text`` and ``right_text`` for paired rows; null if the values match."""
    left = as_text(column.left_trimmed)
    right = as_text(column.right_trimmed)
    return when(
        column.differs, cell(COL_NM=lit(column.label), left_text=left, right_text=right)
    )
