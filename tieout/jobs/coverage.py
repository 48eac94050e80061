"""Reports a comparison's column coverage, so that an empty diff cannot hide skipped columns."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructField

from tieout.functions.values import total
from tieout.jobs.compare import Table, compare_tables
from tieout.plans.alignment import AlignedColumn, Side, align, slots
from tieout.plans.reshaping import cell, melt, union_by_name
from tieout.sources.catalog import CatalogTable


def compare_with_coverage(
    spark: SparkSession, left: Table, right: Table, into: CatalogTable, **alignment: Any
) -> DataFrame:
    """Write the row-level diff to ``into`` and return a coverage report with one row per column of either table.

    A column's ``outcome`` is ``left_only``, ``right_only``, ``ignored``, ``converted`` (the data types
    differ) or ``compared``. For the first three, ``left_unchecked`` and ``right_unchecked`` count the non-null
    values that were not compared. Only those columns are scanned to compute the counts.
    """
    compare_tables(spark, left, right, into=into, **alignment)
    pair = align(left.read(spark), right.read(spark), **alignment)
    skipped = [column for column in pair.all_columns if column not in pair.row_columns]

    def count_non_nulls(side: Side) -> DataFrame:
        count_exprs = (
            count(slot).alias(f"{slot}_{side.name}")
            for slot in slots(skipped)
            if slot in side.fields
        )
        return side.rows.agg(count("*"), *count_exprs)

    counts_df = union_by_name(map(count_non_nulls, pair.sides))
    count_columns = [
        name
        for column in skipped
        for name in (column.left_slot, column.right_slot)
        if name in counts_df.columns
    ]

    def get_unchecked_count(name: str) -> Column:
        return col(name) if name in count_columns else lit(0).cast("long")

    cells = (
        cell(
            COL_NM=lit(column.label),
            left_type=lit(_format_type_name(column.left_field)).cast("string"),
            right_type=lit(_format_type_name(column.right_field)).cast("string"),
            outcome=lit(_classify_column(column, is_skipped=column in skipped)),
            left_unchecked=get_unchecked_count(column.left_slot),
            right_unchecked=get_unchecked_count(column.right_slot),
        )
        for column in pair.all_columns
    )
    return melt(
        counts_df.agg(count("*"), *(total(name).alias(name) for name in count_columns)),
        cells,
    )


def _format_type_name(field: StructField | None) -> str | None:
    return field and field.dataType.simpleString().lower().replace(" ", "")


def _classify_column(column: AlignedColumn, is_skipped: bool) -> str:
    if not column.is_shared:
        return "left_only" if column.right_field is None else "right_only"
    if is_skipped:
        return "ignored"
    return (
        "compared"
        if _format_type_name(column.left_field) == _format_type_name(column.right_field)
        else "converted"
    )
