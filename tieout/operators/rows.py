"""Row-level comparisons that find rows present in only one table, without requiring a key.

The tables are unioned and grouped by their values, so each is scanned once and shuffled once, and
partial aggregation combines duplicate rows before the shuffle. Grouping uses the actual values
rather than a hash, which keeps the result exact.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tieout.functions.names import format_names, quoted, with_distinct_names
from tieout.functions.values import total
from tieout.plans.alignment import TablePair, is_left, named, side_counts, slots

SRC = "src"
DEFAULT_LABELS = ("left", "right")
ONE_SIDED = "left_rows = 0 OR right_rows = 0"

_SORT_ENTRY = re.compile(
    r"(?P<value>.+?)(\s+(?P<direction>asc|desc))?(\s+nulls\s+(?P<nulls>first|last))?",
    re.I | re.S,
)


def tag_source(df: DataFrame, label: str) -> DataFrame:
    """Prepend a ``src`` column containing the side's label."""
    return with_distinct_names(df.select(lit(label).alias(SRC), "*"))


def union_sides(
    pair: TablePair, labels: tuple[str, str] = DEFAULT_LABELS, *, trim: bool = True
) -> DataFrame:
    """Union both sides using the common column names, and tag each row with its side."""
    return with_distinct_names(
        pair.stacked(trim=trim).select(
            side_label(is_left(), labels), *named(pair.row_columns)
        )
    )


def side_label(from_left: Column, labels: tuple[str, str] = DEFAULT_LABELS) -> Column:
    return when(from_left, labels[0]).otherwise(labels[1]).alias(SRC)


def count_distinct_rows_by_side(pair: TablePair) -> DataFrame:
    """Return each distinct row, using slot names, with its ``left_rows`` and ``right_rows`` counts."""
    return pair.stacked().groupBy(*slots(pair.row_columns)).agg(*side_counts())


def row_count_aggregates() -> dict[str, Column]:
    """Return aggregates over ``count_distinct_rows_by_side`` for each side's total and one-sided row counts."""
    return {
        "left_rows": total("left_rows"),
        "right_rows": total("right_rows"),
        "left_only": F.expr("count_if(right_rows = 0)"),
        "right_only": F.expr("count_if(left_rows = 0)"),
    }


def one_sided_rows(
    pair: TablePair,
    counts_df: DataFrame,
    labels: tuple[str, str] = DEFAULT_LABELS,
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the rows of ``counts_df`` found on only one side: ``src``, then the values with public column names."""
    new_names = {old.upper(): new for old, new in (rename or {}).items()}
    values = (
        column.value.alias(new_names.get(column.label, column.name))
        for column in pair.row_columns
    )
    return with_distinct_names(
        counts_df.where(ONE_SIDED).select(
            side_label(F.expr("right_rows = 0"), labels), *values
        )
    )


def table_diff(
    pair: TablePair,
    *,
    labels: tuple[str, str] = DEFAULT_LABELS,
    rename: Mapping[str, str] | None = None,
    order_by: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Return the distinct rows found on exactly one side, tagged with that side in ``src``.

    Strings are trimmed and equality is null-safe. A changed record appears once per side; a row
    that differs only in its duplicate count is not reported (see ``multiset_diff``).

    Args:
        labels: The ``src`` values for the left and right sides.
        rename: Output column renames. These do not affect matching.
        order_by: Sort the result using ``order_diff``. The result is unsorted by default.
    """
    diff_df = one_sided_rows(pair, count_distinct_rows_by_side(pair), labels, rename)
    return diff_df if order_by is None else order_diff(diff_df, order_by)


def order_diff(diff_df: DataFrame, order_by: Sequence[Column | str] = ()) -> DataFrame:
    """Sort one-sided rows by the given columns and then by ``src``.

    An entry is a ``Column``, or a name or SQL expression with an optional direction, such as
    ``"premium desc nulls first"``. All other columns act as tiebreakers: without them, rows with
    equal sort keys, or all rows of one side, would have to be sorted by a single task.
    """
    column_names = {name.upper(): name for name in diff_df.columns}
    sort_keys = [
        entry if isinstance(entry, Column) else _parse_sort_order(entry, column_names)
        for entry in order_by
    ]
    return diff_df.orderBy(*sort_keys, *map(quoted, diff_df.columns))


def left_only(pair: TablePair) -> DataFrame:
    """Return the distinct left rows that are missing from the right side."""
    return (
        count_distinct_rows_by_side(pair)
        .where("right_rows = 0")
        .select(*named(pair.row_columns))
    )


def right_only(pair: TablePair) -> DataFrame:
    """Return the distinct right rows that are missing from the left side."""
    return (
        count_distinct_rows_by_side(pair)
        .where("left_rows = 0")
        .select(*named(pair.row_columns))
    )


def multiset_diff(pair: TablePair) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between sides, with both counts.

    Unlike ``table_diff``, this detects added or removed duplicates, such as a row loaded twice.
    """
    count_columns = col("left_rows").alias("left_count"), col("right_rows").alias(
        "right_count"
    )
    mismatched_df = count_distinct_rows_by_side(pair).where("left_rows <> right_rows")
    return with_distinct_names(
        mismatched_df.select(*named(pair.row_columns), *count_columns)
    )


def row_counts(pair: TablePair, labels: tuple[str, str] = DEFAULT_LABELS) -> DataFrame:
    """Return one row per side with its ``row_count``, including duplicates. No columns are read."""
    left_df, right_df = (
        tag_source(side.rows.agg(count("*").alias("row_count")), label)
        for side, label in zip(pair.sides, labels, strict=True)
    )
    return left_df.union(right_df)


def diff_count(diff_df: DataFrame) -> DataFrame:
    """Return a single row with the row count of a comparison result as ``diff_rows``."""
    return diff_df.agg(count("*").alias("diff_rows"))


def reconcile_report(pair: TablePair) -> DataFrame:
    """Return a single row with both row counts, the one-sided row count and the unmatched columns."""
    totals = row_count_aggregates()
    return count_distinct_rows_by_side(pair).agg(
        totals["left_rows"].alias("left_rows"),
        totals["right_rows"].alias("right_rows"),
        (totals["left_only"] + totals["right_only"]).alias("diff_rows"),
        lit(format_names(pair.left_only_columns)).alias("left_only_columns"),
        lit(format_names(pair.right_only_columns)).alias("right_only_columns"),
    )


def _parse_sort_order(entry: str, column_names: Mapping[str, str]) -> Column:
    if entry.upper() in column_names:
        return col(quoted(column_names[entry.upper()]))
    expr, direction, null_order = _SORT_ENTRY.fullmatch(entry.strip()).group(
        "value", "direction", "nulls"
    )
    column = F.expr(
        quoted(column_names[expr.upper()]) if expr.upper() in column_names else expr
    )
    descending = (direction or "").lower() == "desc"
    nulls_last = null_order.lower() == "last" if null_order else descending
    if descending:
        return column.desc_nulls_last() if nulls_last else column.desc_nulls_first()
    return column.asc_nulls_last() if nulls_last else column.asc_nulls_first()
