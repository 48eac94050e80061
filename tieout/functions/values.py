"""Common column expressions used across comparisons."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    get,
    greatest,
    lit,
    trim,
    when,
)
from pyspark.sql.types import CharType, StringType, StructField, VarcharType

from tieout.functions.names import quoted

SAME = "SAME"
DIFF = "DIFF"


def verdict(is_match: Column) -> Column:
    """Return ``SAME`` if the condition is true and ``DIFF`` otherwise. Never returns null."""
    return when(is_match, SAME).otherwise(DIFF)


def as_text(value: Column) -> Column:
    """Cast a value to string so that columns of any type can share one output column."""
    return value.cast("string")


def is_text(field: StructField) -> bool:
    return isinstance(field.dataType, (StringType, CharType, VarcharType))


def trimmed_columns(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the named columns of ``df`` with strings trimmed. Tabs and non-breaking spaces are preserved."""
    return [
        (
            trim(quoted(name)).alias(name)
            if is_text(df.schema[name])
            else col(quoted(name))
        )
        for name in names
    ]


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces from every string column."""
    return df.select(*trimmed_columns(df, df.columns))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return _tree_reduce(operator.and_, list(conditions) or [lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return _tree_reduce(operator.or_, list(conditions) or [lit(False)])


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum a value over the rows matching ``where``, returning zero instead of null if there are none."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))


def choose_by_index(index: Column | str, options: Iterable[str]) -> Column:
    """Look up an option by zero-based index, for plans that shuffle an index instead of a name."""
    index = col(index) if isinstance(index, str) else index
    return get(lit(list(options)), index.cast("int"))


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return a sorted array of the names whose condition is true."""
    return array_compact(
        array(*(when(conditions[name], name) for name in sorted(conditions)))
    )


def is_finite(number: Column) -> Column:
    """Check that a double is not null, NaN or infinite."""
    return coalesce(F.abs(number) < float("inf"), lit(False))


def within_tolerance(
    left: Column, right: Column, abs_tol: float, rel_tol: float
) -> Column:
    """Check whether two doubles match within the greater of an absolute and a relative tolerance.

    The relative tolerance is a fraction of the right value. Null, NaN and infinite values match
    only themselves.
    """
    tolerance = greatest(lit(abs_tol), F.abs(right) * rel_tol)
    is_close = F.abs(left - right) <= tolerance
    return when(is_finite(left) & is_finite(right), is_close).otherwise(
        left.eqNullSafe(right)
    )


def _tree_reduce(
    combine: Callable[[Column, Column], Column], conditions: Sequence[Column]
) -> Column:
    """Reduce as a balanced tree, since chaining a thousand columns would overflow the planner's stack."""
    mid = len(conditions) // 2
    if not mid:
        return conditions[0]
    return combine(
        _tree_reduce(combine, conditions[:mid]), _tree_reduce(combine, conditions[mid:])
    )
