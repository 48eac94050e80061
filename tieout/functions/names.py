"""Helpers for quoting and formatting column names and detecting duplicates."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame

from tieout.errors import ComparisonError

LIST_SEPARATOR = ", "


def quoted(name: str) -> str:
    """Quote an identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def format_names(names: Iterable[str]) -> str:
    """Format names for reports: upper-cased, sorted and comma-separated."""
    return LIST_SEPARATOR.join(sorted(name.upper() for name in names))


def find_duplicate_names(names: Iterable[str]) -> list[str]:
    """Return the upper-cased names that occur more than once, ignoring case."""
    return [
        name
        for name, count in Counter(name.upper() for name in names).items()
        if count > 1
    ]


def with_distinct_names(result: DataFrame) -> DataFrame:
    """Return ``result``, or raise if column names collide, as when an input column matches a generated one."""
    if duplicates := find_duplicate_names(result.columns):
        raise ComparisonError(
            f"The result would have two columns named {format_names(duplicates)}; rename one"
        )
    return result
