"""Infers human-readable descriptions of the transformations that convert an old value to a new one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    datediff,
    left,
    length,
    lit,
    lower,
    struct,
    substr,
    try_divide,
    try_subtract,
    upper,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tieout.functions.timestamps import truncate_to_second, zone_shift_hours
from tieout.functions.values import as_text

Line = tuple[float, float]


def infer_transformations(
    old: Column, new: Column, data_type: DataType, lines: Sequence[Line] = ()
) -> Column:
    """Return an array of the transformations that convert ``old`` to a different ``new``. It may contain nulls.

    Most can be inferred from the two values alone. A linear transformation with both a factor and an
    offset cannot, so the candidates to test on fractional values are passed as ``lines``.
    """
    candidates = [
        coalesce(_format_description("set to %s", shown(new)), lit("set to null"))
    ]
    if isinstance(data_type, StringType):
        candidates += _infer_text_transformations(old, new)
    elif isinstance(data_type, FractionalType):
        candidates += _infer_numeric_transformations(old, new, data_type, lines)
    elif isinstance(data_type, IntegralType):
        candidates.append(_format_description("add %s", try_subtract(new, old)))
    elif isinstance(data_type, DateType):
        candidates.append(_format_description("move by %s days", datediff(new, old)))
    elif isinstance(data_type, (TimestampType, TimestampNTZType)):
        candidates.append(
            _format_description("move by %s hours", zone_shift_hours(new, old))
        )
        candidates.append(when(new == truncate_to_second(old), "cut to whole seconds"))
    return array(*candidates)


def shown(value: Column) -> Column:
    """Wrap a value in double quotes, preserving nulls."""
    return _format_description('"%s"', value)


def spelled_out(text: str) -> str:
    """Escape tabs, non-breaking spaces and other non-printable characters."""
    return "".join(
        character if character.isprintable() else ascii(character)[1:-1]
        for character in text
    )


def fit_line_through_points(low: Column, high: Column) -> Column:
    """Return the rounded ``factor`` and ``offset`` of the line through two (``old``, ``new``) structs."""
    factor = F.round(try_divide(high["new"] - low["new"], high["old"] - low["old"]), 4)
    return struct(
        factor.alias("factor"),
        F.round(low["new"] - factor * low["old"], 2).alias("offset"),
    )


def _infer_text_transformations(old: Column, new: Column) -> list[Column]:
    return [
        when(new == lower(old), "change to lower case"),
        when(new == upper(old), "change to upper case"),
        when(
            new.startswith(old),
            _format_description("append %s", shown(substr(new, length(old) + 1))),
        ),
        when(
            new.endswith(old),
            _format_description(
                "prepend %s", shown(left(new, length(new) - length(old)))
            ),
        ),
        when(
            old.startswith(new),
            _format_description("cut to %s characters", length(new)),
        ),
    ]


def _infer_numeric_transformations(
    old: Column, new: Column, data_type: DataType, lines: Sequence[Line]
) -> list[Column]:
    # A computed amount may have been rounded up or down to the column's scale.
    tolerance = (
        0.501 * 10.0**-data_type.scale
        if isinstance(data_type, DecimalType)
        else F.abs(new) * 1e-9
    )

    def matches_line(factor: Column | float, offset: float) -> Column:
        return (
            F.abs(old.cast("double") * factor + offset - new.cast("double"))
            <= tolerance
        )

    ratio = F.round(try_divide(new.cast("double"), old.cast("double")), 3)
    return [
        when(new == F.round(old), "round to a whole number"),
        _format_description("add %s", try_subtract(new, old)),
        when(matches_line(ratio, 0.0), _format_description("multiply by %s", ratio)),
        *(
            when(matches_line(factor, offset), f"multiply by {factor} and add {offset}")
            for factor, offset in lines
        ),
    ]


def _format_description(template: str, value: Column) -> Column:
    """Substitute ``value`` for the template's ``%s`` placeholder. Return null if ``value`` is null."""
    prefix, suffix = template.split("%s")
    return concat(lit(prefix), as_text(value), lit(suffix))
