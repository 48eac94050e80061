"""Coarse categorical features of values and their changes, for use in model training."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    datediff,
    lit,
    log2,
    lower,
    rint,
    signum,
    trim,
    try_divide,
    when,
    year,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from tieout.functions.text import folded
from tieout.functions.timestamps import timestamp_mismatch_cause
from tieout.functions.values import as_text


def magnitude_bucket(number: Column) -> Column:
    """Return a number's signed log2 bucket as a string."""
    number = number.cast("double")
    return as_text(signum(number) * rint(log2(F.abs(number) + 1)))


def value_bucket(value: Column, data_type: DataType) -> Column:
    """Bucket fractional numbers by magnitude, dates and timestamps by year, and other types by trimmed value."""
    if isinstance(data_type, FractionalType):
        bucket = magnitude_bucket(value)
    elif isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        bucket = as_text(year(value))
    else:
        bucket = trim(as_text(value))
    return coalesce(bucket, lit("null"))


def classify_change(new: Column, old: Column, data_type: DataType) -> Column:
    """Return the type of change between two differing values, such as ``negated`` or ``respelled``."""
    if isinstance(data_type, FractionalType):
        new, old = new.cast("double"), old.cast("double")
        change_type = (
            when(new == -old, "negated")
            .when(new == F.round(old), "rounded")
            .when(F.abs(new - old) < 0.05, "cents")
            .otherwise(
                concat(
                    lit("percent "),
                    magnitude_bucket(100 * try_divide(new - old, F.abs(old))),
                )
            )
        )
    elif isinstance(data_type, IntegralType):
        change_type = magnitude_bucket(new.cast("double") - old.cast("double"))
    elif isinstance(data_type, DateType):
        change_type = magnitude_bucket(datediff(new, old))
    elif isinstance(data_type, (TimestampType, TimestampNTZType)):
        change_type = timestamp_mismatch_cause(new, old)
    else:
        new, old = as_text(new), as_text(old)
        change_type = (
            when(lower(new) == lower(old), "letter case")
            .when(folded(new) == folded(old), "respelled")
            .when(old.startswith(new) | new.startswith(old), "truncated")
            .otherwise(concat_ws(" to ", old, new))
        )
    return (
        when(new.isNull() & (as_text(old) == ""), "blank to null")
        .when(new.isNull(), "lost")
        .when(old.isNull(), "filled")
        .otherwise(change_type)
    )
