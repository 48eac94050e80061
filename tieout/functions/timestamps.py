"""Arithmetic on ``timestamp_ntz`` values that is independent of the session time zone.

``date_trunc`` and ``timestampdiff`` convert these values to instants first, which shifts timestamps
that fall in a daylight saving gap. These functions avoid that by using subtraction and field extraction.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_part,
    expr,
    lit,
    make_dt_interval,
    minute,
    sequence,
    timestamp_seconds,
    transform,
    trunc,
    when,
)

SECONDS_PER_HOUR = 3600
MAX_ZONE_OFFSET_HOURS = 14


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact, signed number of seconds from ``start`` to ``end``."""
    return (end - start).cast("decimal(20,6)")


def epoch_seconds(ts: Column) -> Column:
    """Return the exact number of seconds since 1970-01-01 00:00:00, without time zone conversion."""
    return seconds_between(expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), ts)


def as_instant(ts: Column) -> Column:
    """Interpret the timestamp as UTC for use in watermarks, which do not accept ``timestamp_ntz``."""
    return timestamp_seconds(epoch_seconds(ts))


def hour_start(ts: Column) -> Column:
    """Truncate the timestamp to the hour."""
    return ts - make_dt_interval(lit(0), lit(0), minute(ts), _seconds(ts))


def month_start(date_or_ts: Column) -> Column:
    """Return the first day of the month."""
    return trunc(date_or_ts.cast("date"), "month")


def truncate_to_second(ts: Column) -> Column:
    """Truncate the timestamp to whole seconds."""
    return ts - make_dt_interval(lit(0), lit(0), lit(0), _seconds(ts) % 1)


def zone_shift_hours(left: Column, right: Column) -> Column:
    """Return ``left - right`` in hours if it is a plausible whole-hour time zone offset, otherwise null."""
    seconds = seconds_between(right, left)
    in_range = F.abs(seconds) <= MAX_ZONE_OFFSET_HOURS * SECONDS_PER_HOUR
    return when(
        in_range & (seconds % SECONDS_PER_HOUR == 0),
        (seconds / SECONDS_PER_HOUR).cast("int"),
    )


def zone_shift_candidates(ts: Column) -> Column:
    """Return an array of the timestamp shifted by each plausible whole-hour offset, including zero."""
    offsets = sequence(lit(-MAX_ZONE_OFFSET_HOURS), lit(MAX_ZONE_OFFSET_HOURS))
    return transform(offsets, lambda hours: ts + make_dt_interval(hours=hours))


def timestamp_mismatch_cause(left: Column, right: Column) -> Column:
    """Classify a timestamp mismatch as ``one_null``, ``whole_hours``, ``fraction_cut`` or ``other``."""
    return (
        when(left.isNull() | right.isNull(), "one_null")
        .when(zone_shift_hours(left, right).isNotNull(), "whole_hours")
        .when(
            (left == truncate_to_second(right)) | (right == truncate_to_second(left)),
            "fraction_cut",
        )
        .otherwise("other")
    )


def _seconds(ts: Column) -> Column:
    return date_part(lit("SECOND"), ts)
