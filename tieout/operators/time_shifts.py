"""Distinguishes time zone shifts and precision loss from real changes in a timestamp column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    explode,
    expr,
    lit,
    when,
    zeroifnull,
)

from tieout.functions.timestamps import (
    month_start,
    timestamp_mismatch_cause,
    truncate_to_second,
    zone_shift_hours,
    zone_shift_candidates,
)
from tieout.functions.values import total
from tieout.plans.alignment import TablePair, side_counts, slots, summed_counts
from tieout.plans.joins import lookup_join
from tieout.plans.pairing import PAIRS, route_by_skew, plain_pairs
from tieout.plans.reshaping import cell, melt
from tieout.sources.scratch import checkpointed


def timestamp_shift_profile(pair: TablePair, column_name: str) -> DataFrame:
    """Count a timestamp column's mismatched row pairs by month, cause and shift in whole hours.

    A seasonal shift suggests daylight saving time; a constant shift suggests a time zone offset.
    The month is taken from the right value, or from the left if the right is null.
    """
    return (
        route_by_skew(
            pair.comparing([pair.shared(column_name)]),
            calm=_count_shifts_from_pairs,
            crowded=_count_shifts_from_value_counts,
        )
        .groupBy("month_start", "cause", "shift_hours")
        .agg(F.sum("pairs").alias("pairs"))
        .where("pairs > 0")
    )


def _count_shifts_from_pairs(pair: TablePair) -> DataFrame:
    (column,) = pair.columns
    left = column.left.cast("timestamp_ntz")
    right = column.right.cast("timestamp_ntz")
    month = month_start(coalesce(right, left)).alias("month_start")
    return melt(
        plain_pairs(pair).where(column.differs),
        [_classify_shift(left, right, col(PAIRS))],
        keep=[month],
    )


def _count_shifts_from_value_counts(pair: TablePair) -> DataFrame:
    """Count all non-null timestamp pairs as ``other``, then subtract equal pairs and reclassify shifts and truncations.

    Each timestamp has at most 30 candidate matches: its whole-hour shifts and its value truncated to the second.
    """
    key_slots = slots(pair.keys)
    timestamp = col("reading")
    candidate = col("relative")
    timestamp_ntz = pair.columns[0].value.cast("timestamp_ntz").alias("reading")
    counts_df = checkpointed(
        pair.stacked().groupBy(*key_slots, timestamp_ntz).agg(*side_counts())
    )
    non_null_df = counts_df.where(timestamp.isNotNull()).withColumn(
        "month_start", month_start(timestamp)
    )

    key_counts_df = counts_df.groupBy(*key_slots).agg(
        total("left_rows", timestamp.isNotNull()).alias("left_readings"),
        total("left_rows", timestamp.isNull()).alias("left_nulls"),
        total("right_rows", timestamp.isNull()).alias("right_nulls"),
    )
    monthly_counts_df = lookup_join(
        non_null_df.groupBy(*key_slots, "month_start").agg(*summed_counts()),
        key_counts_df,
        key_slots,
    )
    baseline_cells = [
        _build_unshifted_cell("other", expr("left_readings * right_rows")),
        _build_unshifted_cell(
            "one_null", expr("left_nulls * right_rows + left_rows * right_nulls")
        ),
    ]

    candidates = explode(
        array_union(
            zone_shift_candidates(timestamp), array(truncate_to_second(timestamp))
        )
    )
    candidate_counts_df = counts_df.toDF(
        *key_slots, "relative", "left_relatives", "right_relatives"
    )
    matched_df = lookup_join(
        non_null_df.withColumn("relative", candidates),
        candidate_counts_df,
        [*key_slots, "relative"],
        "inner",
    )
    # The join finds a shift from both timestamps, but a truncation only from the one with fractional seconds.
    right_truncated_pairs = when(
        zone_shift_hours(candidate, timestamp).isNull(),
        expr("left_rows * right_relatives"),
    )
    pair_count = expr("left_relatives * right_rows") + zeroifnull(right_truncated_pairs)
    adjustment_cells = [
        _build_unshifted_cell("other", -pair_count),
        when(candidate != timestamp, _classify_shift(candidate, timestamp, pair_count)),
    ]
    return melt(monthly_counts_df, baseline_cells, keep=["month_start"]).union(
        melt(matched_df, adjustment_cells, keep=["month_start"])
    )


def _classify_shift(left: Column, right: Column, pair_count: Column) -> Column:
    return cell(
        cause=timestamp_mismatch_cause(left, right),
        shift_hours=zeroifnull(zone_shift_hours(left, right)),
        pairs=pair_count,
    )


def _build_unshifted_cell(cause: str, pair_count: Column) -> Column:
    return cell(cause=lit(cause), shift_hours=lit(0), pairs=pair_count)
