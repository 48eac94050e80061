"""Three-way comparison of two systems' changes against a common base snapshot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from tieout.functions.values import as_text, trimmed_columns
from tieout.plans.reshaping import cell, melt
from tieout.sources.feed import UPSERT, ChangeFeed, latest_payload


def three_way_diff(base_df: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Return one row per record and column where either side's latest upsert differs from the base.

    The ``outcome`` is ``left_changed``, ``right_changed``, ``both_alike`` or ``conflict``. Records
    with missing or conflicting base rows have no baseline and are excluded. Base rows and events
    are combined in a single aggregation, which avoids a skewed join on records with many events.
    """

    def build_payload(df: DataFrame) -> Column:
        return struct(*trimmed_columns(df, feed.values)).alias("values")

    keyed_base_df = base_df.dropna(subset=feed.key_columns).select(
        *feed.key_columns, build_payload(base_df)
    )
    upserts_df = feed.of_both_sides().where(col("op") == UPSERT)
    upserts_df = upserts_df.select(
        *feed.key_columns, build_payload(upserts_df), "origin", "event_time", "event_id"
    )
    base_values = when(isnull("origin"), col("values"))
    records_df = (
        keyed_base_df.unionByName(upserts_df, allowMissingColumns=True)
        .groupBy(*feed.key_columns)
        .agg(
            when(F.min(base_values) == F.max(base_values), F.min(base_values)).alias(
                "base"
            ),
            latest_payload(col("values"), feed.from_left).alias("left"),
            latest_payload(col("values"), feed.from_right).alias("right"),
        )
        .where("base IS NOT NULL")
    )
    return melt(records_df, map(_classify_change, feed.values), keep=feed.key_columns)


def _classify_change(name: str) -> Column:
    base, left, right = (
        coalesce(version, "base")[name] for version in ("base", "left", "right")
    )
    left_unchanged = left.eqNullSafe(base)
    right_unchanged = right.eqNullSafe(base)
    outcome = (
        when(right_unchanged, "left_changed")
        .when(left_unchanged, "right_changed")
        .when(left.eqNullSafe(right), "both_alike")
        .otherwise("conflict")
    )
    display_values = {
        "base_value": as_text(base),
        "left_value": as_text(left),
        "right_value": as_text(right),
    }
    return when(
        ~(left_unchanged & right_unchanged),
        cell(COL_NM=lit(name.upper()), **display_values, outcome=outcome),
    )
