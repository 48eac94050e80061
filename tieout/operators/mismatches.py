"""Summaries of paired records: which columns differ, how often, and for which keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    pmod,
    try_divide,
    xxhash64,
)

from tieout.functions.hashing import row_hash
from tieout.functions.values import any_of, as_text, is_text, names_where, total
from tieout.plans.alignment import (
    IS_LEFT,
    AlignedColumn,
    TablePair,
    named,
    side_counts,
    slots,
    summed_counts,
)
from tieout.plans.pairing import route_by_skew, plain_pairs, witness_pairs
from tieout.plans.reshaping import cell, build_sparse_struct, melt, top_per_group
from tieout.sources.scratch import checkpointed

DIFFERING = "differing"

_SUMMARY_METRICS = ("pairs", "diff_pairs", "left_null", "right_null", "padding_only")
_SAMPLE_RESOLUTION = 1_000_000


def column_mismatch_summary(pair: TablePair) -> DataFrame:
    """For each column, count all pairs, mismatches, one-sided nulls and padding-only differences.

    Rows of skewed keys are never paired here. Their metrics are derived from each side's value
    counts, which is linear in the number of rows.
    """
    metrics_df = route_by_skew(
        pair, calm=_summary_from_pairs, crowded=_summary_from_value_counts
    )
    return (
        metrics_df.groupBy("COL_NM")
        .agg(*(total(name).alias(name) for name in _SUMMARY_METRICS))
        .withColumn("diff_share", try_divide("diff_pairs", "pairs"))
    )


def sampled_mismatch_rates(
    pair: TablePair, share: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate each column's mismatch rate from a random ``share`` of the keys.

    Keys are sampled by a seeded hash, so both sides independently select the same keys,
    and only those rows are shuffled.
    """
    cast_keys = (
        col(key.name).cast(key.dataType)
        for key in pair.common_schema(pair.require_keys())
    )
    is_sampled = (
        pmod(xxhash64(lit(seed), *cast_keys), _SAMPLE_RESOLUTION)
        < share * _SAMPLE_RESOLUTION
    )
    summary = column_mismatch_summary(pair.where(is_sampled))
    return summary.selectExpr(
        "COL_NM", "pairs AS sampled_pairs", "diff_pairs", "diff_share"
    )


def differing_keys(pair: TablePair) -> DataFrame:
    """Return the keys with a mismatch, under slot names, with the sorted mismatched column labels in ``DIFFERING``."""
    return (
        witness_pairs(pair)
        .where(any_of(column.differs for column in pair.columns))
        .groupBy(*(key.left.alias(key.slot) for key in pair.keys))
        .agg(
            names_where(
                {column.label: bool_or(column.differs) for column in pair.columns}
            ).alias(DIFFERING)
        )
    )


def review_sample(pair: TablePair, size: int = 20, seed: int = 0) -> DataFrame:
    """For each column, randomly sample up to ``size`` of the keys that have a mismatch in it.

    The keys with the smallest seeded hashes are selected, so the sample is deterministic regardless of
    row order. ``population`` is the exact number of keys to sample from.
    """
    key_slots = slots(pair.keys)
    population_df = checkpointed(differing_keys(pair)).select(
        explode(DIFFERING).alias("COL_NM"), *key_slots
    )
    sample_df = top_per_group(
        population_df,
        ["COL_NM"],
        [row_hash(population_df.schema, seed), *key_slots],
        size,
    )
    population_counts = population_df.groupBy("COL_NM").agg(
        count("*").alias("population")
    )
    return sample_df.join(broadcast(population_counts), "COL_NM").select(
        "COL_NM", *named(pair.keys), "population"
    )


def _summary_from_pairs(pair: TablePair) -> DataFrame:
    def build_metrics(column: AlignedColumn) -> Column:
        left, right = column.left_slot, column.right_slot
        is_string = is_text(column.left_field) and is_text(column.right_field)
        return cell(
            COL_NM=lit(column.label),
            pairs=expr("count(*)"),
            diff_pairs=count_if(column.differs),
            left_null=expr(f"count_if({left} IS NULL AND {right} IS NOT NULL)"),
            right_null=expr(f"count_if({left} IS NOT NULL AND {right} IS NULL)"),
            padding_only=expr(
                f"count_if({left} <> {right} AND trim({left}) = trim({right}))"
                if is_string
                else "0L"
            ),
        )

    return (
        plain_pairs(pair)
        .agg(array(*map(build_metrics, pair.columns)).alias("columns"))
        .select(inline("columns"))
    )


def _summary_from_value_counts(pair: TablePair) -> DataFrame:
    """Derive metrics from value counts: a value in m left and n right rows of a key yields m x n matching pairs."""
    key_slots = slots(pair.keys)
    value_slots = slots(pair.columns)
    untrimmed_df = pair.stacked(trim=False)

    def build_value_struct(column: AlignedColumn) -> Column:
        is_string = is_text(untrimmed_df.schema[column.slot])
        return cell(
            COL_NM=lit(column.label),
            is_null=column.value.isNull(),
            value=build_sparse_struct(
                value_slots, column.slot, f"trim({column.slot})" if is_string else None
            ),
            raw_value=column.value if is_string else as_text(lit(None)),
        )

    return (
        melt(
            untrimmed_df,
            map(build_value_struct, pair.columns),
            keep=[*key_slots, IS_LEFT],
        )
        .groupBy(*key_slots, "COL_NM", "is_null", "value", "raw_value")
        .agg(*side_counts())
        .groupBy(*key_slots, "COL_NM", "is_null", "value")
        .agg(*summed_counts(), expr("sum(left_rows * right_rows) AS identical"))
        .groupBy(*key_slots, "COL_NM")
        .agg(
            *summed_counts(),
            F.sum("identical").alias("identical"),
            expr("sum(left_rows * right_rows) AS agreeing"),
            total("left_rows", col("is_null")).alias("left_nulls"),
            total("right_rows", col("is_null")).alias("right_nulls"),
        )
        .selectExpr(
            "COL_NM",
            "left_rows * right_rows AS pairs",
            "left_rows * right_rows - agreeing AS diff_pairs",
            "left_nulls * (right_rows - right_nulls) AS left_null",
            "right_nulls * (left_rows - left_nulls) AS right_null",
            "agreeing - identical AS padding_only",
        )
    )
