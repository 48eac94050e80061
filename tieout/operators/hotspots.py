"""Finds the data segments in which a column's mismatch rate is far above its overall rate."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
)

from tieout.functions.values import as_text
from tieout.plans.alignment import AlignedColumn, TablePair, slots
from tieout.plans.joins import lookup_join
from tieout.plans.pairing import route_by_skew, plain_pairs
from tieout.plans.reshaping import cell, build_sparse_struct, melt
from tieout.sources.scratch import checkpointed

_SEGMENT_COLUMNS = ("attribute_1", "value_1", "attribute_2", "value_2")
_COUNT_COLUMNS = ("pairs", "diff_pairs")


def mismatch_hotspots(
    pair: TablePair, attributes: Sequence[str], min_pairs: int = 10, min_lift: int = 3
) -> DataFrame:
    """Find segments where a column has at least ``min_pairs`` mismatches and ``min_lift`` times its overall rate.

    A segment is the set of pairs whose right row has given values in one or two of the ``attributes``.
    """
    segmenting = [pair.column(name) for name in attributes]
    routes = {
        "calm": partial(_count_pairs, segmenting),
        "crowded": partial(_count_values, segmenting),
    }
    base_counts = checkpointed(route_by_skew(pair, **routes))
    sums = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    segments = (
        _build_segment(*combination)
        for size in (1, 2)
        for combination in combinations(segmenting, size)
    )
    segment_counts = (
        melt(base_counts, segments, keep=["COL_NM", *_COUNT_COLUMNS])
        .groupBy("COL_NM", *_SEGMENT_COLUMNS)
        .agg(*sums)
    )
    column_totals = (
        base_counts.groupBy("COL_NM")
        .agg(*sums)
        .toDF("COL_NM", "all_pairs", "all_diff_pairs")
    )
    # Cross-multiply as decimals to compare the rates without rounding.
    scaled_segment_rate = expr("CAST(diff_pairs AS DECIMAL(19)) * all_pairs")
    scaled_overall_rate = expr("CAST(all_diff_pairs AS DECIMAL(19)) * pairs")
    return (
        segment_counts.join(broadcast(column_totals), "COL_NM")
        .where(
            (col("diff_pairs") >= min_pairs)
            & (scaled_segment_rate >= scaled_overall_rate * min_lift)
        )
        .select("COL_NM", *_SEGMENT_COLUMNS, *_COUNT_COLUMNS)
    )


def _count_pairs(segmenting: Sequence[AlignedColumn], pair: TablePair) -> DataFrame:
    """Count ``pairs`` and ``diff_pairs`` per column and combination of all attributes."""
    counts = (
        cell(COL_NM=lit(c.label), pairs=count("*"), diff_pairs=count_if(c.differs))
        for c in pair.columns
    )
    return (
        plain_pairs(pair, segmenting)
        .groupBy(
            *(
                as_text(attribute.right_trimmed).alias(attribute.right_slot)
                for attribute in segmenting
            )
        )
        .agg(array(*counts).alias("counts"))
        .select("*", inline("counts"))
        .drop("counts")
    )


def _count_values(segmenting: Sequence[AlignedColumn], pair: TablePair) -> DataFrame:
    """Compute the same counts as ``_count_pairs`` without materializing the pairs.

    A right cell differs from all left rows of its key except those with the same value.
    """
    cell_key = [*slots(pair.keys), "COL_NM"]
    attribute_names = [attribute.right_slot for attribute in segmenting]
    value_slots = slots(pair.columns)
    cells = [
        cell(
            COL_NM=lit(column.label),
            value=build_sparse_struct(value_slots, column.slot),
        )
        for column in pair.columns
    ]
    left_cells = melt(pair.normalized(pair.left), cells, keep=slots(pair.keys))
    left_counts = left_cells.groupBy(*cell_key, "value").agg(
        count("*").alias("agreeing")
    )
    left_totals = left_counts.groupBy(*cell_key).agg(
        F.sum("agreeing").alias("partners")
    )
    right_cells = melt(
        pair.normalized(pair.right, [*pair.row_columns, *segmenting]),
        cells,
        keep=[
            *slots(pair.keys),
            *(
                as_text(attribute.value).alias(attribute.right_slot)
                for attribute in segmenting
            ),
        ],
    )
    right_counts = right_cells.groupBy(*cell_key, "value", *attribute_names).count()
    return (
        lookup_join(
            lookup_join(right_counts, left_counts, [*cell_key, "value"]),
            left_totals,
            cell_key,
            "inner",
        )
        .groupBy(*attribute_names, "COL_NM")
        .agg(
            expr("sum(count * partners) AS pairs"),
            expr("sum(count * (partners - zeroifnull(agreeing))) AS diff_pairs"),
        )
    )


def _build_segment(first: AlignedColumn, second: AlignedColumn | None = None) -> Column:
    null_string = as_text(lit(None))
    return cell(
        attribute_1=lit(first.name.lower()),
        value_1=first.right,
        attribute_2=lit(second.name.lower()) if second else null_string,
        value_2=second.right if second else null_string,
    )
