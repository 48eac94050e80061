"""Explains differences in tables that have no key, by leaving out one column at a time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    get,
    lit,
    pmod,
    when,
)

from tieout.functions.values import as_text, choose_by_index, total
from tieout.operators.rows import ONE_SIDED, count_distinct_rows_by_side
from tieout.plans.alignment import TablePair, labels, named, slots, summed_counts
from tieout.plans.joins import broadcast_if_small, lookup_join
from tieout.plans.reshaping import get_shuffle_partitions, union_by_name
from tieout.sources.scratch import checkpointed, store_with_metrics

# A group is skewed if it exceeds both this row count and this fraction of all rows, so few qualify at any scale.
CROWDED_ROWS = 1000
CROWDED_SHARE = 1e-5
# Maximum size of the hash filter for rows present on both sides. Its false positive rate rises as it fills.
FILTER_BUCKETS = 1 << 19

_OMITTED = "omitted"
_REST = "rest"


def keyless_near_matches(pair: TablePair) -> DataFrame:
    """For each left-only row, find the columns that are its only difference from some right-only row.

    The result contains the left row, ``COL_NM``, the number of such ``candidates`` and their minimum
    value (``VAL_2``). Candidates are aggregated before the join, so row pairs are never materialized.
    """
    columns = pair.row_columns
    slot_names = slots(columns)
    unmatched_df = checkpointed(count_distinct_rows_by_side(pair).where(ONE_SIDED))
    variants = _explode_omitted_columns(
        unmatched_df, slot_names, lit(list(range(len(slot_names))))
    )
    omitted_value = expr(_masked_struct_sql(slot_names, "="))
    candidates = (
        variants.where("left_rows = 0")
        .groupBy(_OMITTED, _REST)
        .agg(
            count("*").alias("candidates"),
            F.min(
                when(
                    _get_omitted_value(
                        [column.value.isNotNull() for column in columns]
                    ),
                    omitted_value,
                )
            ).alias("smallest"),
        )
    )
    return lookup_join(
        variants.where("right_rows = 0"), candidates, [_OMITTED, _REST], "inner"
    ).select(
        *named(columns),
        choose_by_index(_OMITTED, labels(columns)).alias("COL_NM"),
        "candidates",
        _get_omitted_value(
            [as_text(col(f"smallest.{name}")) for name in slot_names]
        ).alias("VAL_2"),
    )


def ignore_column_impact(pair: TablePair) -> DataFrame:
    """For each column, count the one-sided rows that ignoring it would leave and eliminate.

    Exploding every row once per column would multiply the data volume. However, two rows that differ
    in only one column are equal on the other half of the columns. Rows are therefore grouped by each
    half first, and groups without one-sided rows can be skipped. Each remaining group is shuffled to
    one task and only then exploded, for the columns in which its rows differ. Skewed groups are exploded
    before the shuffle instead, which spreads them across partitions. Halves are matched by hash;
    collisions add work but do not affect correctness.
    """
    slot_names = slots(pair.row_columns)
    is_one_sided = expr(ONE_SIDED)
    row_counts, metrics = store_with_metrics(
        count_distinct_rows_by_side(pair),
        checkpointed,
        row_count=count("*"),
        diff_rows=count_if(is_one_sided),
    )
    half_hashes = (
        f"xxhash64({', '.join([str(half), *slot_names[half::2]])})" for half in (0, 1)
    )
    hashed_df = row_counts.selectExpr(
        "*", f"posexplode(array({', '.join(half_hashes)})) AS (half, half_hash)"
    )
    non_skewed_df, skewed_df = _split_candidate_groups(
        hashed_df, max(CROWDED_ROWS, CROWDED_SHARE * metrics["row_count"])
    )
    other_half_positions = get(
        array(*(lit(list(range(1 - half, len(slot_names), 2))) for half in (0, 1))),
        col("half"),
    )
    variants = [
        _explode_omitted_columns(
            _find_neighbour_rows(non_skewed_df, slot_names),
            slot_names,
            array_intersect(other_half_positions, "differing"),
        ),
        _explode_omitted_columns(skewed_df, slot_names, other_half_positions),
    ]
    one_sided_count = count_if(is_one_sided).alias("were_lone")
    aggregated_dfs = (
        df.groupBy("half_hash", _OMITTED, _REST).agg(one_sided_count, *summed_counts())
        for df in variants
    )
    column_defaults = pair.spark.range(len(slot_names), numPartitions=1).selectExpr(
        "id", "0"
    )
    return (
        union_by_name(
            df.selectExpr(_OMITTED, f"were_lone - int({ONE_SIDED}) AS saved")
            for df in aggregated_dfs
        )
        .union(column_defaults)
        .groupBy(choose_by_index(_OMITTED, labels(pair.row_columns)).alias("COL_NM"))
        .agg(
            (metrics["diff_rows"] - total("saved")).alias("diff_rows"),
            total("saved").alias("rows_saved"),
        )
    )


def _split_candidate_groups(
    hashed_df: DataFrame, max_members: float
) -> tuple[DataFrame, DataFrame]:
    """Split groups with a one-sided row into non-skewed and skewed rows; the former may include false positives.

    Only hashes are shuffled to find the groups. A row present on both sides is filtered out, unless its
    group shares a hash bucket with a group that mixes such rows with one-sided ones.
    """
    is_skewed = col("members") > max_members
    is_mixed = expr("lone > 0 AND lone < members")
    group_sizes = hashed_df.groupBy("half_hash").agg(
        count("*").alias("members"), expr(f"count_if({ONE_SIDED}) AS lone")
    )
    groups = checkpointed(group_sizes.where(is_skewed | is_mixed))
    bucket = pmod("half_hash", FILTER_BUCKETS).alias("bucket")
    skewed_groups = broadcast_if_small(groups.where(is_skewed))
    mixed_buckets = broadcast_if_small(
        groups.where(is_mixed).select(bucket, lit(True).alias("mixed")).distinct()
    )
    non_skewed_df = lookup_join(
        hashed_df, skewed_groups, ["half_hash"], "left_anti"
    ).select("*", bucket)
    return (
        lookup_join(non_skewed_df, mixed_buckets, ["bucket"]).where(
            f"mixed OR {ONE_SIDED}"
        ),
        lookup_join(
            hashed_df, skewed_groups.where("lone > 0"), ["half_hash"], "left_semi"
        ),
    )


def _find_neighbour_rows(hashed_df: DataFrame, slot_names: Sequence[str]) -> DataFrame:
    """Return the rows of multi-row groups, with the positions of each group's ``differing`` columns."""
    group_window = Window.partitionBy("half_hash")
    first_values = (
        first(name).over(group_window).alias(f"{name}_first") for name in slot_names
    )
    diff_flags = (
        bool_or(expr(f"NOT {name} <=> {name}_first")).over(group_window)
        for name in slot_names
    )
    diff_positions = array(
        *(when(condition, position) for position, condition in enumerate(diff_flags))
    )
    # Double the partitions: each row can appear twice, once per half, and is about to be exploded.
    return (
        hashed_df.repartition(
            2 * get_shuffle_partitions(hashed_df.sparkSession), "half_hash"
        )
        .select("*", count("*").over(group_window).alias("members"), *first_values)
        .where("members > 1")
        .withColumn("differing", diff_positions)
    )


def _explode_omitted_columns(
    rows: DataFrame, slot_names: Sequence[str], positions: Column
) -> DataFrame:
    """Explode each row by column position, adding the position and a struct of the row with that column nulled."""
    return rows.withColumn(_OMITTED, explode(positions)).withColumn(
        _REST, expr(_masked_struct_sql(slot_names, "<>"))
    )


def _masked_struct_sql(slot_names: Sequence[str], comparison: str) -> str:
    """Build SQL for a struct of all columns, nulling those whose position fails ``comparison`` with the omitted one."""
    fields = (
        f"IF({_OMITTED} {comparison} {position}, {name}, NULL) AS {name}"
        for position, name in enumerate(slot_names)
    )
    return f"struct({', '.join(fields)})"


def _get_omitted_value(values: Sequence[Column]) -> Column:
    return get(array(*values), col(_OMITTED))
