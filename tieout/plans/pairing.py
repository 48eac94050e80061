"""Pairs the rows of two tables by join key.

A key with m left and n right rows produces m x n pairs. That is fine for most keys but prohibitive for
a placeholder key or a row that was loaded a million times. Pairing therefore starts by sampling
the key columns, in a single scan of only those columns, and splits the keys into two classes:

* non-skewed (``calm``) keys, usually all of them, use a plain join;
* skewed (``crowded``) keys use a separate strategy. Operators that only count pairs derive their metrics
  from value counts, without pairing. When the pairs themselves are the result, identical rows are
  deduplicated with a count, and the remainder is salted into tiles to spread the join over many tasks.

The sample only selects the strategy. Both strategies produce the same pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from tieout.plans.alignment import (
    AlignedColumn,
    Side,
    TablePair,
    distinct_columns,
    side_counts,
    slots,
)
from tieout.plans.concurrency import run_concurrently
from tieout.plans.joins import broadcast_if_small, lookup_join
from tieout.plans.reshaping import cell, melt, repeat_rows, get_shuffle_partitions
from tieout.sources.scratch import checkpointed, counted

PAIRS = "__pairs"

# A key is treated as skewed if sampling at this fraction suggests that it has at least this many rows.
SAMPLE_SHARE = 0.02
CROWDED_ROWS = 400
ROWS_PER_STRIPE = 512

_MAX_FETCHED_KEYS = 10_000
_MAX_STRIPES = 1024
_STRIPES = ("__left_stripe", "__right_stripe")

PairingStrategy = Callable[[TablePair], DataFrame]


def split_skewed_keys(pair: TablePair) -> tuple[TablePair, TablePair | None]:
    """Return the rows with non-skewed keys, and the rows with skewed keys or None if there are none."""
    pair = pair.keyed()
    if pair.keys_are_calm:
        return pair, None
    if pair.is_one_record:
        return _split_record(pair)
    key_slots = slots(pair.keys)
    sample_df = pair.stacked(pair.keys).sample(SAMPLE_SHARE, seed=0)
    skewed_keys_df = (
        sample_df.groupBy(*key_slots)
        .count()
        .where(col("count") >= CROWDED_ROWS * SAMPLE_SHARE)
        .drop("count")
    )
    collected_keys = skewed_keys_df.limit(_MAX_FETCHED_KEYS + 1).toArrow()
    if not len(collected_keys):
        return pair, None
    is_complete = len(collected_keys) <= _MAX_FETCHED_KEYS
    skewed_keys_df = broadcast_if_small(
        pair.spark.createDataFrame(collected_keys, skewed_keys_df.schema)
        if is_complete
        else skewed_keys_df
    )

    def filter_by_skewed_keys(how: str) -> TablePair:
        return pair.with_rows(
            *(
                lookup_join(side.rows, skewed_keys_df, key_slots, how)
                for side in pair.sides
            )
        )

    return filter_by_skewed_keys("left_anti"), filter_by_skewed_keys("left_semi")


def route_by_skew(
    pair: TablePair, *, calm: PairingStrategy, crowded: PairingStrategy
) -> DataFrame:
    """Apply ``calm`` to the non-skewed keys and ``crowded`` to the skewed keys, then union the results."""
    non_skewed, skewed = split_skewed_keys(pair)
    return calm(non_skewed).unionByName(crowded(skewed)) if skewed else calm(non_skewed)


def weighted_pairs(pair: TablePair, carry: Sequence[AlignedColumn] = ()) -> DataFrame:
    """Return paired rows for aggregation; each row represents ``PAIRS`` identical pairs.

    The result contains the keys, the compared columns and the ``carry`` columns.
    """
    return route_by_skew(
        pair,
        calm=lambda subset: plain_pairs(subset, carry),
        crowded=lambda subset: tiled_pairs(subset, carry),
    )


def map_pairs(
    pair: TablePair, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to the paired rows and return its output once for every pair.

    ``transform`` maps weighted pairs to output rows and must pass ``PAIRS`` through. Identical pairs
    are transformed once and replicated afterwards, so pairs that it filters out are never expanded.
    """
    return route_by_skew(
        pair,
        calm=lambda subset: transform(plain_pairs(subset)).drop(PAIRS),
        crowded=lambda subset: repeat_rows(transform(tiled_pairs(subset)), PAIRS),
    )


def witness_pairs(pair: TablePair) -> DataFrame:
    """Return enough paired rows to determine, for each key and column, whether any pair differs.

    All pairs of a key match on a column if and only if the minimum and maximum values of both sides
    are all equal. A skewed key is reduced to those values, which makes the work linear in its row count.
    """

    def pair_min_max_rows(subset: TablePair) -> DataFrame:
        return plain_pairs(
            subset.with_rows(
                *(_get_min_max_rows(subset, side) for side in subset.sides)
            )
        )

    return route_by_skew(pair, calm=plain_pairs, crowded=pair_min_max_rows).drop(PAIRS)


def plain_pairs(pair: TablePair, carry: Sequence[AlignedColumn] = ()) -> DataFrame:
    """Return weighted pairs from a single inner join, for keys known not to be skewed.

    Two full copies of a table are about the same size, so neither is broadcast, however small its files appear.
    """
    left_df, right_df = (
        side.rows.selectExpr(
            *_alias_with_side_suffix(side, _get_carried_slots(pair, side, carry))
        )
        for side in pair.sides
    )
    right_df = right_df if pair.is_one_record else right_df.hint("merge")
    return left_df.join(
        right_df, _build_join_condition(pair, slots(pair.keys))
    ).withColumn(PAIRS, expr("1L"))


def tiled_pairs(pair: TablePair, carry: Sequence[AlignedColumn] = ()) -> DataFrame:
    """Return weighted pairs for skewed keys, using a join salted on both sides.

    Each side's distinct rows are hashed into salt buckets (stripes). A key's pairs are distributed over
    tiles, one for each combination of a left stripe and a right stripe.
    """
    key_slots = slots(pair.keys)
    deduplicated = pair.with_rows(
        *(
            checkpointed(
                side.rows.groupBy(*_get_carried_slots(pair, side, carry)).count()
            )
            for side in pair.sides
        )
    )
    stripe_counts_df = broadcast_if_small(
        deduplicated.stacked(pair.keys)
        .groupBy(*key_slots)
        .agg(*side_counts())
        .where("left_rows > 0 AND right_rows > 0")
        .selectExpr(*key_slots, *map(_stripe_count, pair.sides))
    )
    salted_keys = [*key_slots, *_STRIPES]

    def salt_side(side: Side, other_side: Side) -> DataFrame:
        columns = side.rows.columns
        salted_df = lookup_join(
            side.rows, stripe_counts_df, key_slots, "inner"
        ).selectExpr(
            *columns,
            f"pmod(xxhash64({', '.join(columns)}), {side.name}_stripes) AS __{side.name}_stripe",
            f"explode(sequence(0L, {other_side.name}_stripes - 1)) AS __{other_side.name}_stripe",
        )
        repartitioned_df = salted_df.repartition(
            get_shuffle_partitions(pair.spark), *salted_keys
        )
        return repartitioned_df.selectExpr(
            *_alias_with_side_suffix(side, [*columns, *_STRIPES])
        )

    joined_df = salt_side(deduplicated.left, deduplicated.right).join(
        salt_side(deduplicated.right, deduplicated.left),
        _build_join_condition(pair, salted_keys),
    )
    helper_cols = [
        f"{name}_{side.name}" for name in ("count", *_STRIPES) for side in pair.sides
    ]
    return joined_df.withColumn(PAIRS, expr("count_left * count_right")).drop(
        *helper_cols
    )


def _split_record(pair: TablePair) -> tuple[TablePair, TablePair | None]:
    """Check a selected record for skew. It has a single key, so its rows are checkpointed and counted, not sampled."""
    actions = (partial(counted, side.rows, checkpointed) for side in pair.sides)
    (left_df, left_count), (right_df, right_count) = run_concurrently(
        pair.spark, actions
    )
    if left_count + right_count < CROWDED_ROWS:
        return pair.with_rows(left_df, broadcast(right_df)), None
    return pair.with_rows(left_df.limit(0), right_df.limit(0)), pair.with_rows(
        left_df, right_df
    )


def _stripe_count(side: Side) -> str:
    return f"least(ceil({side.name}_rows / {ROWS_PER_STRIPE}), {_MAX_STRIPES}) AS {side.name}_stripes"


def _get_min_max_rows(pair: TablePair, side: Side) -> DataFrame:
    """Return two rows per key: the minimum of every column, treating null as lowest, and the maximum."""
    key_slots = slots(pair.keys)
    value_slots = slots(pair.columns)
    min_struct = cell(
        **{
            slot: expr(f"IF(count({slot}) = count(*), min({slot}), NULL)")
            for slot in value_slots
        }
    )
    max_struct = cell(**{slot: F.max(slot) for slot in value_slots})
    bounds_df = (
        pair.normalized(side)
        .groupBy(*key_slots)
        .agg(min_struct.alias("lowest"), max_struct.alias("highest"))
    )
    return melt(bounds_df, [col("lowest"), col("highest")], keep=key_slots)


def _get_carried_slots(
    pair: TablePair, side: Side, carry: Sequence[AlignedColumn]
) -> list[str]:
    return [
        slot
        for slot in slots(distinct_columns(*pair.row_columns, *carry))
        if slot in side.fields
    ]


def _alias_with_side_suffix(side: Side, names: Sequence[str]) -> list[str]:
    return [f"{name} AS {name}_{side.name}" for name in names]


def _build_join_condition(pair: TablePair, join_keys: Sequence[str]) -> Column:
    operator = "<=>" if pair.is_one_record else "="
    return expr(" AND ".join(f"{key}_left {operator} {key}_right" for key in join_keys))
