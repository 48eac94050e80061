"""Column mismatch patterns and greedy prioritization of column fixes."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    col,
    count,
    lit,
    size,
    struct,
)

from tieout.errors import ComparisonError
from tieout.functions.names import LIST_SEPARATOR
from tieout.functions.values import total
from tieout.plans.alignment import TablePair, labels, slots
from tieout.plans.pattern_counts import PATTERN, pattern_counts
from tieout.sources.scratch import checkpointed, create_literal_df, store_with_metrics

MAX_PATTERNS_FETCHED = 50_000


def mismatch_patterns(
    pair: TablePair, count_distinct: str, count_name: str = "distinct_values"
) -> DataFrame:
    """Group mismatched row pairs by the set of columns in which they differ.

    For each pattern, return the pair count, the distinct count of the key column
    ``count_distinct`` (aliased as ``count_name``), and the smallest key as an example.
    """
    count_column = pair.shared(count_distinct)
    if count_column not in pair.keys:
        raise ComparisonError(f"{count_column.label} is not a key column")
    return (
        pattern_counts(pair)
        .groupBy(PATTERN, count_column.slot)
        .agg(
            F.sum("pairs").alias("pairs"),
            F.min(struct(*slots(pair.keys))).alias("example"),
        )
        .groupBy(PATTERN)
        .agg(
            F.sum("pairs").alias("pairs"),
            count("*").alias("count"),
            F.min("example").alias("example"),
        )
        .select(
            array_join(PATTERN, LIST_SEPARATOR).alias("diff_columns"),
            "pairs",
            col("count").alias(count_name),
            *(
                col(f"example.{key.slot}").alias(f"example_{key.name}")
                for key in pair.keys
            ),
        )
    )


def greedy_fix_order(pair: TablePair) -> DataFrame:
    """Order column fixes so that each step fully resolves as many mismatched row pairs as possible.

    Spark aggregates the pairs into counts per pattern. The next k steps can only resolve patterns with
    at most k unfixed columns, so only those counts are collected to the driver, with k chosen to bound
    the number of possible patterns. For up to 15 columns, a single collect determines all steps.
    """
    counts_df = pattern_counts(pair).groupBy(PATTERN).agg(F.sum("pairs").alias("pairs"))
    counts_df, metrics = store_with_metrics(
        counts_df, checkpointed, pairs=total("pairs")
    )
    remaining_pairs = metrics["pairs"]
    unfixed_columns = sorted(labels(pair.columns))
    steps = []
    while unfixed_columns:
        lookahead = _choose_lookahead(len(unfixed_columns))
        unfixed_pattern = array_intersect(PATTERN, lit(unfixed_columns))
        candidates_df = (
            counts_df.where(size(unfixed_pattern).between(1, lookahead))
            .groupBy(unfixed_pattern)
            .sum("pairs")
        )
        patterns = [
            (set(pattern), pair_count)
            for pattern, pair_count in candidates_df.collect()
        ]
        for _ in range(lookahead):
            best_column, resolved_pairs = _find_best_fix(patterns, unfixed_columns)
            unfixed_columns.remove(best_column)
            remaining_pairs -= resolved_pairs
            steps.append((len(steps) + 1, best_column, resolved_pairs, remaining_pairs))
    return create_literal_df(
        pair.spark,
        steps,
        "round_no int, COL_NM string, pairs_cleared bigint, pairs_left bigint",
    )


def _choose_lookahead(columns: int) -> int:
    lookahead, num_patterns = 1, columns
    while (
        lookahead < columns
        and num_patterns + comb(columns, lookahead + 1) <= MAX_PATTERNS_FETCHED
    ):
        lookahead += 1
        num_patterns += comb(columns, lookahead)
    return lookahead


def _find_best_fix(
    patterns: Sequence[tuple[set[str], int]], unfixed_columns: Sequence[str]
) -> tuple[str, int]:
    """Return the column whose fix fully resolves the most pairs, and that count. Ties go to the first column."""
    gains = Counter()
    for pattern, pair_count in patterns:
        remaining = pattern.intersection(unfixed_columns)
        if len(remaining) == 1:
            gains[remaining.pop()] += pair_count
    best_column = max(unfixed_columns, key=lambda column: gains[column])
    return best_column, gains[best_column]
