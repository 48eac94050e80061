"""Tests for counting the row differences that ignoring each column would eliminate."""

import re
from random import Random

import pytest

from tests.support import assert_same_rows, comparable, get_physical_plan
from tieout import align
from tieout.operators import keyless
from tieout.operators.keyless import ignore_column_impact

SCHEMA = "a int, b string, c int, d double, e array<int>"
# Spark's hash functions skip nulls, so rows that differ only in null position cause hash collisions.
VALUES = (
    [None, 1, 2],
    [None, "", " ", "x", " x ", "X"],
    [None, 1, 2],
    [None, 0.0, -0.0, float("nan")],
    [None, [], [1]],
)


def reference_column_impact(left, right):
    def drop_and_deduplicate(rows, ignored_index):
        trimmed = ((a, b and b.strip(" "), *rest) for a, b, *rest in rows)
        return {
            comparable([value for i, value in enumerate(row) if i != ignored_index])
            for row in trimmed
        }

    def count_unmatched(ignored_index):
        return len(
            drop_and_deduplicate(left, ignored_index)
            ^ drop_and_deduplicate(right, ignored_index)
        )

    return [
        (name, count_unmatched(i), count_unmatched(None) - count_unmatched(i))
        for i, name in enumerate("ABCDE")
    ]


def get_shuffle_keys(df):
    return " ".join(
        re.findall(r"Exchange hashpartitioning\((.*)\)", get_physical_plan(df))
    )


@pytest.mark.parametrize(
    "limits",
    [{}, {"CROWDED_ROWS": 6}, {"CROWDED_ROWS": 0}, {"FILTER_BUCKETS": 1}],
    ids=str,
)
@pytest.mark.parametrize("has_right_rows", [True, False])
def test_column_impact_is_exact_with_nulls_duplicates_and_empty_side(
    frame, monkeypatch, limits, has_right_rows
):
    for name, limit in limits.items():
        monkeypatch.setattr(keyless, name, limit)
    rng = Random(0)
    rows = [tuple(map(rng.choice, VALUES)) for _ in range(90)]
    left = rows[:70] + rows[:30]
    right = rows[15:] if has_right_rows else []
    assert_same_rows(
        ignore_column_impact(align(frame(SCHEMA, *left), frame(SCHEMA, *right))),
        reference_column_impact(left, right),
    )


def test_ignoring_the_only_column_eliminates_all_differences(spark):
    assert_same_rows(
        ignore_column_impact(align(spark.range(3), spark.range(1, 5))), [("ID", 0, 3)]
    )


def test_non_skewed_groups_are_expanded_only_after_shuffle(spark):
    left_df = spark.range(100).selectExpr("id AS a", "id AS b", "id AS c")
    right_df = spark.range(100).selectExpr(
        "id AS a", "id AS b", "IF(id < 10, NULL, id) AS c"
    )
    result_df = ignore_column_impact(align(left_df, right_df))
    assert_same_rows(result_df, [("A", 20, 0), ("B", 20, 0), ("C", 0, 20)])
    assert "rest" not in get_shuffle_keys(result_df)


def test_skewed_group_is_partitioned_by_remaining_columns(spark):
    left_df, right_df = (
        spark.range(start, 2000).selectExpr("1 AS a", "id AS b", "1 AS c", "id AS d")
        for start in (0, 5)
    )
    result_df = ignore_column_impact(align(left_df, right_df))
    assert_same_rows(result_df, [(name, 5, 0) for name in "ABCD"])
    assert "rest" in get_shuffle_keys(result_df)


def test_matched_rows_are_pruned_unless_an_unmatched_row_shares_their_half_hash(frame):
    hashed_df = frame(
        "half_hash long, left_rows long, right_rows long",
        (1, 1, 1),
        (1, 2, 1),
        (2, 1, 1),
        (2, 0, 1),
    )
    non_skewed_df, skewed_df = keyless._split_candidate_groups(hashed_df, max_members=2)
    assert_same_rows(non_skewed_df.select("half_hash"), [(2,), (2,)])
    assert skewed_df.isEmpty()
