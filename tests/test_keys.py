"""Tests for candidate key detection."""

import re
from collections import Counter
from itertools import combinations

import pytest

from tests.support import (
    assert_same_rows,
    comparable,
    with_read_counter,
    get_physical_plan,
)
from tieout import align
from tieout.operators.keys import candidate_key_check

NAN = float("nan")
LEFT = [
    (1, "a", 0.0),
    (1, "a", 0.0),
    (2, " a ", NAN),
    (None, "", 1.0),
    (3, None, None),
    (None, None, None),
]
RIGHT = [(1, "a ", -0.0), (2, "A", NAN), (3, " ", NAN), (4, None, 1.0)]


def reference_key_stats(left, right, key_columns):
    def count_non_null_keys(rows):
        trimmed = (
            {"N": n, "T": text and text.strip(" "), "X": comparable(x)}
            for n, text, x in rows
        )
        return Counter(
            key
            for row in trimmed
            if None not in (key := tuple(map(row.get, key_columns)))
        )

    left_counts = count_non_null_keys(left)
    right_counts = count_non_null_keys(right)
    null_counts = len(left) - left_counts.total(), len(right) - right_counts.total()
    pair_count = sum(count * right_counts[key] for key, count in left_counts.items())
    is_key = len(left_counts) == len(left) and len(right_counts) == len(right)
    return (
        ", ".join(key_columns),
        *null_counts,
        len(left_counts),
        len(right_counts),
        len(left_counts & right_counts),
        pair_count,
        is_key,
    )


@pytest.mark.parametrize(
    ("left", "right"), [(LEFT, RIGHT), (RIGHT, RIGHT), ([], LEFT), ([], [])]
)
def test_candidate_key_stats_are_exact_with_nulls_duplicates_and_empty_tables(
    frame, left, right
):
    pair = align(
        frame("n int, t string, x double", *left),
        frame("n bigint, t string, x double", *right),
    )
    expected = [
        reference_key_stats(left, right, columns)
        for size in (1, 2, 3)
        for columns in combinations("NTX", size)
    ]
    assert_same_rows(candidate_key_check(pair, max_columns=3), expected)


def test_null_type_column_counts_all_rows_as_null(spark):
    df = spark.range(2).selectExpr("NULL AS nothing")
    assert_same_rows(
        candidate_key_check(align(df, df)), [("NOTHING", 2, 2, 0, 0, 0, 0, False)]
    )


def test_candidates_are_aggregated_separately_and_input_is_scanned_once(spark):
    df = spark.range(100).selectExpr(
        "id", "id % 7 AS a", "id % 11 AS b", "id % 13 AS c"
    )
    left_df, read_counter = with_read_counter(df, "id")
    result_df = candidate_key_check(align(left_df, df))
    assert len(result_df.collect()) == 10
    assert read_counter.value == 100
    plan = get_physical_plan(result_df)
    assert "Expand" not in plan and "Generate" not in plan
    assert (
        max(keys.count("#") for keys in re.findall(r"Aggregate\(keys=\[(.*?)\]", plan))
        == 2
    )
