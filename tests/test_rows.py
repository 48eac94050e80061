"""Tests for row-level comparison."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id

from tests.support import assert_same_rows, get_physical_plan
from tieout import (
    ComparisonError,
    align,
    left_only,
    multiset_diff,
    reconcile_report,
    right_only,
    table_diff,
)
from tieout.functions.values import trim_strings
from tieout.operators.summaries import drop_equal_rows
from tieout.queries import insurer
from tieout.sources.scratch import create_literal_df

ROWS_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from([None, 1, 2]),
        st.sampled_from([None, "", " ", "a", " a ", "A", "a\t"]),
    )
)


@settings(max_examples=15, deadline=None, database=None)
@given(left=ROWS_STRATEGY, right=ROWS_STRATEGY)
def test_diffs_match_set_and_multiset_semantics_after_trimming(spark, left, right):
    reordered_df = create_literal_df(spark, right, "N int, T string").select("T", "N")
    pair = align(create_literal_df(spark, left, "n int, t string"), reordered_df)
    left_bag, right_bag = (
        Counter((n, text and text.strip(" ")) for n, text in rows)
        for rows in (left, right)
    )
    unmatched_rows = [("left", *row) for row in left_bag if row not in right_bag]
    unmatched_rows += [("right", *row) for row in right_bag if row not in left_bag]
    assert_same_rows(table_diff(pair), unmatched_rows)
    bag_diff = [
        (*row, left_bag[row], right_bag[row])
        for row in left_bag | right_bag
        if left_bag[row] != right_bag[row]
    ]
    assert_same_rows(multiset_diff(pair), bag_diff)


def test_identical_tables_have_no_differences(spark, odd_tables):
    claims = insurer.read(spark, odd_tables, "claim_new")
    assert table_diff(align(claims, claims)).isEmpty()


def test_left_only_and_right_only_match_spark_subtract(spark, odd_tables):
    pair = insurer.load_postings(spark, odd_tables)
    new_df, old_df = (trim_strings(side.original(pair.columns)) for side in pair.sides)
    assert_same_rows(left_only(pair), new_df.subtract(old_df))
    assert_same_rows(right_only(pair), old_df.subtract(new_df))


def test_widened_types_nans_and_signed_zeros_compare_equal(frame):
    nan_row = (2, None, None, float("nan"))
    left = frame(
        "n int, day date, paid decimal(5,2), x double",
        (1, date(2024, 3, 31), Decimal("0.10"), -0.0),
        nan_row,
    )
    right = frame(
        "n bigint, day timestamp_ntz, paid double, x double",
        (1, datetime(2024, 3, 31), 0.1, 0.0),
        nan_row,
    )
    assert table_diff(align(left, right)).isEmpty()


def test_negative_zero_is_reported_as_zero(frame):
    differences = table_diff(align(frame("x double", (-0.0,)), frame("x double")))
    assert str(differences.first().x) == "0.0"


def test_drop_equal_rows_keeps_only_changed_rows_in_large_diff(spark):
    right = spark.range(3_000_000).selectExpr("id", "0L AS v")
    filtered_pair = drop_equal_rows(
        align(right.selectExpr("int(id) AS id", "int(id % 20 = 0) AS v"), right)
    )
    assert filtered_pair.left.rows.count() == 150_000
    assert table_diff(filtered_pair).count() == 300_000


def test_char_and_varchar_columns_are_trimmed(spark, frame, schema):
    spark.sql(
        f"CREATE TABLE {schema}.padded (code CHAR(5), name VARCHAR(5)) USING parquet"
    )
    spark.sql(f"INSERT INTO {schema}.padded VALUES ('a', ' b ')")
    assert table_diff(
        align(
            spark.table(f"{schema}.padded"),
            frame("code string, name string", ("a", "b")),
        )
    ).isEmpty()


def test_special_column_names_are_preserved(frame):
    names = ["a.b", "back`tick", "left_rows", "two words"]
    left, right = (
        frame("a int, b int, c int, d int", row).toDF(*names)
        for row in ((1, 1, 1, 1), (2, 1, 1, 1))
    )
    differences = table_diff(align(left, right), order_by=["a.b desc", "two words"])
    assert differences.columns == ["src", *names]
    assert [row.src for row in differences.collect()] == ["right", "left"]


def test_input_column_named_src_must_be_renamed(frame):
    pair = align(frame("SRC int", (1,)), frame("src int"))
    with pytest.raises(ComparisonError, match="two columns named SRC"):
        table_diff(pair)
    assert table_diff(pair, rename={"src": "source"}).columns == ["src", "source"]


def test_output_rename_does_not_affect_column_matching(frame):
    pair = align(frame("id int, a int", (1, 1)), frame("id int, b int", (1, 2)))
    assert table_diff(pair, rename={"a": "b"}).isEmpty()


@pytest.mark.parametrize(
    ("order_by", "expected"),
    [
        ([], [None, 2, 1, 3]),
        (["N"], [None, 1, 2, 3]),
        (["n desc"], [3, 2, 1, None]),
        (["n DESC NULLS FIRST"], [None, 3, 2, 1]),
        (["n nulls last"], [1, 2, 3, None]),
        (["n % 2 desc"], [1, 3, 2, None]),
    ],
)
def test_rows_are_ordered_by_sort_expressions_then_label(frame, order_by, expected):
    pair = align(frame("n int", (3,), (1,)), frame("n int", (2,), (None,)))
    assert [
        row.n
        for row in table_diff(pair, labels=("z", "a"), order_by=order_by).collect()
    ] == expected


def test_sorting_only_by_side_does_not_skew_partitions(spark):
    differences = table_diff(
        align(spark.range(3000), spark.range(0)), order_by=[col("src").desc()]
    )
    partition_sizes = differences.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_sizes) < 1500


def test_report_counts_duplicates_as_rows_but_not_as_differences(frame):
    pair = align(
        frame("id int, z int, a int", (1, 0, 0), (1, 0, 0), (2, 0, 0)),
        frame("ID int", (1,), (3,)),
    )
    assert_same_rows(reconcile_report(pair), [(3, 2, 2, "A, Z", "")])


def test_table_diff_prunes_columns_and_uses_one_scan_per_table_and_one_shuffle(
    spark, tiny_tables
):
    plan = get_physical_plan(
        table_diff(
            insurer.load_policies(spark, tiny_tables, columns=["status", "premium"])
        )
    )
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        2,
        1,
        0,
    )
    assert "partial_" in plan
    assert "remark" not in plan
