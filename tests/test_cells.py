"""Tests for cell-level diffs of single records and whole tables."""

from datetime import date, datetime

import pytest

from tests.support import assert_same_rows, with_read_counter, get_physical_plan
from tieout import (
    align,
    keyed_diff_long,
    keyed_diff_wide,
    record_diff_long,
    record_diff_wide,
)
from tieout.plans.pairing import split_skewed_keys
from tieout.queries import insurer


@pytest.fixture
def tables(frame):
    left = [
        (1, "a"),
        (2, "a"),
        (3, None),
        (4, None),
        (5, "a"),
        (6, "a"),
        (7, "a"),
        (8, "a"),
        (8, "a"),
        (None, "a"),
    ]
    right = [
        (1, "a"),
        (2, " a  "),
        (3, None),
        (4, ""),
        (5, "A"),
        (6, "a\t"),
        (9, "a"),
        (8, "a"),
        (8, "b"),
        (None, "b"),
    ]
    return frame("id int, Text string", *left), frame("ID bigint, TEXT string", *right)


def test_compares_trimmed_values_and_outputs_raw_values(tables):
    wide_df = keyed_diff_wide(align(*tables, keys=["id"]))
    assert wide_df.columns == ["id", "Text_t1", "TEXT_t2", "TEXT_cmp"]
    unique_key_rows = [
        (1, "a", "a", "SAME"),
        (2, "a", " a  ", "SAME"),
        (3, None, None, "SAME"),
        (4, None, "", "DIFF"),
    ]
    unique_key_rows += [(5, "a", "A", "DIFF"), (6, "a", "a\t", "DIFF")]
    assert_same_rows(
        wide_df, unique_key_rows + [(8, "a", "a", "SAME"), (8, "a", "b", "DIFF")] * 2
    )


def test_long_and_wide_formats_give_same_results(tables):
    pair = align(*tables, keys=["id"])
    assert_same_rows(keyed_diff_long(pair).drop("COL_NM"), keyed_diff_wide(pair))


def test_selector_matching_is_null_safe(tables):
    diff_df = record_diff_long(align(*tables), {"id": None})
    assert_same_rows(diff_df, [("ID", None, None, "SAME"), ("TEXT", "a", "b", "DIFF")])


def test_record_missing_from_one_side_returns_no_rows(tables):
    assert record_diff_wide(align(*tables), {"id": 7}).isEmpty()


def test_selector_can_use_ignored_column(tables):
    assert_same_rows(
        record_diff_wide(align(*tables, ignore=["id"]), {"ID": 5}), [("a", "A", "DIFF")]
    )


def test_string_join_keys_are_not_trimmed(frame):
    left = frame("k string, v int", ("a", 1), ("b", 1))
    right = frame("k string, v int", ("a ", 1), ("b", 2))
    assert_same_rows(
        keyed_diff_wide(align(left, right, keys=["k"])), [("b", 1, 2, "DIFF")]
    )


def test_selector_values_are_treated_as_literals(frame):
    selector = {
        "t": "it's \\ ' OR 1=1 --",
        "d": date(2024, 1, 31),
        "at": datetime(2024, 3, 31, 2, 30),
        "ok": True,
    }
    rows = tuple(selector.values()), ("other", None, None, None)
    df = frame("t string, d date, at timestamp_ntz, ok boolean", *rows)
    values = [row.VAL_1 for row in record_diff_long(align(df, df), selector).collect()]
    assert values == ["2024-03-31 02:30:00", "2024-01-31", "true", selector["t"]]


def test_long_format_uses_one_join_and_scans_each_side_once(spark, tiny_tables):
    plan = get_physical_plan(
        keyed_diff_long(insurer.load_keyed_policies(spark, tiny_tables))
    )
    assert (plan.count("Join"), plan.count("FileScan")) == (1, 2)


def test_comparison_is_lazy_when_skew_detection_is_skipped(spark):
    unreadable_df = spark.range(1000).selectExpr(
        "int(raise_error('read too early')) + id AS id", "id AS v"
    )
    pair = align(unreadable_df, unreadable_df, keys=["id"]).with_calm_keys()
    assert keyed_diff_wide(pair).columns == ["id", "v_t1", "v_t2", "V_cmp"]


def test_tables_bucketed_by_join_key_are_compared_without_shuffle(spark, schema):
    for name in ("new", "old"):
        spark.range(10).selectExpr("id", "id AS v").write.bucketBy(4, "id").saveAsTable(
            f"{schema}.{name}"
        )
    pair = align(
        spark.table(f"{schema}.new"), spark.table(f"{schema}.old"), keys=["id"]
    )
    assert "Exchange" not in get_physical_plan(keyed_diff_wide(pair))


def test_selector_is_pushed_down_to_both_file_scans(spark, tiny_tables):
    record = insurer.load_policies(spark, tiny_tables).record({"version_id": 100000001})
    assert all(
        "EqualTo(version_id,100000001)" in get_physical_plan(side.rows)
        for side in record.sides
    )


@pytest.mark.parametrize("size", [1, 300])
def test_record_diff_reads_each_side_once(spark, size):
    df, read_counter = with_read_counter(
        spark.range(1000).selectExpr(f"id DIV {size} AS k", "id AS v"), "k"
    )
    diff_df = record_diff_wide(align(df, df), {"k": 0})
    assert (len(diff_df.toArrow()), read_counter.value) == (size**2, 2000)
    plan = get_physical_plan(diff_df)
    assert "Cartesian" not in plan and "NestedLoop" not in plan
    assert size > 1 or "hashpartitioning" not in plan


def test_keys_are_sampled_once_even_with_skew(spark):
    df, read_counter = with_read_counter(
        spark.range(3000).selectExpr("least(id, 1000) AS k", "id AS v"), "k"
    )
    assert split_skewed_keys(align(df, df, keys=["k"]))[1] is not None
    assert read_counter.value == 6000
