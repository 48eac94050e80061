"""Tests for schema alignment: column matching, column selection and option validation."""

import logging

import pytest

from tieout import ComparisonError, align, keyed_diff_long
from tieout.plans.alignment import labels


@pytest.fixture
def tables(frame):
    left = frame("id int, Name string, b int, editor_login string")
    return left, frame("B int, NAME string, ID int, EDITORLOGIN string")


def test_columns_match_by_name_regardless_of_case_and_position(tables):
    pair = align(*tables)
    assert [column.name for column in pair.columns] == ["b", "id", "Name"]
    assert (pair.left_only_columns, pair.right_only_columns) == (
        ["EDITOR_LOGIN"],
        ["EDITORLOGIN"],
    )


def test_ignored_columns_are_not_reported_as_unmatched(tables):
    pair = align(*tables, ignore=["NAME", "no_such_column"])
    assert labels(pair.columns) == ["B", "ID"]
    assert pair.left_only_columns == ["EDITOR_LOGIN"]


def test_column_list_preserves_order_and_drops_duplicate_and_ignored_columns(tables):
    assert labels(
        align(*tables, columns=["name", "b", "id", "NAME"], ignore=["B"]).columns
    ) == ["NAME", "ID"]


def test_empty_column_list_selects_all_columns(tables):
    assert labels(align(*tables, columns=[]).columns) == ["B", "ID", "NAME"]


def test_string_argument_is_treated_as_single_column_name(tables):
    pair = align(*tables, keys="id", ignore="name")
    assert (labels(pair.keys), labels(pair.columns)) == (["ID"], ["B"])


def test_missing_requested_column_raises_even_if_ignored(tables):
    with pytest.raises(ComparisonError, match="EDITOR_LOGIN"):
        align(*tables, columns=["id", "editor_login"], ignore=["editor_login"])


def test_on_missing_warn_skips_and_logs_each_missing_column(tables, caplog):
    with caplog.at_level(logging.WARNING):
        pair = align(
            *tables, columns=["nickname", "id", "editor_login"], on_missing="warn"
        )
    assert labels(pair.columns) == ["ID"]
    assert [record.args for record in caplog.records] == [
        ("NICKNAME",),
        ("EDITOR_LOGIN",),
    ]


def test_column_mappings_apply_before_other_options(tables):
    pair = align(
        *tables,
        left_map={"EDITOR_login": "editor"},
        right_map={"editorlogin": "Editor"},
        columns=["EDITOR"]
    )
    (column,) = pair.columns
    assert (column.name, column.left_field.name, column.right_field.name) == (
        "editor",
        "editor_login",
        "EDITORLOGIN",
    )


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ({"right_map": {"editorlogin": "name"}}, "right table would be named NAME"),
        ({"ignore": ["id", "name", "b"]}, "No column is left"),
        ({"columns": ["nickname"], "on_missing": "warn"}, "No column is left"),
        ({"keys": ["editor_login"]}, "right table has no column EDITOR_LOGIN"),
        ({"keys": ["nickname"]}, "Neither table"),
        ({"on_missing": "skip"}, "on_missing"),
    ],
)
def test_rejects_invalid_options(tables, options, message):
    with pytest.raises(ComparisonError, match=message):
        align(*tables, **options)


def test_rejects_tables_without_common_columns(frame):
    with pytest.raises(ComparisonError, match="No column is left"):
        align(frame("a int"), frame("b int"))


def test_rejects_non_comparable_column_unless_ignored(spark):
    df = spark.sql("SELECT 1 AS id, array(map('a', 1)) AS tags")
    with pytest.raises(ComparisonError, match="TAGS"):
        align(df, df)
    assert labels(align(df, df, ignore=["tags"]).columns) == ["ID"]


@pytest.mark.parametrize("selector", [{}, None, ["id"], {"editor_login": "x"}])
def test_selector_requires_common_columns(tables, selector):
    with pytest.raises(ComparisonError):
        align(*tables).record(selector)


def test_keyed_diff_requires_join_keys(tables):
    with pytest.raises(ComparisonError, match="key columns"):
        keyed_diff_long(align(*tables))
