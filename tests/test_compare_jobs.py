"""Tests for the main entry points: reporting, output tables and overwrite protection."""

import logging

import pytest
from pyspark.errors import AnalysisException

from tests.support import assert_same_rows, get_physical_plan
from tieout import (
    CatalogTable,
    ComparisonError,
    ParquetTable,
    align,
    compare_record_long,
    compare_record_wide,
    compare_tables,
    store_keyed_diff_long,
    store_keyed_diff_wide,
)
from tieout.jobs.cutover import (
    check_cutover,
    count_one_sided_per_owner,
    count_surplus_per_owner,
)
from tieout.sources import scratch


@pytest.fixture
def tables(frame, schema):
    new = CatalogTable(schema, "new")
    old = CatalogTable(schema, "old")
    new.save(
        frame(
            "id int, name string, editor_login string",
            *[(1, "a", "u")] * 2,
            (2, "b", "u"),
        ),
        replace=False,
    )
    old.save(
        frame(
            "NAME string, ID int, EDITORLOGIN string", (" a ", 1, "v"), ("c", 2, "u")
        ),
        replace=False,
    )
    return new, old


def list_table_names(spark, schema):
    return {row.tableName for row in spark.sql(f"SHOW TABLES IN {schema}").collect()}


def test_compare_tables_reports_counts_and_unmatched_columns(spark, tables, caplog):
    with caplog.at_level(logging.INFO, "tieout"):
        result = compare_tables(spark, *tables, order_by=["name desc"])
    assert [tuple(row) for row in result.differences.collect()] == [
        ("right", 2, "c"),
        ("left", 2, "b"),
    ]
    assert (result.left_rows, result.right_rows, result.diff_rows) == (3, 2, 2)
    assert (result.left_only_columns, result.right_only_columns) == (
        ["EDITOR_LOGIN"],
        ["EDITORLOGIN"],
    )
    assert all(
        text in caplog.text
        for text in ("lacks: EDITOR_LOGIN", "has 3 rows", "Found 2 differences")
    )
    assert "FileScan" not in get_physical_plan(result.differences)


def test_warns_about_every_excluded_column(spark, tables, caplog):
    compare_tables(spark, *tables, ignore=["name"])
    logged_columns = [
        record.getMessage().rpartition(": ")[2]
        for record in caplog.records
        if record.levelno == logging.WARNING
    ]
    assert logged_columns == ["EDITOR_LOGIN", "EDITORLOGIN", "NAME"]


def test_checkpoint_dir_is_not_required_with_target_table(
    spark, tables, schema, monkeypatch
):
    target = CatalogTable(schema, "result")
    monkeypatch.setattr(scratch, "shared_folder", None)
    result = compare_tables(spark, *tables, into=target, order_by=["name desc"])
    assert [row.src for row in result.differences.collect()] == [
        "right",
        "left",
    ] and result.diff_rows == 2
    assert_same_rows(target.read(spark), result.differences)
    with pytest.raises(ComparisonError, match="being compared"):
        compare_tables(spark, *tables, into=tables[1])


def test_cutover_check_writes_results_and_reports_diffs_with_null_owner(
    frame, spark, schema
):
    pair = align(
        frame("k int, v int", (1, 1), (1, 1), (2, 1), (None, 1)),
        frame("k int, v int", (1, 1), (2, 1)),
    )
    checks = {
        "distinct": count_one_sided_per_owner(pair, "k"),
        "surplus": count_surplus_per_owner(pair, "k"),
    }
    assert check_cutover(checks, "k", CatalogTable(schema, "cutover")).unowned == {
        "distinct": 1,
        "surplus": 1,
    }
    assert_same_rows(
        spark.table(f"{schema}.cutover"), [(1, 0, 1, False), (2, 0, 0, True)]
    )


def test_missing_table_raises(spark, tables, schema):
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        compare_tables(spark, tables[0], CatalogTable(schema, "missing"))


def test_attach_discovers_partitions(spark, frame, schema, tmp_path):
    frame("id int, day int", (1, 1), (2, 2)).write.partitionBy("day").parquet(
        str(tmp_path / "files")
    )
    table = CatalogTable(schema, "attached")
    table.attach(spark, ParquetTable(str(tmp_path / "files")))
    assert_same_rows(table.read(spark), [(1, 1), (2, 2)])


def test_compare_record_wide_overwrites_all_three_output_tables(spark, tables, schema):
    compare_record_wide(spark, *tables, {"id": 2}, work_schema=schema)
    result = compare_record_wide(spark, *tables, {"id": 1}, work_schema=schema)
    assert list_table_names(spark, schema) == {
        "new",
        "old",
        "new_src_t1",
        "old_src_t2",
        "new_diff",
    }
    assert_same_rows(spark.table(f"{schema}.old_src_t2"), [(1, " a ")])
    assert_same_rows(result.table.read(spark), [(1, 1, "SAME", "a", " a ", "SAME")] * 2)
    assert result.row_count == 2


def test_snapshots_contain_only_compared_columns_with_original_names(
    spark, tables, schema
):
    options = {
        "right_map": {"editorlogin": "editor_login"},
        "columns": ["editor_login", "nickname"],
    }
    result = compare_record_long(
        spark, *tables, {"id": 2}, work_schema=schema, **options
    )
    assert spark.table(f"{schema}.old_src_t2").columns == ["EDITORLOGIN"]
    assert_same_rows(result.rows, [("EDITOR_LOGIN", "u", "u", "SAME")])


def test_compare_record_long_writes_nothing_if_an_output_table_exists(
    spark, tables, frame, schema
):
    existing_df = CatalogTable(schema, "new_diff").save(
        frame("kept int", (1,)), replace=False
    )
    with pytest.raises(ComparisonError, match="new_diff"):
        compare_record_long(spark, *tables, {"id": 1}, work_schema=schema)
    assert list_table_names(spark, schema) == {"new", "old", "new_diff"}
    assert_same_rows(existing_df, [(1,)])


def test_only_wide_keyed_diff_overwrites_target_table(spark, tables, schema):
    pair = align(*(table.read(spark) for table in tables), keys=["id"])
    target = CatalogTable(schema, "result")
    assert store_keyed_diff_long(pair, target).row_count == 3
    with pytest.raises(ComparisonError, match="Refusing to overwrite"):
        store_keyed_diff_long(pair, target)
    assert "COL_NM" in target.read(spark).columns
    store_keyed_diff_wide(pair, target)
    assert "NAME_cmp" in target.read(spark).columns
