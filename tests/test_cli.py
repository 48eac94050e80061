"""Tests for the command-line interface."""

import pytest

from tests.support import assert_same_rows
from tieout import CatalogTable
from tieout.cli import main


@pytest.fixture
def tables(frame, schema):
    CatalogTable(schema, "new").save(
        frame("id int, part int, v string", (1, None, "a")), replace=False
    )
    CatalogTable(schema, "old").save(
        frame("id int, part int, w string", (1, None, "b")), replace=False
    )
    return [f"{schema}.new", f"{schema}.old"]


def test_exit_code_indicates_whether_tables_differ(spark, tables, tmp_path):
    assert main(["tables", *tables]) == 0
    assert (
        main(
            [
                "tables",
                *tables,
                "--right-map",
                "w=v",
                "--ignore",
                "part",
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 1
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")), [("left", 1, "a"), ("right", 1, "b")]
    )


def test_record_command_filters_by_values_and_nulls(spark, tables, schema):
    main(
        [
            "record",
            *tables,
            "--where",
            "id=1",
            "--where-null",
            "part",
            "--columns",
            "id",
            "--work-schema",
            schema,
        ]
    )
    assert_same_rows(spark.table(f"{schema}.new_diff"), [("ID", "1", "1", "SAME")])


def test_keyed_command_writes_result_table(spark, tables, schema):
    main(["keyed", *tables, "--keys", "id", "--wide", "--into", f"{schema}.result"])
    assert_same_rows(spark.table(f"{schema}.result"), [(1, None, None, "SAME")])


def test_usage_error_is_reported_without_traceback(tables, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["tables", *tables, "--columns", "nickname"])
    assert "NICKNAME" in capsys.readouterr().err


def test_runtime_failure_has_distinct_exit_code(tables, schema, caplog):
    assert main(["tables", tables[0], f"{schema}.missing"]) == 3
    assert "TABLE_OR_VIEW_NOT_FOUND" in caplog.text


def test_lists_and_runs_builtin_queries(spark, tiny_tables, capsys):
    main(["list"])
    assert "reconcile_report: " in capsys.readouterr().out
    main(["run", "reconcile_report", tiny_tables])
    assert "EDITOR_LOGIN, LOAD_BATCH" in capsys.readouterr().out
