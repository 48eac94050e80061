"""Command-line interface for comparing tables or single records and running predefined queries."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tieout.errors import ComparisonError
from tieout.jobs import compare
from tieout.plans.alignment import align
from tieout.queries import all_queries
from tieout.session import build_session
from tieout.sources.catalog import CatalogTable
from tieout.sources.files import ParquetTable

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 1 only if ``tables`` finds differences, 2 on usage errors and 3 on failure."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command is None:
        for name, query in all_queries().items():
            print(f"{name}: {query.__doc__}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tieout").setLevel(logging.INFO)
    try:
        return options.command(
            SparkSession.getActiveSession() or build_session(), options
        )
    except ComparisonError as error:
        parser.error(str(error))
    except Exception:
        logger.exception("The command failed")
        return 3


def _compare_tables(spark: SparkSession, options: argparse.Namespace) -> int:
    result = compare.compare_tables(
        spark,
        options.left,
        options.right,
        into=options.into,
        order_by=options.order_by,
        **_alignment_options(options),
    )
    _deliver(result.differences, options)
    return 1 if result.diff_rows else 0


def _compare_record(spark: SparkSession, options: argparse.Namespace) -> int:
    job = compare.compare_record_wide if options.wide else compare.compare_record_long
    selector = {**dict(options.where), **dict.fromkeys(options.where_null)}
    result = job(
        spark,
        options.left,
        options.right,
        selector,
        work_schema=options.work_schema,
        **_alignment_options(options),
    )
    _deliver(result.rows, options)
    return 0


def _compare_by_key(spark: SparkSession, options: argparse.Namespace) -> int:
    job = (
        compare.store_keyed_diff_wide if options.wide else compare.store_keyed_diff_long
    )
    pair = align(
        options.left.read(spark),
        options.right.read(spark),
        keys=options.keys,
        **_alignment_options(options),
    )
    _deliver(job(pair, options.into).rows, options)
    return 0


def _run_query(spark: SparkSession, options: argparse.Namespace) -> int:
    _deliver(all_queries()[options.name](spark, options.data_dir), options)
    return 0


def _deliver(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show, truncate=False)


def _alignment_options(options: argparse.Namespace) -> dict[str, Any]:
    column_maps = {
        "left_map": dict(options.left_map),
        "right_map": dict(options.right_map),
    }
    return {"columns": options.columns, "ignore": options.ignore, **column_maps}


def _parse_table(text: str) -> compare.Table:
    return ParquetTable(text) if "/" in text else _parse_catalog_table(text)


def _parse_catalog_table(text: str) -> CatalogTable:
    try:
        return CatalogTable.parse(text)
    except ComparisonError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    column_kwargs = {"nargs": "+", "default": [], "metavar": "COLUMN"}
    mapping_kwargs = {"nargs": "+", "default": [], "type": _parse_assignment}

    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the result as Parquet to this new folder",
    )
    output.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print otherwise"
    )

    alignment = argparse.ArgumentParser(add_help=False, parents=[output])
    alignment.add_argument(
        "--columns", **column_kwargs, help="compare only these columns"
    )
    alignment.add_argument("--ignore", **column_kwargs, help="leave these columns out")
    alignment.add_argument(
        "--left-map",
        **mapping_kwargs,
        metavar="OWN=COMMON",
        help="rename left columns first",
    )
    alignment.add_argument(
        "--right-map",
        **mapping_kwargs,
        metavar="OWN=COMMON",
        help="rename right columns first",
    )

    parser = argparse.ArgumentParser(
        prog="tieout", description="Reconcile two copies of a table with Spark."
    )
    commands = parser.add_subparsers(required=True)

    def add_comparison(
        name: str, command, table_type, summary: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(name, parents=[alignment], help=summary)
        subparser.set_defaults(command=command)
        for side in ("left", "right"):
            subparser.add_argument(side, type=table_type, help=f"the {side} table")
        return subparser

    tables = add_comparison(
        "tables", _compare_tables, _parse_table, "find the rows that only one table has"
    )
    tables.add_argument(
        "--order-by", **column_kwargs, help='sort columns, such as "premium desc"'
    )
    tables.add_argument(
        "--into",
        type=_parse_catalog_table,
        metavar="SCHEMA.TABLE",
        help="store the differences here",
    )

    record = add_comparison(
        "record",
        _compare_record,
        _parse_catalog_table,
        "compare one record of two catalog tables",
    )
    record.add_argument(
        "--where", **mapping_kwargs, metavar="COLUMN=VALUE", help="select the record"
    )
    record.add_argument(
        "--where-null", **column_kwargs, help="columns that are null in the record"
    )
    record.add_argument("--work-schema", help="schema for the snapshots and the result")

    keyed = add_comparison(
        "keyed", _compare_by_key, _parse_table, "compare every record by key"
    )
    keyed.add_argument("--keys", **column_kwargs, required=True)
    keyed.add_argument(
        "--into", type=_parse_catalog_table, required=True, metavar="SCHEMA.TABLE"
    )
    for subparser in (record, keyed):
        subparser.add_argument(
            "--wide",
            action="store_true",
            help="values side by side; replaces earlier results",
        )

    query = commands.add_parser("run", parents=[output], help="run a ready-made query")
    query.add_argument("name", choices=all_queries(), metavar="QUERY")
    query.add_argument("data_dir", help="the folder of the insurer's Parquet tables")
    query.set_defaults(command=_run_query)
    commands.add_parser("list", help="list the ready-made queries").set_defaults(
        command=None
    )
    return parser
