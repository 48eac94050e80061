"""Validates a legacy system's export files and exports diff reports for analysts.

Workspace outputs: the tables ``good_lines``, ``quarantined_lines``, ``file_checks`` and ``files_to_resend``,
and the CSV directory ``report``.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when

from tieout.errors import VerificationError
from tieout.operators.cells import differing_cells
from tieout.operators.rows import table_diff
from tieout.plans.alignment import TablePair, align
from tieout.plans.concurrency import run_concurrently
from tieout.sources.delimited import BAD, GOOD, SKIPPED, ExportLayout
from tieout.sources.reports import REPORT_FOLDER, read_report, write_report
from tieout.sources.scratch import checkpointed, counted, store_with_metrics
from tieout.sources.workspace import Workspace

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadedExport:
    """An export's typed records, quarantined lines and line counts by status."""

    records: DataFrame
    quarantine: DataFrame
    line_counts: dict[str, int]


def load_export(
    lines_df: DataFrame, layout: ExportLayout, workspace: Workspace
) -> LoadedExport:
    """Store valid lines as a typed table and quarantine invalid lines with their rejection reason."""
    count_exprs = {
        status: count_if(col("status") == status) for status in (GOOD, BAD, SKIPPED)
    }
    is_invalid = col("status") == BAD
    parsed_df = layout.read_lines(lines_df).withColumn(
        "raw_line", when(is_invalid, col("raw_line"))
    )
    parsed_df, line_counts = store_with_metrics(parsed_df, checkpointed, **count_exprs)
    valid_df = parsed_df.where(col("status") == GOOD).select("record.*")
    invalid_df = parsed_df.where(is_invalid).select(
        "file_name", "line_no", "reason", "raw_line"
    )
    records_df, quarantine_df = run_concurrently(
        workspace.spark,
        [
            lambda: workspace.write("good_lines", valid_df),
            lambda: workspace.write("quarantined_lines", invalid_df),
        ],
    )
    logger.info(
        "Read %(good)d good lines, quarantined %(bad)d and skipped %(skipped)d",
        line_counts,
    )
    return LoadedExport(records_df, quarantine_df, line_counts)


def compare_with_export(
    table_df: DataFrame,
    lines_df: DataFrame,
    layout: ExportLayout,
    workspace: Workspace,
    **alignment: Any,
) -> DataFrame:
    """Return the row-level diff between a table (left) and the valid records of an export (right)."""
    return table_diff(
        align(table_df, load_export(lines_df, layout, workspace).records, **alignment)
    )


def check_deliveries(
    lines_df: DataFrame, layout: ExportLayout, workspace: Workspace
) -> DataFrame:
    """Validate each file against its trailer record and store the list of files to resend."""
    checks_df = workspace.write("file_checks", layout.check_trailers(lines_df))
    failed_df = checks_df.where("outcome <> 'ok'").select("file_name", "outcome")
    _, file_count = workspace.write_counted("files_to_resend", failed_df)
    logger.info("%d files must be sent again", file_count)
    return checks_df


def export_diff_report(pair: TablePair, workspace: Workspace) -> DataFrame:
    """Write the cell-level diff as CSV partitioned by column name, then read it back and return it.

    Raises:
        VerificationError: If the number of rows read back differs from the number written.
    """
    report_path = workspace.path(REPORT_FOLDER)

    def write_and_read(cell_diff_df: DataFrame) -> DataFrame:
        write_report(cell_diff_df, workspace, partition_by="COL_NM")
        return read_report(workspace, cell_diff_df.schema)

    report_df, written_count = counted(
        differing_cells(pair).hint("rebalance", "COL_NM"), write_and_read
    )
    read_count = report_df.count()
    if read_count != written_count:
        raise VerificationError(
            f"Wrote {written_count} rows to {report_path} but read back {read_count}"
        )
    logger.info("Exported %d differing cells to %s", written_count, report_path)
    return report_df
