"""CSV reports for analysts, with lossless round-tripping."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lit, replace, split
from pyspark.sql.types import StructType

from tieout.functions.names import quoted
from tieout.functions.values import is_text
from tieout.sources.workspace import Workspace

REPORT_FOLDER = "report"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Escape sequences for characters that CSV readers alter or treat as line terminators.
_ESCAPES = {"\n": r"\n", "\r": r"\r", "\0": r"\0"}


def write_report(df: DataFrame, workspace: Workspace, partition_by: str) -> None:
    r"""Write ``df`` as CSV to the workspace's ``report`` directory, overwriting any existing report.

    Null is written as ``\N``; backslashes and line breaks are escaped as ``\\``, ``\n`` and ``\r``.
    This keeps every record on one line, so large files can be read in parallel.
    """
    writer = (
        _transform_text_columns(df, _escape_text)
        .write.partitionBy(partition_by)
        .options(**_CSV_OPTIONS)
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "static").csv(
        workspace.path(REPORT_FOLDER)
    )


def read_report(workspace: Workspace, schema: StructType) -> DataFrame:
    """Read a report written by ``write_report``, failing on any line that does not match the schema."""
    reader = workspace.spark.read.schema(schema).options(
        **_CSV_OPTIONS, mode="FAILFAST"
    )
    escaped_df = reader.csv(workspace.path(REPORT_FOLDER))
    return _transform_text_columns(
        escaped_df.select(*map(quoted, schema.names)), _unescape_text
    )


def _transform_text_columns(
    df: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    return df.withColumns(
        {
            field.name: transform(col(quoted(field.name)))
            for field in df.schema
            if is_text(field)
        }
    )


def _escape_text(text: Column) -> Column:
    for character, escape_sequence in {"\\": "\\\\", **_ESCAPES}.items():
        text = replace(text, lit(character), lit(escape_sequence))
    return text


def _unescape_text(text: Column) -> Column:
    def unescape_segment(segment: Column) -> Column:
        for character, escape_sequence in _ESCAPES.items():
            segment = replace(segment, lit(escape_sequence), lit(character))
        return segment

    # Split on escaped backslashes first so that a literal backslash before "n" does not become a line break.
    return array_join(F.transform(split(text, r"\\\\", -1), unescape_segment), "\\")
