"""Compares typed columns with the untyped legacy text that they were loaded from.

Workspace table: ``quarantined_rows``.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when

from tieout.functions.parsing import TextFormat
from tieout.functions.values import DIFF, as_text
from tieout.operators.cells import unpivot_cells
from tieout.plans.alignment import AlignedColumn, TablePair
from tieout.plans.reshaping import cell, melt
from tieout.sources.workspace import Workspace

logger = logging.getLogger(__name__)

INVALID = "INVALID"


def typed_load_diff(
    pair: TablePair, formats: Mapping[str, TextFormat], workspace: Workspace
) -> DataFrame:
    """Return the cells whose right-side text fails to parse (``INVALID``) or parses to a different value (``DIFF``).

    Every right row with an invalid value is quarantined once per invalid column (``invalid_column``),
    whether or not it has a matching left row.
    """
    pair = pair.comparing(pair.all_shared(formats))
    formats_by_label = {
        name.upper(): text_format for name, text_format in formats.items()
    }

    def build_invalid_cell(column: AlignedColumn) -> Column:
        is_invalid = formats_by_label[column.label].rejects(column.value)
        return when(is_invalid, cell(invalid_column=lit(column.right_field.name)))

    def build_diff_cell(column: AlignedColumn) -> Column:
        text_format = formats_by_label[column.label]
        is_invalid = text_format.rejects(column.right)
        fields = {
            "COL_NM": lit(column.label),
            "VAL_1": as_text(column.left),
            "VAL_2": column.right,
        }
        diff_cell = cell(**fields, COMP=when(is_invalid, INVALID).otherwise(DIFF))
        return when(
            is_invalid | ~column.left.eqNullSafe(text_format.read(column.right)),
            diff_cell,
        )

    invalid_df = melt(
        pair.right.rows,
        map(build_invalid_cell, pair.columns),
        keep=pair.right.original_columns(),
    )
    _, invalid_count = workspace.write_counted("quarantined_rows", invalid_df)
    logger.info("Quarantined %d invalid values", invalid_count)
    return unpivot_cells(pair, build_diff_cell, pair.paired_keys)
