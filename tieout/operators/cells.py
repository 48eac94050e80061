"""Cell-level comparison of rows with the same key.

Every left row pairs with every right row of its key; unmatched rows are dropped. Values are shown
raw but trimmed for comparison, so two values that look different can be ``SAME``.

The *wide* layout has ``<c>_t1``, ``<c>_t2`` and ``<C>_cmp`` for each column. The *long* layout has
one row per pair and column: ``COL_NM``, ``VAL_1``, ``VAL_2`` and ``COMP``. Each needs a single join,
regardless of the number of columns.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when

from tieout.functions.names import with_distinct_names
from tieout.functions.values import as_text, verdict
from tieout.plans.alignment import AlignedColumn, TablePair
from tieout.plans.pairing import PAIRS, map_pairs
from tieout.plans.reshaping import cell, melt


def record_diff_wide(pair: TablePair, filters: Mapping[str, Any]) -> DataFrame:
    """Compare the record matching ``filters`` in the wide layout. ``None`` matches nulls."""
    return wide_layout(pair.record(filters))


def record_diff_long(pair: TablePair, filters: Mapping[str, Any]) -> DataFrame:
    """Compare the record matching ``filters`` in the long layout. ``None`` matches nulls."""
    return long_layout(pair.record(filters))


def keyed_diff_wide(pair: TablePair) -> DataFrame:
    """Compare every record, returning its key followed by the wide layout. Null keys never match."""
    return wide_layout(pair, pair.paired_keys)


def keyed_diff_long(pair: TablePair) -> DataFrame:
    """Compare every record, returning its key followed by the long layout. Null keys never match."""
    return long_layout(pair, pair.paired_keys)


def side_by_side(pair: TablePair) -> DataFrame:
    """Return every pair's key and raw values, ``<c>_t1`` next to ``<c>_t2``, without comparison results."""
    return _select_from_pairs(
        pair,
        [
            *pair.paired_keys,
            *(value for c in pair.columns for value in _alias_side_values(c)),
        ],
    )


def differing_cells(pair: TablePair) -> DataFrame:
    """Return only the cells that differ: the key, ``COL_NM``, and the raw values as ``VAL_1`` and ``VAL_2``."""
    return unpivot_cells(
        pair,
        lambda column: when(column.differs, cell(**_render_cell(column))),
        pair.paired_keys,
    )


def wide_layout(pair: TablePair, leading: Sequence[Column] = ()) -> DataFrame:
    """Return the ``leading`` columns of every pair, followed by its values and comparison results."""
    triples = (
        (*_alias_side_values(c), verdict(c.agrees).alias(f"{c.label}_cmp"))
        for c in pair.columns
    )
    return _select_from_pairs(
        pair, [*leading, *(value for triple in triples for value in triple)]
    )


def long_layout(pair: TablePair, leading: Sequence[Column] = ()) -> DataFrame:
    """Return one row per pair and column: the ``leading`` columns, then the cell and its comparison result."""
    return unpivot_cells(
        pair,
        lambda column: cell(**_render_cell(column), COMP=verdict(column.agrees)),
        leading,
    )


def unpivot_cells(
    pair: TablePair,
    build_cell: Callable[[AlignedColumn], Column],
    leading: Sequence[Column],
) -> DataFrame:
    """Return one row per pair and compared column for which ``build_cell`` produces a non-null struct."""
    cells = [build_cell(column) for column in pair.columns]
    return map_pairs(
        pair,
        lambda pairs: with_distinct_names(melt(pairs, cells, keep=[*leading, PAIRS])),
    )


def _select_from_pairs(pair: TablePair, columns: Sequence[Column]) -> DataFrame:
    return map_pairs(
        pair, lambda pairs: with_distinct_names(pairs.select(*columns, PAIRS))
    )


def _alias_side_values(column: AlignedColumn) -> tuple[Column, Column]:
    return column.left.alias(f"{column.left_name}_t1"), column.right.alias(
        f"{column.right_name}_t2"
    )


def _render_cell(column: AlignedColumn) -> dict[str, Column]:
    return {
        "COL_NM": lit(column.label),
        "VAL_1": as_text(column.left),
        "VAL_2": as_text(column.right),
    }
