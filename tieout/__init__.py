"""Reconcile two copies of a table with Spark.

``align`` aligns the schemas of two DataFrames, and the operators compare the resulting pair::

    pair = align(new, old, keys=["id"], ignore=["loaded_at"])
    keyed_diff_long(pair).where("COMP = 'DIFF'").show()

The most commonly used APIs are re-exported here; see the README for the rest.
"""

from tieout.errors import ComparisonError, VerificationError
from tieout.jobs.compare import (
    compare_record_long,
    compare_record_wide,
    compare_tables,
    save_diff,
    save_snapshots,
    store_keyed_diff_long,
    store_keyed_diff_wide,
)
from tieout.operators.cells import (
    keyed_diff_long,
    keyed_diff_wide,
    record_diff_long,
    record_diff_wide,
)
from tieout.operators.rows import (
    left_only,
    multiset_diff,
    reconcile_report,
    right_only,
    table_diff,
)
from tieout.plans.alignment import TablePair, align
from tieout.sources.catalog import CatalogTable
from tieout.sources.files import ParquetTable
from tieout.sources.workspace import Workspace

__all__ = [
    "CatalogTable",
    "ComparisonError",
    "ParquetTable",
    "TablePair",
    "VerificationError",
    "Workspace",
    "align",
    "compare_record_long",
    "compare_record_wide",
    "compare_tables",
    "keyed_diff_long",
    "keyed_diff_wide",
    "left_only",
    "multiset_diff",
    "reconcile_report",
    "record_diff_long",
    "record_diff_wide",
    "right_only",
    "save_diff",
    "save_snapshots",
    "store_keyed_diff_long",
    "store_keyed_diff_wide",
    "table_diff",
]
