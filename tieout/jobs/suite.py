"""Compares a list of table pairs in one resumable run.

Workspace tables: ``differences/<pair>`` with each pair's unmatched rows, and ``run_log``.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

from tieout.errors import ComparisonError
from tieout.functions.names import format_names, find_duplicate_names
from tieout.functions.values import DIFF, SAME
from tieout.jobs.compare import Table, store_table_diff
from tieout.plans.alignment import align
from tieout.plans.concurrency import run_concurrently
from tieout.sources.scratch import create_literal_df
from tieout.sources.workspace import Workspace

logger = logging.getLogger(__name__)

FAILED = "FAILED"
RUN_LOG = "run_log"

_ENTRY_SCHEMA = (
    "pair_name string, compared_columns int, left_rows bigint, right_rows bigint, "
    "left_only bigint, right_only bigint, verdict string, error string"
)
_LOG_SCHEMA = f"{_ENTRY_SCHEMA}, logged_at timestamp"


@dataclass(frozen=True)
class PairSpec:
    """A named pair of tables to compare, with the options to pass to ``tieout.align``."""

    name: str
    left: Table
    right: Table
    options: Mapping[str, Any] = field(default_factory=dict)


def reconcile_all(
    pairs: Sequence[PairSpec], workspace: Workspace, max_concurrency: int = 4
) -> DataFrame:
    """Compare every pair and return one row of metrics per pair, including a ``verdict``.

    A pair that cannot be compared is logged and marked ``FAILED`` without stopping the
    others. Rerunning in the same workspace skips pairs that have already finished.
    """
    if duplicate_names := find_duplicate_names(spec.name for spec in pairs):
        raise ComparisonError(f"Two pairs are named {format_names(duplicate_names)}")
    entry_names = run_concurrently(
        workspace.spark,
        (partial(_reconcile_pair, spec, workspace) for spec in pairs),
        max_concurrency,
    )
    return workspace.read_parts(RUN_LOG, entry_names, _LOG_SCHEMA).drop(
        "error", "logged_at"
    )


def read_run_log(workspace: Workspace) -> DataFrame:
    """Return the log entries for all finished pairs and failed attempts."""
    return workspace.read_parts(RUN_LOG, workspace.parts(RUN_LOG), _LOG_SCHEMA)


def _reconcile_pair(spec: PairSpec, workspace: Workspace) -> str:
    """Compare one pair unless an earlier run finished it, and return the name of its log entry."""
    finished_entry_name = f"finished-{spec.name}"
    if workspace.has(f"{RUN_LOG}/{finished_entry_name}"):
        logger.info("Pair %s was finished by an earlier run", spec.name)
        return finished_entry_name
    try:
        pair = align(
            spec.left.read(workspace.spark),
            spec.right.read(workspace.spark),
            **spec.options,
        )
        diff = store_table_diff(
            pair, partial(workspace.write, f"differences/{spec.name}")
        )
    except Exception as error:
        logger.exception("Pair %s failed", spec.name)
        entry = (spec.name, None, None, None, None, None, FAILED, str(error))
        return _write_log_entry(
            workspace, f"failed-{spec.name}-{uuid.uuid4().hex}", entry
        )
    logger.info("Pair %s has %d differences", spec.name, diff.diff_rows)
    metrics = (
        len(pair.row_columns),
        diff.left_rows,
        diff.right_rows,
        diff.left_only,
        diff.right_only,
    )
    return _write_log_entry(
        workspace,
        finished_entry_name,
        (spec.name, *metrics, DIFF if diff.diff_rows else SAME, None),
    )


def _write_log_entry(workspace: Workspace, entry_name: str, entry: Sequence) -> str:
    entry_df = create_literal_df(workspace.spark, [entry], _ENTRY_SCHEMA)
    workspace.write(
        f"{RUN_LOG}/{entry_name}", entry_df.withColumn("logged_at", current_timestamp())
    )
    return entry_name
