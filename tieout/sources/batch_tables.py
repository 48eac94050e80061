"""Incremental tables with idempotent batch writes.

Each batch writes to a partition named after its id, which becomes visible only once complete. A
batch replayed after a restart overwrites its partition, so no rows are lost or duplicated.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from tieout.functions.names import quoted
from tieout.plans.joins import lookup_join
from tieout.sources.files import OutputFolder, glob_paths
from tieout.sources.workspace import Workspace

REMOVED_COLUMN = "__removed"
_BATCH_COLUMN = "__batch"
_PERIOD_COLUMN = "period_number"


@dataclass(frozen=True)
class AppendTable:
    """An append-only table partitioned by batch id."""

    workspace: Workspace
    name: str
    schema: StructType

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return the stored rows."""
        return self.workspace.write(
            f"{self.name}/batch={batch_id}", df.select(*map(quoted, self.schema.names))
        )

    def batches(self) -> list[int]:
        """Return the committed batch ids in ascending order."""
        return sorted(
            int(partition.removeprefix("batch="))
            for partition in self.workspace.parts(self.name)
        )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        partitions = [
            f"batch={batch_id}"
            for batch_id in (self.batches() if batch_ids is None else batch_ids)
        ]
        return self.workspace.read_parts(self.name, partitions, self.schema)


@dataclass(frozen=True)
class PeriodTable:
    """An append-only table subpartitioned by time period number to allow partition pruning."""

    table: AppendTable
    period: Column
    _periods_by_batch: dict[int, set[int]] = field(default_factory=dict)

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return the stored rows."""
        with_period_df = df.select(
            *map(quoted, self.table.schema.names), self.period.alias(_PERIOD_COLUMN)
        )
        self.table.workspace.write_partitioned(
            f"{self.table.name}/batch={batch_id}", with_period_df, _PERIOD_COLUMN
        )
        self._periods_by_batch.pop(batch_id, None)
        return self._read([batch_id], self._periods_of(batch_id))

    def read(self, periods: Collection[int], before: int) -> DataFrame:
        """Read the given periods from batches with an id less than ``before``."""
        return self._read(
            [batch_id for batch_id in self.table.batches() if batch_id < before],
            periods,
        )

    def _read(self, batch_ids: Sequence[int], periods: Collection[int]) -> DataFrame:
        partitions = [
            f"batch={batch_id}/{_PERIOD_COLUMN}={period}"
            for batch_id in batch_ids
            for period in sorted(self._periods_of(batch_id).intersection(periods))
        ]
        return self.table.workspace.read_parts(
            self.table.name, partitions, self.table.schema
        )

    def _periods_of(self, batch_id: int) -> set[int]:
        if batch_id not in self._periods_by_batch:
            workspace = self.table.workspace
            partition_paths = glob_paths(
                workspace.spark,
                f"{workspace.path(self.table.name)}/batch={batch_id}/{_PERIOD_COLUMN}=*",
            )
            self._periods_by_batch[batch_id] = {
                int(path.rpartition("=")[2]) for path in partition_paths
            }
        return self._periods_by_batch[batch_id]


class MergeTable:
    """A merge-on-read table in which each batch upserts or deletes rows by key.

    A batch writes only its changes, so its cost does not grow with the table. Reads apply the
    changes to the latest full snapshot, and a new snapshot is written every ``snapshot_every`` batches.
    Partitions this instance wrote before the previous snapshot are then deleted, so readers have
    one snapshot interval to finish.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        snapshot_every: int = 32,
    ):
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self._snapshots = AppendTable(workspace, f"{name}/snapshots", schema)
        change_schema = (
            StructType(list(schema))
            .add(REMOVED_COLUMN, "boolean")
            .add(_BATCH_COLUMN, "long")
        )
        self._changes = AppendTable(workspace, f"{name}/changes", change_schema)
        self._own_parts: list[tuple[int, OutputFolder]] = []

    def load_once(self, df: DataFrame) -> None:
        """Write the initial snapshot unless a snapshot already exists. Duplicate keys are allowed."""
        if not self._snapshots.batches():
            self._store(self._snapshots, df, -1)

    def merge(self, changes_df: DataFrame, batch_id: int) -> None:
        """Apply one change per key: an upsert, or a delete where ``REMOVED_COLUMN`` is true."""
        if not any(self._layers(batch_id)):
            changes_df = changes_df.where(~col(REMOVED_COLUMN))
        self._store(
            self._changes,
            changes_df.withColumn(_BATCH_COLUMN, lit(batch_id).cast("long")),
            batch_id,
        )
        previous_snapshot_ids, change_batch_ids = self._layers(batch_id + 1)
        if len(change_batch_ids) >= self.snapshot_every:
            self._store(self._snapshots, self.read(before=batch_id + 1), batch_id)
            self._discard_own_parts(before=min(previous_snapshot_ids, default=-1))

    def next_batch(self) -> int:
        """Return the id following the last committed batch, for writers that do not assign their own ids."""
        snapshot_ids, change_batch_ids = self._layers(None)
        return max([*snapshot_ids, *change_batch_ids], default=-1) + 1

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current state, or the state prior to batch ``before``, which is needed to replay that batch."""
        snapshot_ids, change_batch_ids = self._layers(before)
        if not change_batch_ids:
            return self._snapshots.read(snapshot_ids)
        changes_df = self._changes.read(change_batch_ids)
        if len(change_batch_ids) > 1:
            latest_change = max_by(struct("*"), _BATCH_COLUMN).alias(_BATCH_COLUMN)
            changes_df = (
                changes_df.groupBy(*map(quoted, self.keys))
                .agg(latest_change)
                .select(f"{_BATCH_COLUMN}.*")
            )
        upserts_df = changes_df.where(~col(REMOVED_COLUMN)).drop(
            REMOVED_COLUMN, _BATCH_COLUMN
        )
        if not snapshot_ids:
            return upserts_df
        return lookup_join(
            self._snapshots.read(snapshot_ids), changes_df, self.keys, "left_anti"
        ).unionByName(upserts_df)

    def _store(self, table: AppendTable, df: DataFrame, batch_id: int) -> None:
        workspace = table.workspace
        self._own_parts.append(
            (
                batch_id,
                OutputFolder(
                    workspace.spark, workspace.path(f"{table.name}/batch={batch_id}")
                ),
            )
        )
        table.append(df, batch_id)

    def _discard_own_parts(self, before: int) -> None:
        while self._own_parts[0][0] < before:
            self._own_parts.pop(0)[1].discard()

    def _layers(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the ids of the latest snapshot, if any, and of the change batches after it."""

        def get_visible_batch_ids(table: AppendTable) -> list[int]:
            return [
                batch_id
                for batch_id in table.batches()
                if before is None or batch_id < before
            ]

        snapshot_ids = get_visible_batch_ids(self._snapshots)[-1:]
        return snapshot_ids, [
            batch_id
            for batch_id in get_visible_batch_ids(self._changes)
            if not snapshot_ids or batch_id > snapshot_ids[0]
        ]
