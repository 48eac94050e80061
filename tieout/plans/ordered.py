"""Running aggregates over ordered groups that may be too large for one task.

A window function sends each group to a single task. Here the rows are instead range-partitioned into
*chunks* of about equal size, regardless of group boundaries. Each chunk is scanned independently, and
a group that spans several chunks is adjusted using a summary of its other chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    greatest,
    isnotnull,
    lead,
    lit,
    spark_partition_id,
    zeroifnull,
)

from tieout.plans.joins import lookup_join
from tieout.sources.scratch import checkpointed

_CHUNK = "__chunk"


@dataclass(frozen=True)
class OrderedRows:
    """Rows prepared for running aggregates. Create instances with ``prepare_ordered_rows``."""

    rows: DataFrame
    group: tuple[str, ...]
    order: tuple[str, ...]
    is_chunked: bool = True

    def with_columns(self, **columns: Column) -> OrderedRows:
        return replace(self, rows=self.rows.withColumns(columns))

    def with_sums(self, *names: str) -> OrderedRows:
        """Add ``<name>_before``, the sum over the group's preceding rows, and ``<name>_total``, the group total."""
        chunk_window = self._chunk()
        sum_exprs = {}
        for name in names:
            preceding_sum = zeroifnull(F.sum(name).over(self._earlier_in_chunk()))
            sum_exprs[f"{name}_before"] = preceding_sum + zeroifnull(f"{name}_before")
            sum_exprs[f"{name}_total"] = coalesce(
                f"{name}_total", F.sum(name).over(chunk_window)
            )
        return replace(
            self, rows=self._with_other_chunks(F.sum, names).withColumns(sum_exprs)
        )

    def with_earlier_max(self, *names: str) -> OrderedRows:
        """Add ``<name>_before``, the maximum over the group's preceding rows, or null if there is none."""
        max_exprs = {
            f"{name}_before": greatest(
                F.max(name).over(self._earlier_in_chunk()), f"{name}_before"
            )
            for name in names
        }
        running_max_df = self._with_other_chunks(F.max, names).withColumns(max_exprs)
        return replace(
            self, rows=running_max_df.drop(*(f"{name}_total" for name in names))
        )

    def with_next(self, name: str) -> OrderedRows:
        """Add ``<name>_next``, the value in the group's next row. The column must be non-decreasing and non-null."""
        output_col = f"{name}_next"
        next_in_chunk = lead(name).over(self._chunk().orderBy(*self.order))
        if not self.is_chunked:
            return replace(self, rows=self.rows.withColumn(output_col, next_in_chunk))
        chunk_starts_df = self.rows.groupBy(*self.group, _CHUNK).agg(
            F.min(name).alias(name)
        )
        next_start = (
            lead(name)
            .over(Window.partitionBy(*self.group).orderBy(_CHUNK))
            .alias(output_col)
        )
        # Only a chunk's last group can continue in the next chunk, so at most one row per chunk is broadcast.
        next_starts_df = broadcast(
            chunk_starts_df.select(*self.group, _CHUNK, next_start).where(
                isnotnull(output_col)
            )
        )
        joined_df = lookup_join(self.rows, next_starts_df, [*self.group, _CHUNK])
        return replace(
            self,
            rows=joined_df.withColumn(output_col, coalesce(next_in_chunk, output_col)),
        )

    def _chunk(self) -> WindowSpec:
        return (
            Window.partitionBy(*self.group, _CHUNK)
            if self.is_chunked
            else Window.partitionBy(*self.group)
        )

    def _earlier_in_chunk(self) -> WindowSpec:
        return (
            self._chunk()
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def _with_other_chunks(
        self, agg_func: Callable[[str], Column], names: Sequence[str]
    ) -> DataFrame:
        """For groups that span chunks, add the aggregate over the preceding chunks and over all chunks."""
        if not self.is_chunked:
            output_cols = (
                f"{name}_{suffix}" for name in names for suffix in ("before", "total")
            )
            return self.rows.withColumns(dict.fromkeys(output_cols, lit(None)))
        per_chunk_df = self.rows.groupBy(*self.group, _CHUNK).agg(
            *(agg_func(name).alias(name) for name in names)
        )
        # These windows have one row per chunk, so they stay small even if one group covers the whole table.
        group_window = Window.partitionBy(*self.group)
        preceding_window = group_window.orderBy(_CHUNK).rowsBetween(
            Window.unboundedPreceding, -1
        )
        summaries_df = per_chunk_df.select(
            *self.group,
            _CHUNK,
            count("*").over(group_window).alias("chunks"),
            *(
                agg_func(name).over(preceding_window).alias(f"{name}_before")
                for name in names
            ),
            *(
                agg_func(name).over(group_window).alias(f"{name}_total")
                for name in names
            ),
        )
        # Only a chunk's first and last groups can span chunks, so at most two rows per chunk are broadcast.
        spanning_df = broadcast(summaries_df.where("chunks > 1").drop("chunks"))
        return lookup_join(self.rows, spanning_df, [*self.group, _CHUNK])


def prepare_ordered_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    *,
    short_groups: bool = False,
) -> OrderedRows:
    """Prepare ``df`` for running aggregates. Rows must be unique on ``group_cols`` plus ``order_cols``. Nulls sort first.

    Set ``short_groups`` only if every group fits in a single task. Groups are then not chunked,
    and input that is already partitioned by group needs no shuffle.
    """
    if short_groups:
        return OrderedRows(df, tuple(group_cols), tuple(order_cols), is_chunked=False)
    chunked_df = df.repartitionByRange(*group_cols, *order_cols).withColumn(
        _CHUNK, spark_partition_id()
    )
    # Range boundaries are sampled, so checkpoint to keep them stable for all downstream reads.
    return OrderedRows(checkpointed(chunked_df), tuple(group_cols), tuple(order_cols))
