"""Compare hourly event counts and totals between two systems.

Workspace tables: ``hourly_totals`` and ``late_events``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, expr, lit

from tieout.functions.names import quoted
from tieout.functions.timestamps import SECONDS_PER_HOUR, hour_start, seconds_between
from tieout.functions.values import total, verdict
from tieout.plans.concurrency import run_concurrently
from tieout.sources.batch_tables import REMOVED_COLUMN, AppendTable, MergeTable
from tieout.sources.feed import ChangeFeed, deduplicate_events
from tieout.sources.scratch import checkpointed
from tieout.sources.workspace import Workspace
from tieout.streaming.job import StreamJob

_METRIC_COLUMNS = (
    "left_events",
    "right_events",
    "left_total",
    "right_total",
    "late_events",
)


def stream_window_totals(
    feed: ChangeFeed,
    amount_column: str,
    workspace: Workspace,
    *,
    late_after_seconds: int = 2 * SECONDS_PER_HOUR,
    forget_after: str | None = None,
) -> StreamJob:
    """Count events and sum ``amount_column`` for each side in hourly tumbling windows of ``event_time``.

    Events that arrive more than ``late_after_seconds`` after ``event_time`` count only in ``late_events``.
    Lateness is computed from ``event_time`` and ``arrived_at`` rather than a watermark, so it does not
    depend on micro-batch boundaries. See ``deduplicate_events`` for ``forget_after``.
    """
    events_df = deduplicate_events(feed.of_both_sides(), forget_after)
    is_late = seconds_between(col("event_time"), col("arrived_at")) > late_after_seconds

    def aggregate_by_hour(df: DataFrame) -> DataFrame:
        left_filter = feed.from_left & ~is_late
        right_filter = feed.from_right & ~is_late
        metrics = (
            count_if(left_filter),
            count_if(right_filter),
            total(quoted(amount_column), left_filter),
            total(quoted(amount_column), right_filter),
        )
        hourly_df = df.groupBy(hour_start(col("event_time"))).agg(
            *metrics, count_if(is_late)
        )
        return hourly_df.toDF("hour_start", *_METRIC_COLUMNS)

    totals_table = MergeTable(
        workspace,
        "hourly_totals",
        _add_comparison_status(aggregate_by_hour(events_df)).schema,
        ["hour_start"],
    )
    late_events_table = AppendTable(workspace, "late_events", events_df.schema)

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpointed(batch_df)
        updates_df = _merge_hourly_totals(
            aggregate_by_hour(batch_df), totals_table.read(before=batch_id)
        )
        run_concurrently(
            workspace.spark,
            [
                lambda: totals_table.merge(updates_df, batch_id),
                lambda: late_events_table.append(batch_df.where(is_late), batch_id),
            ],
        )

    return StreamJob(workspace, events_df, "append", handle_batch, totals_table.read)


def _merge_hourly_totals(
    batch_totals_df: DataFrame, previous_totals_df: DataFrame
) -> DataFrame:
    """Return updated cumulative metrics for the hours present in the current batch."""
    sum_exprs = (
        F.sum(name).cast(batch_totals_df.schema[name].dataType).alias(name)
        for name in _METRIC_COLUMNS
    )
    return (
        batch_totals_df.withColumn("touched", lit(True))
        .unionByName(previous_totals_df, allowMissingColumns=True)
        .groupBy("hour_start")
        .agg(*sum_exprs, bool_or("touched").alias("touched"))
        .where("touched")
        .transform(_add_comparison_status)
        .withColumn(REMOVED_COLUMN, lit(False))
    )


def _add_comparison_status(hours: DataFrame) -> DataFrame:
    return hours.withColumn(
        "COMP", verdict(expr("left_events = right_events AND left_total = right_total"))
    )
