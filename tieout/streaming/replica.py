"""Maintain a table replica from its change feed so that comparisons use up-to-date data.

Workspace table: ``replica``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from tieout.functions.names import quoted
from tieout.sources.batch_tables import REMOVED_COLUMN, MergeTable
from tieout.sources.feed import DELETE, ChangeFeed, latest_payload
from tieout.sources.workspace import Workspace
from tieout.streaming.job import StreamJob


def stream_replica(
    snapshot_df: DataFrame, feed: ChangeFeed, origin: str, workspace: Workspace
) -> StreamJob:
    """Apply one origin's change events to a replica of ``snapshot_df``. The events must include all its columns.

    An upsert leaves exactly one row for its key, with the event's raw values and its ID as
    ``last_event_id``; a delete leaves none. The state holds each key's latest event, including
    deletes, so a late event can neither overwrite a newer one nor restore a deleted key.
    """
    initial_df = snapshot_df.withColumn(
        "last_event_id", lit(None).cast(feed.events.schema["event_id"].dataType)
    )
    replica = MergeTable(workspace, "replica", initial_df.schema, feed.key)
    replica.load_once(initial_df)
    change = struct(
        *map(quoted, snapshot_df.columns),
        col("event_id").alias("last_event_id"),
        (col("op") == DELETE).alias(REMOVED_COLUMN),
    )
    latest_changes = (
        feed.events.where((col("origin") == origin) & feed.is_change)
        .groupBy(*feed.key_columns)
        .agg(latest_payload(change).alias("change"))
        .select("change.*")
    )
    return StreamJob(workspace, latest_changes, "update", replica.merge, replica.read)
