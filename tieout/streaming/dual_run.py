"""Match change events that two systems publish within a time tolerance of each other.

Workspace tables: ``matches``, and ``events``, which stores deduplicated events by period. The stream has
no other state. A batch reads only the periods near its own events, regardless of the stream's age.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    floor,
    isnull,
    lit,
    sequence,
    struct,
    when,
)

from tieout.functions.timestamps import epoch_seconds
from tieout.plans.alignment import align
from tieout.plans.joins import lookup_join
from tieout.plans.pairing import weighted_pairs
from tieout.plans.reshaping import cell, melt, union_by_name
from tieout.sources.batch_tables import (
    REMOVED_COLUMN,
    AppendTable,
    MergeTable,
    PeriodTable,
)
from tieout.sources.feed import ChangeFeed, event_period
from tieout.sources.workspace import Workspace
from tieout.streaming.job import StreamJob

_EVENT_ID_COLUMNS = ("left_event_id", "right_event_id")


def stream_dual_run_match(
    feed: ChangeFeed,
    workspace: Workspace,
    max_seconds: int = 600,
    period_seconds: int = 86_400,
) -> StreamJob:
    """Match left and right events that share a key and are at most ``max_seconds`` apart.

    A pair's ``outcome`` is ``same`` or ``changed``. An unmatched event is emitted immediately as
    ``left_only`` or ``right_only``, and that row is retracted when a match arrives, however late. A
    stream-stream outer join would miss matches behind the watermark. ``period_seconds`` must not
    change for an existing workspace; shorter periods mean fewer rows but more files per batch.
    """
    events = feed.of_both_sides().select(*feed.essentials)
    period = event_period(period_seconds)
    history = PeriodTable(AppendTable(workspace, "events", events.schema), period)
    matches = MergeTable(
        workspace, "matches", _to_unmatched_rows(events, feed).schema, _EVENT_ID_COLUMNS
    )
    max_offset = ceil(max_seconds / period_seconds)

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_periods = [
            index for (index,) in batch_df.select(period).distinct().collect()
        ]
        prior_df = history.read(
            {
                index + offset
                for index in batch_periods
                for offset in range(-max_offset, max_offset + 1)
            },
            before=batch_id,
        )
        new_df = history.append(
            lookup_join(
                batch_df.distinct(),
                prior_df.select("event_id"),
                ["event_id"],
                "left_anti",
            ),
            batch_id,
        )
        results = _to_unmatched_rows(new_df, feed).unionByName(
            _match_event_pairs(new_df, prior_df, feed, max_seconds)
        )
        matches.merge(_add_retractions(results, feed), batch_id)

    return StreamJob(workspace, events, "append", handle_batch, matches.read)


def _to_unmatched_rows(events: DataFrame, feed: ChangeFeed) -> DataFrame:
    return events.select(
        *feed.key_columns,
        when(feed.from_left, col("event_id")).alias("left_event_id"),
        when(feed.from_right, col("event_id")).alias("right_event_id"),
        when(feed.from_left, "left_only").otherwise("right_only").alias("outcome"),
    )


def _match_event_pairs(
    new_df: DataFrame, prior_df: DataFrame, feed: ChangeFeed, max_seconds: int
) -> DataFrame:
    """Join on key and time bucket to find pairs with at least one new event. Skewed buckets are split into tiles."""
    event_seconds = epoch_seconds(col("event_time"))

    def get_bucket(offset: int = 0) -> Column:
        return floor((event_seconds + offset) / max(1, 2 * max_seconds)).cast("long")

    def build_join_side(
        origin_filter: Column, time_buckets: Column, *dfs: DataFrame
    ) -> DataFrame:
        payload = struct(
            "event_id", event_seconds.alias("seconds"), feed.content.alias("content")
        ).alias("__event")
        tagged_dfs = (
            df.where(origin_filter).withColumn("__meeting", lit(index))
            for index, df in enumerate(dfs)
        )
        return union_by_name(tagged_dfs).select(
            *feed.key_columns, time_buckets.alias("__slot"), "__meeting", payload
        )

    left = build_join_side(
        feed.from_left,
        explode(sequence(get_bucket(-max_seconds), get_bucket(max_seconds))),
        new_df,
        prior_df,
    )
    right = build_join_side(
        feed.from_right, get_bucket(), new_df.union(prior_df), new_df
    )
    pair = align(left, right, keys=[*feed.key, "__slot", "__meeting"])
    left_event = pair.shared("__event").left
    right_event = pair.shared("__event").right
    return (
        weighted_pairs(pair)
        .where(F.abs(left_event["seconds"] - right_event["seconds"]) <= max_seconds)
        .select(
            *pair.paired_keys[: len(feed.key)],
            left_event["event_id"].alias("left_event_id"),
            right_event["event_id"].alias("right_event_id"),
            when(left_event["content"] == right_event["content"], "same")
            .otherwise("changed")
            .alias("outcome"),
        )
    )


def _add_retractions(results: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Convert a batch's results to upserts and deletes. Each pair retracts the unmatched rows of its two events."""
    left_id, right_id = map(col, _EVENT_ID_COLUMNS)
    is_pair = left_id.isNotNull() & right_id.isNotNull()
    null = lit(None)
    changes = [
        cell(left_event_id=left_id, right_event_id=right_id, outcome=col("outcome")),
        when(is_pair, cell(left_event_id=left_id, right_event_id=null, outcome=null)),
        when(is_pair, cell(left_event_id=null, right_event_id=right_id, outcome=null)),
    ]
    return (
        melt(results, changes, keep=feed.key_columns)
        .groupBy(*feed.key_columns, *_EVENT_ID_COLUMNS)
        .agg(
            F.max("outcome").alias("outcome"),
            bool_or(isnull("outcome")).alias(REMOVED_COLUMN),
        )
    )
