"""Raise an alert when a record differs between two running systems for longer than a threshold.

A late event can change any part of a record's history, and a key may have more events than fit in a
state entry or a task. The workspace therefore has three tables: ``alerts``; ``events``, stored by period;
and ``closings``, one row per key with its closing state for each period in which it had events.
A batch replays each affected key from the closing state before its earliest new event, so it reads
only the periods from that point on. Each key is replayed in one task after a single shuffle of its
events; only skewed keys are split across tasks.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    first,
    flatten,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from tieout.functions.timestamps import seconds_between
from tieout.functions.values import total
from tieout.plans.joins import lookup_join, prepare_lookup_table
from tieout.plans.ordered import prepare_ordered_rows
from tieout.plans.reshaping import get_shuffle_partitions, union_by_name
from tieout.sources.batch_tables import (
    REMOVED_COLUMN,
    AppendTable,
    MergeTable,
    PeriodTable,
)
from tieout.sources.feed import ChangeFeed, event_period, latest_payload
from tieout.sources.scratch import checkpointed, store_with_metrics
from tieout.sources.workspace import Workspace
from tieout.streaming.job import StreamJob

# Skew threshold: a key with more events than this in a batch, or in the reopened periods, is split across tasks.
CROWDED_EVENTS = 10_000
# Target events per task, so that a small batch writes few files.
EVENTS_PER_TASK = 25_000

# Each affected key is replayed twice, with and without the batch. Diffing the results gives the batch's changes.
_WITH_BATCH = "with_batch"
_IS_NEW = "__is_new"
_KEPT = "__kept"
_IS_ALERT = "__is_alert"
_EVENTS = "__events"


def stream_break_alerts(
    feed: ChangeFeed,
    workspace: Workspace,
    tolerated_seconds: int = 900,
    period_seconds: int = 86_400,
) -> StreamJob:
    """Track reconciliation breaks that are still open or lasted more than ``tolerated_seconds``.

    A break is open while the two sides' latest events for a key differ; a side with no events never
    matches. Alerts are updated or retracted when late events change them. ``period_seconds`` must not
    change for an existing workspace; shorter periods mean fewer rows but more files per batch.
    """
    events = feed.of_both_sides().select(*feed.essentials)
    period = event_period(period_seconds)
    history = PeriodTable(AppendTable(workspace, "events", events.schema), period)
    alert_schema = events.selectExpr(
        *feed.key_columns, "event_time AS opened_at", "event_time AS closed_at"
    ).schema
    alerts = MergeTable(workspace, "alerts", alert_schema, [*feed.key, "opened_at"])
    closing_state = _closing_state(
        period, _event_state(feed), _event_state(feed), col("event_time")
    )
    closing_schema = events.select(
        *feed.key_columns, array(closing_state).alias("closings")
    ).schema
    closings = MergeTable(workspace, "closings", closing_schema, feed.key)
    should_alert = isnull("agreed_at") | (
        seconds_between(col("opened_at"), col("agreed_at")) > tolerated_seconds
    )

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        new = history.append(batch_df, batch_id)
        affected_keys, metrics = store_with_metrics(
            _get_affected_keys(new, closings.read(before=batch_id), feed, period),
            checkpointed,
            events=total(_EVENTS),
        )
        reopened_periods = [
            index
            for (index,) in affected_keys.select(explode("reopened"))
            .distinct()
            .collect()
        ]
        prior_events = history.read(reopened_periods, before=batch_id)
        key_history = lookup_join(
            prior_events,
            affected_keys.select(*feed.key_columns, "since"),
            feed.key,
            "inner",
        )
        steps = _build_replay_steps(
            new,
            key_history.where(period >= col("since")).drop("since"),
            affected_keys,
            feed,
        )
        subsets = _split_by_skew(
            steps, _find_skewed_keys(affected_keys, prior_events, feed), feed
        )
        num_tasks = _task_count(
            workspace.spark, metrics["events"] + prior_events.count()
        )
        timelines = (
            _build_state_timeline(df, is_unskewed, num_tasks, feed, period)
            for df, is_unskewed in subsets
        )
        outcomes = checkpointed(
            union_by_name(
                _aggregate_outcomes(df, should_alert, feed) for df in timelines
            )
        )
        alerts.merge(_build_alert_changes(outcomes, feed), batch_id)
        closings.merge(_merge_closing_states(outcomes, feed), batch_id)

    return StreamJob(workspace, events, "append", handle_batch, alerts.read)


def _event_state(feed: ChangeFeed) -> Column:
    return struct("event_time", feed.content.alias("content"))


def _closing_state(
    period: Column, left: Column, right: Column, effective_at: Column
) -> Column:
    """Build a snapshot of both sides, timestamped with the break's start or, if they match, the last event time."""
    return struct(
        period.alias("period"),
        left.alias("left"),
        right.alias("right"),
        effective_at.alias("event_time"),
    )


def _get_affected_keys(
    new: DataFrame, closings: DataFrame, feed: ChangeFeed, period: Column
) -> DataFrame:
    """Return each key's earliest period in the batch, its retained closing states, and the periods to replay."""
    batch_keys = new.groupBy(*feed.key_columns).agg(
        F.min(period).alias("since"), count("*").alias(_EVENTS)
    )
    return lookup_join(batch_keys, closings, feed.key).selectExpr(
        *feed.key_columns,
        "since",
        _EVENTS,
        "filter(closings, closing -> closing.period < since) AS kept",
        "filter(closings.period, period -> period >= since) AS reopened",
    )


def _build_replay_steps(
    new: DataFrame, prior_events: DataFrame, affected_keys: DataFrame, feed: ChangeFeed
) -> DataFrame:
    """Build each affected key's replay input: one seed row of retained closing states, plus the later events."""
    seed_rows = affected_keys.where("array_size(kept) > 0").select(
        *feed.key_columns, col("kept").alias(_KEPT)
    )
    history = union_by_name(
        [
            prior_events,
            seed_rows.withColumn("event_time", element_at(_KEPT, -1)["event_time"]),
        ]
    )
    return union_by_name(
        [new.withColumn(_IS_NEW, lit(True)), history.withColumn(_IS_NEW, lit(False))]
    )


def _find_skewed_keys(
    affected_keys: DataFrame, prior_events: DataFrame, feed: ChangeFeed
) -> DataFrame:
    """Return keys with too many new or prior events for one task. A key with too many of both appears twice."""
    prior_counts = prior_events.groupBy(*feed.key_columns).agg(
        count("*").alias(_EVENTS)
    )
    counts = affected_keys.select(*feed.key_columns, _EVENTS).union(prior_counts)
    return counts.where(col(_EVENTS) > CROWDED_EVENTS).drop(_EVENTS)


def _split_by_skew(
    steps: DataFrame, skewed_keys: DataFrame, feed: ChangeFeed
) -> list[tuple[DataFrame, bool]]:
    """Return ``(steps, is_unskewed)`` pairs: one for the unskewed keys, and one for the skewed keys if any exist."""
    keys, key_count = prepare_lookup_table(skewed_keys)
    if not key_count:
        return [(steps, True)]
    return [
        (lookup_join(steps, keys, feed.key, "left_anti"), True),
        (lookup_join(steps, keys, feed.key, "left_semi"), False),
    ]


def _task_count(spark: SparkSession, events: int) -> int:
    """Allow up to 4x the shuffle partitions, as each task holds three sorts at once (one of steps, two of outcomes)."""
    return min(
        max(2, ceil(events / EVENTS_PER_TASK)), 4 * get_shuffle_partitions(spark)
    )


def _build_state_timeline(
    steps: DataFrame,
    is_unskewed: bool,
    num_tasks: int,
    feed: ChangeFeed,
    period: Column,
) -> DataFrame:
    """Compute both sides' states at each event time, and the start of any break that is open or closes then."""
    # One shuffle by key serves the aggregation and all scans; skewed keys are aggregated first, then split into chunks.
    replay_steps = _add_baseline_steps(
        steps.repartition(num_tasks, *feed.key_columns) if is_unskewed else steps
    )
    retained_closings = first(_KEPT, ignorenulls=True)
    initial_state = element_at(retained_closings, -1)
    changes = replay_steps.groupBy(*feed.key_columns, _WITH_BATCH, "event_time").agg(
        coalesce(
            latest_payload(_event_state(feed), feed.from_left), initial_state["left"]
        ).alias("left"),
        coalesce(
            latest_payload(_event_state(feed), feed.from_right), initial_state["right"]
        ).alias("right"),
        retained_closings.alias(_KEPT),
    )
    was_mismatched = expr("NOT left_before.content <=> right_before.content")
    return (
        prepare_ordered_rows(
            changes, [*feed.key, _WITH_BATCH], ["event_time"], short_groups=is_unskewed
        )
        .with_columns(period=period)
        .with_next("period")
        .with_earlier_max("left", "right")
        .with_columns(
            left=coalesce("left", "left_before"),
            right=coalesce("right", "right_before"),
        )
        .with_columns(
            agreed_at=expr("IF(left.content = right.content, event_time, NULL)")
        )
        .with_columns(
            opened_at=when(isnull("agreed_at") & ~was_mismatched, col("event_time"))
        )
        .with_earlier_max("opened_at")
        .with_columns(
            opened_at=when(was_mismatched, col("opened_at_before")).otherwise(
                col("opened_at")
            )
        )
        .rows.drop("event_time", "left_before", "right_before", "opened_at_before")
    )


def _add_baseline_steps(steps: DataFrame) -> DataFrame:
    """Duplicate prior steps for the baseline replay (without the batch), which needs only the last retained closing."""
    with_batch_flags = when(col(_IS_NEW), lit([True])).otherwise(lit([False, True]))
    retained_closings = when(col(_WITH_BATCH), col(_KEPT)).otherwise(
        F.slice(_KEPT, -1, 1)
    )
    return steps.withColumn(_WITH_BATCH, explode(with_batch_flags)).withColumn(
        _KEPT, retained_closings
    )


def _find_breaks_and_periods(
    timeline: DataFrame, should_alert: Column, feed: ChangeFeed
) -> DataFrame:
    """Return a row per alerting break and per period, from the timeline row that ends it or the key's last row.

    Break rows have ``opened_at`` and ``ending``. Period rows have ``closings``; retained closings count as one period.
    """
    is_alert = col(_IS_ALERT)
    ends_break = expr(
        "opened_at IS NOT NULL AND (agreed_at IS NOT NULL OR period_next IS NULL)"
    )
    ends_period = expr(f"{_WITH_BATCH} AND NOT period <=> period_next")
    closing_state = _closing_state(
        col("period"), col("left"), col("right"), coalesce("agreed_at", "opened_at")
    )
    return (
        timeline.withColumn(_IS_ALERT, explode(lit([True, False])))
        .where(when(is_alert, ends_break & should_alert).otherwise(ends_period))
        .select(
            *feed.key_columns,
            _WITH_BATCH,
            when(is_alert, col("opened_at")).alias("opened_at"),
            when(is_alert, struct(col("agreed_at").alias("closed_at"))).alias("ending"),
            when(~is_alert, coalesce(_KEPT, array(closing_state))).alias("closings"),
        )
    )


def _aggregate_outcomes(
    timeline: DataFrame, should_alert: Column, feed: ChangeFeed
) -> DataFrame:
    """Aggregate each alert's ``ending`` with and without the batch, and each key's closings (null ``opened_at``).

    Both are computed while unskewed rows are still partitioned by key. After a checkpoint each would need a shuffle.
    """
    return (
        _find_breaks_and_periods(timeline, should_alert, feed)
        .groupBy(*feed.key_columns, "opened_at")
        .agg(
            F.max(when(col(_WITH_BATCH), col("ending"))).alias("current"),
            F.max(when(~col(_WITH_BATCH), col("ending"))).alias("earlier"),
            sort_array(flatten(collect_list("closings"))).alias("closings"),
        )
    )


def _build_alert_changes(outcomes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Build upserts and deletes for the alerts that differ from the baseline, skipping unchanged alerts."""
    changed = outcomes.where("NOT current <=> earlier")
    return changed.select(
        *feed.key_columns,
        "opened_at",
        "current.closed_at",
        isnull("current").alias(REMOVED_COLUMN),
    )


def _merge_closing_states(outcomes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Build an upsert per affected key: its retained closing states, followed by those of the replayed periods."""
    return outcomes.where("opened_at IS NULL").select(
        *feed.key_columns, "closings", lit(False).alias(REMOVED_COLUMN)
    )
