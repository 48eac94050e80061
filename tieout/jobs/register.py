"""Incrementally maintains a register of mismatched keys from a change feed, avoiding a full comparison.

A key is mismatched if its set of distinct rows differs between the two sides. The workspace table
``register`` has one row per key that was mismatched in the initial run or has since appeared in a feed,
along with each side's latest event. An update commits only the rows that changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from tieout.errors import ComparisonError
from tieout.functions.names import quoted
from tieout.operators.rows import ONE_SIDED, count_distinct_rows_by_side
from tieout.plans.alignment import Side, TablePair, slots
from tieout.plans.joins import broadcast_if_small, lookup_join
from tieout.plans.reshaping import union_by_name
from tieout.sources.batch_tables import REMOVED_COLUMN, MergeTable
from tieout.sources.feed import UPSERT, ChangeFeed, latest_payload
from tieout.sources.workspace import Workspace


def update_register(
    pair: TablePair, feed: ChangeFeed, workspace: Workspace
) -> DataFrame:
    """Merge a change feed into the register and return the keys that were initially or are now mismatched.

    The first call for a workspace compares the full tables. Later calls take the same tables and
    need only the new events. Duplicate or late-arriving events never override a newer event.

    Each side's latest event for a key replaces or deletes that side's rows. A key's ``outcome`` is ``new``,
    ``open`` or ``resolved`` relative to the initial run, and ``touched`` indicates whether it appeared in a feed.
    """
    if (
        pair.all_shared(feed.key) != pair.keys
        or pair.all_shared(feed.values) != pair.columns
    ):
        raise ComparisonError(
            "The feed must have the same key and value columns as the tables, in the same order"
        )
    key_slots = slots(pair.keys)
    event = struct("event_time", "event_id", feed.content.alias("content"))
    incoming_df = (
        feed.of_both_sides()
        .where(feed.is_change)
        .groupBy(*feed.key_columns)
        .agg(
            latest_payload(event, feed.from_left),
            latest_payload(event, feed.from_right),
        )
        .toDF(*key_slots, "left", "right")
    )
    slot_to_name = {key.slot: key.name for key in pair.keys}
    baseline_df = _find_mismatched_keys(pair).selectExpr(
        "*", "true AS was_broken", "true AS is_broken"
    )
    baseline_df = union_by_name([baseline_df, incoming_df.limit(0)]).withColumnsRenamed(
        slot_to_name
    )
    register = MergeTable(
        workspace, "register", baseline_df.schema, list(slot_to_name.values())
    )
    register.load_once(baseline_df)

    stored_df = register.read().withColumnsRenamed(
        {name: slot for slot, name in slot_to_name.items()}
    )
    joined_df = lookup_join(
        incoming_df.toDF(*key_slots, "new_left", "new_right"), stored_df, key_slots
    )
    has_newer_event = expr(
        "NOT (left <=> greatest(left, new_left) AND right <=> greatest(right, new_right))"
    )
    latest_events_df = broadcast_if_small(
        joined_df.where(has_newer_event).selectExpr(
            *key_slots,
            "was_broken IS TRUE AS was_broken",
            *(
                f"greatest({side.name}, new_{side.name}) AS {side.name}"
                for side in pair.sides
            ),
        )
    )

    def apply_latest_events(side: Side) -> DataFrame:
        content = col(side.name)["content"]
        unchanged_df = lookup_join(
            side.rows, latest_events_df, key_slots, "inner"
        ).where(content.isNull())
        upserted_df = latest_events_df.where(content["op"] == UPSERT).select(
            *key_slots, *(content[name] for name in feed.values)
        )
        return unchanged_df.select(*slots(pair.row_columns)).union(upserted_df)

    mismatched_keys_df = _find_mismatched_keys(
        pair.with_rows(*map(apply_latest_events, pair.sides))
    ).withColumn("is_broken", lit(True))
    changes_df = (
        lookup_join(latest_events_df, mismatched_keys_df, key_slots)
        .fillna({"is_broken": False})
        .withColumnsRenamed(slot_to_name)
    )
    register.merge(
        changes_df.withColumn(REMOVED_COLUMN, lit(False)), register.next_batch()
    )
    return (
        register.read()
        .where("was_broken OR is_broken")
        .select(*map(quoted, slot_to_name.values()), *_status_columns())
    )


def _status_columns() -> list[Column]:
    return [
        expr(
            "CASE WHEN NOT was_broken THEN 'new' WHEN is_broken THEN 'open' ELSE 'resolved' END AS outcome"
        ),
        expr("left IS NOT NULL OR right IS NOT NULL AS touched"),
    ]


def _find_mismatched_keys(pair: TablePair) -> DataFrame:
    return (
        count_distinct_rows_by_side(pair.keyed())
        .where(ONE_SIDED)
        .select(*slots(pair.keys))
        .distinct()
    )
