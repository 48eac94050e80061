"""Streaming comparisons. Each query processes all available files, stops, and returns its result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.plans.alignment import align
from tieout.queries import insurer
from tieout.queries import sql_parts as sql
from tieout.sources.feed import ChangeFeed
from tieout.sources.workspace import Workspace
from tieout.streaming import (
    break_alerts,
    dual_run,
    load_check,
    replica,
    table_diff,
    window_totals,
)

_EVENTS = """events AS (
    SELECT DISTINCT *, origin = 'new' AS is_left, [trim(op, ' '), trim(status, ' '), premium::VARCHAR] AS content
    FROM policy_feed WHERE origin IN ('new', 'old'))"""


def _read_policy_feed(spark: SparkSession, data_dir: str) -> ChangeFeed:
    return insurer.policy_feed(insurer.stream(spark, data_dir, "policy_feed"))


def stream_table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally track unmatched ledger entries while both ledgers are being loaded."""
    pair = align(
        insurer.stream(spark, data_dir, "posting_new"),
        insurer.stream(spark, data_dir, "posting_old"),
    )
    return table_diff.stream_table_diff(
        pair, Workspace.fresh(spark, "stream_table_diff")
    ).catch_up()


STREAM_TABLE_DIFF_SQL = (
    f"WITH {sql.POSTING_SIDE_CTES}, {sql.UNMATCHED_ROWS_CTE} SELECT * FROM lone"
)


def stream_replica_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a replica of the legacy policy table by applying the legacy system's CDC events."""
    initial_df = insurer.read(spark, data_dir, "policy_old").select(
        "version_id", "contract_id", "status", "premium"
    )
    workspace = Workspace.fresh(spark, "stream_replica_upsert")
    return replica.stream_replica(
        initial_df, _read_policy_feed(spark, data_dir), "old", workspace
    ).catch_up()


STREAM_REPLICA_UPSERT_SQL = """
WITH deciding AS (
    SELECT * FROM policy_feed WHERE origin = 'old' AND op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY version_id ORDER BY event_time DESC, event_id DESC) = 1)
SELECT version_id, contract_id, status, premium, event_id AS last_event_id FROM deciding WHERE op = 'upsert'
UNION ALL SELECT version_id, contract_id, status, premium, NULL FROM policy_old ANTI JOIN deciding USING (version_id)
"""


def stream_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming policy rows against the legacy table and report counts per load batch."""
    stream_df = insurer.stream(spark, data_dir, "policy_new")
    static_df = insurer.read(spark, data_dir, "policy_old")
    pair = align(
        stream_df, static_df, keys=insurer.POLICY_KEY, ignore=insurer.RECODED_COLUMNS
    )
    return load_check.stream_load_check(
        pair, "load_batch", Workspace.fresh(spark, "stream_load_check")
    ).catch_up()


STREAM_LOAD_CHECK_SQL = f"""
WITH classed AS (
    SELECT load_batch, n.version_id IS NULL OR n.contract_id IS NULL AS null_key,
        (SELECT bool_and({" OR ".join(map(sql.differs, sql.POLICY_VALUE_COLUMNS))}) FROM policy_old o
            WHERE o.version_id = n.version_id AND o.contract_id = n.contract_id) AS changed
    FROM policy_new n)
SELECT load_batch, count(*) AS row_count, count(*) FILTER (null_key) AS null_key_rows,
    count(*) FILTER (NOT null_key AND changed IS NULL) AS unknown_rows, count(*) FILTER (NOT changed) AS same_rows,
    count(*) FILTER (changed) AS changed_rows
FROM classed GROUP BY load_batch
"""


def stream_dual_run_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the two systems' change events within ten minutes of each other, flagging mismatches and unmatched events."""
    workspace = Workspace.fresh(spark, "stream_dual_run_match")
    return dual_run.stream_dual_run_match(
        _read_policy_feed(spark, data_dir), workspace, max_seconds=600
    ).catch_up()


STREAM_DUAL_RUN_MATCH_SQL = f"""
WITH {_EVENTS}
SELECT coalesce(n.version_id, o.version_id) AS version_id, n.event_id AS left_event_id, o.event_id AS right_event_id,
    CASE WHEN o.event_id IS NULL THEN 'left_only' WHEN n.event_id IS NULL THEN 'right_only'
        WHEN n.content IS NOT DISTINCT FROM o.content THEN 'same' ELSE 'changed' END AS outcome
FROM (FROM events WHERE is_left) n FULL JOIN (FROM events WHERE NOT is_left) o
    ON n.version_id = o.version_id
    AND o.event_time BETWEEN n.event_time - INTERVAL 600 SECOND AND n.event_time + INTERVAL 600 SECOND
"""


def stream_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both systems' hourly event counts and premium totals, counting events over two hours late separately."""
    workspace = Workspace.fresh(spark, "stream_window_totals")
    return window_totals.stream_window_totals(
        _read_policy_feed(spark, data_dir), "premium", workspace
    ).catch_up()


STREAM_WINDOW_TOTALS_SQL = f"""
WITH {_EVENTS}
SELECT date_trunc('hour', event_time) AS hour_start,
    count(*) FILTER (side = 'new') AS left_events, count(*) FILTER (side = 'old') AS right_events,
    coalesce(sum(premium) FILTER (side = 'new'), 0)::DECIMAL(22, 2) AS left_total,
    coalesce(sum(premium) FILTER (side = 'old'), 0)::DECIMAL(22, 2) AS right_total,
    count(*) FILTER (side = 'late') AS late_events,
    if(left_events = right_events AND left_total = right_total, 'SAME', 'DIFF') AS COMP
FROM (SELECT *, if(arrived_at > event_time + INTERVAL 2 HOUR, 'late', origin) AS side FROM events)
GROUP BY hour_start
"""


def stream_break_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a policy version differs between the two systems for over fifteen minutes."""
    workspace = Workspace.fresh(spark, "stream_break_alerts")
    return break_alerts.stream_break_alerts(
        _read_policy_feed(spark, data_dir), workspace, tolerated_seconds=900
    ).catch_up()


STREAM_BREAK_ALERTS_SQL = f"""
WITH {_EVENTS},
moments AS (
    SELECT version_id, event_time,
        last_value(if(is_left, content, NULL) IGNORE NULLS) OVER so_far
            IS DISTINCT FROM last_value(if(is_left, NULL, content) IGNORE NULLS) OVER so_far AS broken
    FROM events WINDOW so_far AS (PARTITION BY version_id ORDER BY event_time, event_id)
    QUALIFY event_id = max(event_id) OVER (PARTITION BY version_id, event_time)),
turns AS (FROM moments QUALIFY broken <> lag(broken, 1, false) OVER (PARTITION BY version_id ORDER BY event_time))
SELECT version_id, event_time AS opened_at,
    lead(event_time) OVER (PARTITION BY version_id ORDER BY event_time) AS closed_at
FROM turns QUALIFY broken AND (closed_at IS NULL OR closed_at > opened_at + INTERVAL 900 SECOND)
"""
