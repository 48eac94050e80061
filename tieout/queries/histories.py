"""Semantic comparisons of policy histories: latest versions, coverage periods and point-in-time versions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trim

from tieout.operators import history, three_way
from tieout.queries import insurer
from tieout.queries import sql_parts as sql

LAST_MIGRATED_DAY = date(2025, 12, 31)


def latest_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contracts whose last modified version is missing on one side or differs in version ID or values."""
    pair = insurer.load_policies(
        spark, data_dir, keys=["contract_id"], columns=["status", "premium"]
    )
    order_columns = ["modified_at", "version_id", "premium", "status"]
    return history.latest_version_diff(
        pair, version="version_id", newest_by=order_columns
    )


LATEST_VERSION_DIFF_SQL = f"""
WITH {sql.POLICY_SIDE_CTES}, {sql.UNION_SIDES_CTE},
newest AS (
    SELECT * FROM stacked WHERE contract_id IS NOT NULL AND version_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY is_left, contract_id
        ORDER BY modified_at DESC NULLS LAST, version_id DESC, premium DESC NULLS LAST, status DESC NULLS LAST) = 1)
SELECT contract_id,
    CASE WHEN o.version_id IS NULL THEN 'left_only' WHEN n.version_id IS NULL THEN 'right_only'
        WHEN n.version_id <> o.version_id THEN 'other_version'
        WHEN {sql.differs("status")} OR {sql.differs("premium")} THEN 'changed' END AS outcome,
    n.version_id AS left_version_id, o.version_id AS right_version_id, n.status AS left_status,
    o.status AS right_status, n.premium AS left_premium, o.premium AS right_premium
FROM (FROM newest WHERE is_left) n FULL JOIN (FROM newest WHERE NOT is_left) o USING (contract_id)
WHERE outcome IS NOT NULL
"""


def coverage_period_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges in which a contract has active coverage on only one side."""
    pair = insurer.load_policies(spark, data_dir, keys=["contract_id"])
    active_policies = pair.where(trim(pair.shared("status").value) == "ACTIVE")
    return history.coverage_period_diff(
        active_policies,
        first_day="valid_from",
        last_day="valid_to",
        horizon=LAST_MIGRATED_DAY,
    )


COVERAGE_PERIOD_DIFF_SQL = f"""
WITH {sql.POLICY_SIDE_CTES}, {sql.UNION_SIDES_CTE},
covered AS (
    SELECT is_left, contract_id,
        valid_from + unnest(range(least(valid_to, DATE '{LAST_MIGRATED_DAY}') - valid_from + 1))::INT AS day
    FROM stacked WHERE status = 'ACTIVE' AND contract_id IS NOT NULL),
one_sided AS (
    SELECT contract_id, day, if(bool_and(is_left), 'left', 'right') AS src FROM covered
    GROUP BY contract_id, day HAVING bool_and(is_left) = bool_or(is_left))
SELECT contract_id, src, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS day_count
FROM (SELECT *, day - row_number() OVER (PARTITION BY contract_id, src ORDER BY day)::INT AS run FROM one_sided)
GROUP BY contract_id, src, run
"""


def as_of_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims whose policy version or premium as of the loss date differs between the two sides."""
    claims = (
        insurer.read(spark, data_dir, "claim_new")
        .select("claim_id", "contract_id", "loss_date")
        .dropna()
    )
    pair = insurer.load_policies(
        spark, data_dir, keys=["contract_id"], columns=["version_id", "premium"]
    )
    versions = pair.filled(pair.shared("version_id"))
    return history.as_of_version_diff(
        versions, claims, as_of="loss_date", effective_from="valid_from"
    ).distinct()


def _as_of_join_sql(table: str) -> str:
    return f"""(
        SELECT c.*, version_id, premium
        FROM losses c LEFT JOIN {table} p
            ON p.contract_id = c.contract_id AND valid_from <= loss_date AND version_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY claim_id, c.contract_id, loss_date
            ORDER BY valid_from DESC, version_id DESC, premium DESC NULLS LAST) = 1)"""


AS_OF_VERSION_DIFF_SQL = f"""
WITH losses AS (FROM (SELECT DISTINCT claim_id, contract_id, loss_date FROM claim_new) WHERE COLUMNS(*) IS NOT NULL)
SELECT claim_id, contract_id, loss_date, n.version_id AS left_version_id, o.version_id AS right_version_id,
    n.premium AS left_premium, o.premium AS right_premium
FROM {_as_of_join_sql("policy_new")} n JOIN {_as_of_join_sql("policy_old")} o USING (claim_id, contract_id, loss_date)
WHERE {sql.differs("version_id")} OR {sql.differs("premium")}
"""


def three_way_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live system's changes since the legacy policy table snapshot, flagging conflicts."""
    feed = insurer.policy_feed(insurer.read(spark, data_dir, "policy_feed"))
    return three_way.three_way_diff(insurer.read(spark, data_dir, "policy_old"), feed)


_STATE_CELLS = "unnest(['STATUS', 'PREMIUM']) AS COL_NM, unnest([trim(status, ' '), premium::VARCHAR]) AS text"
THREE_WAY_DIFF_SQL = f"""
WITH base AS (
    SELECT version_id, {_STATE_CELLS} FROM (
        FROM (SELECT DISTINCT version_id, trim(status, ' ') AS status, premium FROM policy_old)
        QUALIFY count(*) OVER (PARTITION BY version_id) = 1)),
edits AS (
    SELECT origin, version_id, {_STATE_CELLS} FROM (
        FROM policy_feed WHERE op = 'upsert'
        QUALIFY row_number() OVER (PARTITION BY origin, version_id ORDER BY event_time DESC, event_id DESC) = 1))
SELECT version_id, COL_NM, base.text AS base_value, if(n.origin IS NULL, base.text, n.text) AS left_value,
    if(o.origin IS NULL, base.text, o.text) AS right_value,
    CASE WHEN right_value IS NOT DISTINCT FROM base_value THEN 'left_changed'
        WHEN left_value IS NOT DISTINCT FROM base_value THEN 'right_changed'
        WHEN left_value IS NOT DISTINCT FROM right_value THEN 'both_alike' ELSE 'conflict' END AS outcome
FROM base LEFT JOIN (FROM edits WHERE origin = 'new') n USING (version_id, COL_NM)
    LEFT JOIN (FROM edits WHERE origin = 'old') o USING (version_id, COL_NM)
WHERE left_value IS DISTINCT FROM base_value OR right_value IS DISTINCT FROM base_value
"""
