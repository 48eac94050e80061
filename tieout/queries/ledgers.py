"""Financial reconciliation queries: control totals, balances and ledger entry matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trim

from tieout.operators import ledger, matching
from tieout.queries import insurer
from tieout.queries import sql_parts as sql

_SIDE_TOTALS = """coalesce(sum(amount) FILTER (is_left), 0)::DECIMAL(22, 2) AS left_total,
    coalesce(sum(amount) FILTER (NOT is_left), 0)::DECIMAL(22, 2) AS right_total"""


def control_totals_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ledger row counts and totals in a rollup by currency, entry type and month."""
    pair = insurer.load_postings(spark, data_dir)
    return ledger.control_totals_rollup(
        pair, amount="amount", by=["currency", "entry_type"], month_of="booked_on"
    )


CONTROL_TOTALS_ROLLUP_SQL = f"""
WITH {sql.POSTING_SIDE_CTES}, {sql.UNION_SIDES_CTE}
SELECT (3 - grouping(entry_type) - grouping(month_start))::INT AS depth, currency, entry_type, month_start,
    {sql.SIDE_COUNTS}, {_SIDE_TOTALS}, (left_total - right_total)::DECIMAL(22, 2) AS gap,
    if(left_rows = right_rows AND gap = 0, 'SAME', 'DIFF') AS COMP
FROM (SELECT *, date_trunc('month', booked_on)::DATE AS month_start FROM stacked)
GROUP BY currency, ROLLUP (entry_type, month_start)
"""


def top_contracts_by_premium_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 contracts per currency by total absolute premium difference."""
    pair = insurer.load_keyed_policies(spark, data_dir)
    ranked_df = ledger.largest_gaps(
        pair, amount="premium", owner="contract_id", within=["currency"], limit=25
    )
    return ranked_df.withColumnRenamed("records", "versions")


COSTLIEST_CONTRACTS_SQL = f"""
WITH {sql.POLICY_SIDE_CTES}, {sql.UNION_SIDES_CTE},
gaps AS (
    SELECT currency, contract_id, version_id, sum(if(is_left, premium, -premium)) AS gap FROM stacked
    WHERE contract_id IS NOT NULL AND version_id IS NOT NULL GROUP BY ALL),
contracts AS (
    SELECT currency, contract_id, count(*) AS versions, sum(abs(gap))::DECIMAL(22, 2) AS gross_gap,
        sum(gap)::DECIMAL(22, 2) AS net_gap
    FROM gaps WHERE gap <> 0 GROUP BY ALL)
SELECT currency, row_number() OVER (PARTITION BY currency ORDER BY gross_gap DESC, contract_id)::INT AS place,
    contract_id, versions, gross_gap, net_gap
FROM contracts QUALIFY place <= 25
"""


def running_balance_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each contract's running balance diverges between the ledgers and whether it reconciles again."""
    pair = insurer.load_postings(spark, data_dir)
    with_contract_id = pair.filled(pair.shared("contract_id"))
    return ledger.running_balance_breaks(
        with_contract_id,
        account=["contract_id", "currency"],
        day="booked_on",
        amount="amount",
    )


RUNNING_BALANCE_BREAKS_SQL = f"""
WITH {sql.POSTING_SIDE_CTES}, {sql.UNION_SIDES_CTE},
gaps AS (
    SELECT DISTINCT contract_id, currency, booked_on,
        sum(if(is_left, amount, -amount)) OVER (PARTITION BY contract_id, currency ORDER BY booked_on) AS gap
    FROM stacked WHERE contract_id IS NOT NULL AND booked_on IS NOT NULL AND amount IS NOT NULL),
closing AS (
    SELECT *, min(if(gap = 0, booked_on, NULL)) OVER (PARTITION BY contract_id, currency ORDER BY booked_on DESC)
        AS closed_on
    FROM gaps)
SELECT contract_id, currency, min(booked_on) AS opened_on, closed_on, max(abs(gap))::DECIMAL(22, 2) AS peak_gap,
    arg_max(gap, booked_on)::DECIMAL(22, 2) AS last_gap
FROM closing WHERE gap <> 0 GROUP BY ALL
"""


def split_posting_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish documents whose entries were only split or combined from those whose totals differ."""
    pair = insurer.load_postings(spark, data_dir)
    with_doc_ref = pair.where(trim(pair.shared("doc_ref").value) != "")
    return ledger.split_entry_match(
        with_doc_ref, document=["doc_ref", "entry_type", "currency"], amount="amount"
    )


SPLIT_POSTING_MATCH_SQL = f"""
WITH {sql.POSTING_SIDE_CTES}, {sql.UNION_SIDES_CTE}
SELECT doc_ref, entry_type, currency, {sql.SIDE_COUNTS}, {_SIDE_TOTALS},
    CASE WHEN right_rows = 0 THEN 'left_only' WHEN left_rows = 0 THEN 'right_only'
        WHEN left_total <> right_total THEN 'unbalanced' WHEN left_rows > right_rows THEN 'split'
        WHEN left_rows < right_rows THEN 'combined' ELSE 'redistributed' END AS outcome
FROM stacked WHERE amount IS NOT NULL AND doc_ref <> '' GROUP BY doc_ref, entry_type, currency
HAVING list(amount ORDER BY amount) FILTER (is_left) IS DISTINCT FROM list(amount ORDER BY amount) FILTER (NOT is_left)
"""


def multi_pass_posting_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match ledger entries one-to-one on progressively looser keys; return inexact matches and unmatched entries."""
    base_keys = ["contract_id", "amount", "currency"]
    match_result = matching.multi_pass_match(
        insurer.load_postings(
            spark, data_dir, columns=[*base_keys, "booked_on", "doc_ref", "entry_type"]
        ),
        looser_passes=[[*base_keys, "doc_ref", "entry_type"], base_keys],
        order_by=["booked_on", "doc_ref", "entry_type"],
    )
    return match_result.entries.drop("left_entry_type", "right_entry_type")


def _match_pass_sql(from_clause: str, columns: str) -> str:
    return f"""
        SELECT *, count(*) OVER (PARTITION BY alike, k) = 2 AS matched FROM (
            SELECT is_left, {", ".join(sql.POSTING_COLUMNS)}, dense_rank() OVER (ORDER BY {columns}) AS alike,
                row_number() OVER (PARTITION BY is_left, {columns}
                    ORDER BY booked_on NULLS FIRST, doc_ref NULLS FIRST, entry_type NULLS FIRST) AS k
            FROM {from_clause})"""


MULTI_PASS_POSTING_MATCH_SQL = f"""
WITH {sql.POSTING_SIDE_CTES}, {sql.UNION_SIDES_CTE},
pass_1 AS ({_match_pass_sql("stacked", ", ".join(sql.POSTING_COLUMNS))}),
pass_2 AS ({_match_pass_sql("pass_1 WHERE NOT matched", "contract_id, amount, currency, doc_ref, entry_type")}),
pass_3 AS ({_match_pass_sql("pass_2 WHERE NOT matched", "contract_id, amount, currency")}),
settled AS (
    SELECT 'pass_2' AS outcome, * FROM pass_2 WHERE matched
    UNION ALL SELECT CASE WHEN matched THEN 'pass_3' WHEN is_left THEN 'left_only' ELSE 'right_only' END, * FROM pass_3)
SELECT outcome, contract_id, amount, currency,
    max(booked_on) FILTER (is_left) AS left_booked_on, max(booked_on) FILTER (NOT is_left) AS right_booked_on,
    max(doc_ref) FILTER (is_left) AS left_doc_ref, max(doc_ref) FILTER (NOT is_left) AS right_doc_ref
FROM settled GROUP BY outcome, contract_id, amount, currency, alike, k
"""


_ENTRY_ROLES = {
    "account": ["contract_id", "currency"],
    "day": "booked_on",
    "amount": "amount",
    "document": "doc_ref",
    "kind": "entry_type",
}


def many_to_many_posting_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all unmatched ledger entries, marking groups that balance within a contract and 7 days as cleared."""
    return matching.balanced_group_match(
        insurer.load_postings(spark, data_dir), **_ENTRY_ROLES, max_days=7
    )


def clearing_group_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear entries with no document reference by matching groups with equal totals in both systems within 3 days."""
    return matching.balanced_group_match(
        insurer.copies(spark, data_dir, "clearing"), **_ENTRY_ROLES, max_days=3
    )
