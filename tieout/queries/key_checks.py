"""Key integrity checks and comparisons for tables without a key."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from tieout.jobs import exchange
from tieout.operators import keyless, keys
from tieout.queries import insurer
from tieout.queries import sql_parts as sql
from tieout.sources.workspace import Workspace

_POLICY_VARIANTS = f"""{sql.POLICY_SIDE_CTES}, {sql.UNION_SIDES_CTE},
variants AS (SELECT * EXCLUDE (is_left), count(*) FILTER (is_left) AS lefts, count(*) FILTER (NOT is_left) AS rights
    FROM stacked GROUP BY ALL)"""


def key_status_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each policy key as same, changed, left-only, right-only or containing a null."""
    return keys.key_status_diff(insurer.load_keyed_policies(spark, data_dir))


KEY_STATUS_DIFF_SQL = f"""
WITH {_POLICY_VARIANTS}
SELECT version_id, contract_id, sum(lefts)::BIGINT AS left_rows, sum(rights)::BIGINT AS right_rows,
    CASE WHEN version_id IS NULL OR contract_id IS NULL THEN 'null_key' WHEN right_rows = 0 THEN 'left_only'
        WHEN left_rows = 0 THEN 'right_only' WHEN min(least(lefts, rights)) > 0 THEN 'same' ELSE 'changed'
    END AS outcome
FROM variants GROUP BY version_id, contract_id
"""


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate policy keys, whether their rows conflict, and the resulting join fan-out."""
    return keys.duplicate_key_report(insurer.load_keyed_policies(spark, data_dir))


DUPLICATE_KEY_REPORT_SQL = f"""
WITH {_POLICY_VARIANTS}
SELECT version_id, contract_id, sum(lefts)::BIGINT AS left_rows, sum(rights)::BIGINT AS right_rows,
    count(*) FILTER (lefts > 0) AS left_variants, count(*) FILTER (rights > 0) AS right_variants,
    left_rows * right_rows AS pairs, greatest(left_variants, right_variants) > 1 AS conflicting
FROM variants WHERE version_id IS NOT NULL AND contract_id IS NOT NULL
GROUP BY version_id, contract_id HAVING greatest(left_rows, right_rows) > 1
"""


def missing_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group unmatched version ids into ranges, so a missing load batch appears as a single row."""
    return keys.missing_key_ranges(insurer.load_policies(spark, data_dir), "version_id")


MISSING_KEY_RANGES_SQL = f"""
WITH {sql.POLICY_SIDE_CTES}, {sql.UNION_SIDES_CTE},
ids AS (
    SELECT version_id, count(*) AS copies,
        CASE WHEN bool_and(is_left) THEN 'left' WHEN bool_or(is_left) THEN 'both' ELSE 'right' END AS src
    FROM stacked WHERE version_id IS NOT NULL GROUP BY version_id),
runs AS (
    SELECT *, row_number() OVER (ORDER BY version_id) - row_number() OVER (PARTITION BY src ORDER BY version_id) AS run
    FROM ids)
SELECT src, min(version_id) AS first_id, max(version_id) AS last_id, count(*) AS id_count,
    sum(copies)::BIGINT AS row_count
FROM runs WHERE src <> 'both' GROUP BY src, run
"""

_CONTENT = ["contract_id", "product_code", "valid_from", "modified_at", "premium"]


def rekeyed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find policy versions that appear missing but were migrated under a different id."""
    return keys.rekeyed_records(
        insurer.load_policies(spark, data_dir, columns=_CONTENT),
        "version_id",
        show=["contract_id"],
    )


REKEYED_RECORDS_SQL = f"""
WITH {sql.POLICY_SIDE_CTES}, {sql.UNION_SIDES_CTE},
lost AS (
    SELECT * FROM stacked WHERE version_id IS NOT NULL
    QUALIFY count(DISTINCT is_left) OVER (PARTITION BY version_id) = 1)
SELECT DISTINCT min(version_id) FILTER (is_left) AS left_version_id,
    min(version_id) FILTER (NOT is_left) AS right_version_id, contract_id
FROM lost GROUP BY {", ".join(_CONTENT)}
HAVING count(DISTINCT version_id) = 2 AND count(DISTINCT is_left) = 2
"""

_KEY_CANDIDATES = [
    "contract_id",
    "holder_id",
    "modified_at",
    "valid_from",
    "version_id",
]


def candidate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each combination of one or two candidate policy columns as a join key."""
    return keys.candidate_key_check(
        insurer.load_policies(spark, data_dir, columns=_KEY_CANDIDATES), max_columns=2
    )


def _candidate_key_sql(columns: tuple[str, ...]) -> str:
    column_list = ", ".join(columns)
    return f"""
        SELECT '{column_list.upper()}' AS key_columns,
            (SELECT count(*) FROM l) - coalesce(sum(left_rows), 0)::BIGINT AS left_null_rows,
            (SELECT count(*) FROM r) - coalesce(sum(right_rows), 0)::BIGINT AS right_null_rows,
            count(*) FILTER (left_rows > 0) AS left_keys, count(*) FILTER (right_rows > 0) AS right_keys,
            count(*) FILTER (left_rows * right_rows > 0) AS shared_keys,
            coalesce(sum(left_rows * right_rows), 0)::BIGINT AS pairs,
            left_keys = (SELECT count(*) FROM l) AND right_keys = (SELECT count(*) FROM r) AS is_key
        FROM (SELECT {sql.SIDE_COUNTS} FROM stacked
            WHERE {" AND ".join(f"{column} IS NOT NULL" for column in columns)} GROUP BY {column_list})"""


CANDIDATE_KEY_CHECK_SQL = f"""
WITH {sql.POLICY_SIDE_CTES}, {sql.UNION_SIDES_CTE}
{" UNION ALL ".join(_candidate_key_sql(columns) for size in (1, 2) for columns in combinations(_KEY_CANDIDATES, size))}
"""


_FIXED_PER_CONTRACT = ["currency", "holder_id", "product_code"]


def dependency_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contracts whose currency, holder or product is constant across versions in only one of the tables."""
    return keys.dependency_drift(
        insurer.load_policies(
            spark, data_dir, keys=["contract_id"], columns=_FIXED_PER_CONTRACT
        )
    )


DEPENDENCY_DRIFT_SQL = f"""
WITH {sql.POLICY_SIDE_CTES}, {sql.UNION_SIDES_CTE},
cells AS (
    SELECT is_left, contract_id, upper(unnest({_FIXED_PER_CONTRACT})) AS COL_NM,
        unnest([{", ".join(map(sql.text, _FIXED_PER_CONTRACT))}]) AS held
    FROM stacked WHERE contract_id IS NOT NULL)
SELECT contract_id, COL_NM, count(DISTINCT held) FILTER (is_left) AS left_values,
    count(DISTINCT held) FILTER (NOT is_left) AS right_values, if(left_values > 1, 'broken', 'mended') AS outcome
FROM cells GROUP BY contract_id, COL_NM
HAVING left_values > 1 AND right_values = 1 OR left_values = 1 AND right_values > 1
"""


def orphan_reference_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned holder and contract foreign keys that the migration introduced, inherited or cleared."""
    policies = insurer.load_policies(spark, data_dir)
    holders = insurer.holders(spark, data_dir)
    postings = insurer.load_postings(spark, data_dir)
    claims = insurer.copies(spark, data_dir, "claim")
    foreign_keys = {
        "policy_holder": keys.ForeignKey(policies, "holder_id", holders, "holder_id"),
        "posting_contract": keys.ForeignKey(
            postings, "contract_id", policies, "contract_id"
        ),
        "claim_contract": keys.ForeignKey(
            claims, "contract_id", policies, "contract_id"
        ),
    }
    return keys.orphan_reference_diff(foreign_keys)


def _orphans_sql(
    relation_name: str, is_left: bool, child_table: str, parent_table: str, column: str
) -> str:
    return f"""SELECT '{relation_name}' AS relation_name, {is_left} AS is_left, {column} AS missing_id
        FROM {child_table} ANTI JOIN {parent_table} USING ({column}) WHERE {column} IS NOT NULL"""


ORPHAN_REFERENCE_DIFF_SQL = f"""
SELECT relation_name, missing_id, count(*) FILTER (is_left) AS left_orphans,
    count(*) FILTER (NOT is_left) AS right_orphans,
    CASE WHEN right_orphans = 0 THEN 'introduced' WHEN left_orphans = 0 THEN 'cleared' ELSE 'inherited' END AS outcome
FROM ({_orphans_sql("policy_holder", True, "policy_new", "holder_new", "holder_id")}
    UNION ALL {_orphans_sql("policy_holder", False, "policy_old", sql.OLD_HOLDERS, "holder_id")}
    UNION ALL {_orphans_sql("posting_contract", True, "posting_new", "policy_new", "contract_id")}
    UNION ALL {_orphans_sql("posting_contract", False, "posting_old", "policy_old", "contract_id")}
    UNION ALL {_orphans_sql("claim_contract", True, "claim_new", "policy_new", "contract_id")}
    UNION ALL {_orphans_sql("claim_contract", False, "claim_old", "policy_old", "contract_id")})
GROUP BY relation_name, missing_id
"""


def approx_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched policy keys using a compact sketch of the other side's keys. A few may be missed."""
    workspace = Workspace.fresh(spark, "approx_missing_keys")
    return exchange.approx_missing_keys(
        insurer.load_keyed_policies(spark, data_dir), workspace
    )


def keyless_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each unmatched migrated ledger entry, find unmatched legacy entries that differ in exactly one column."""
    return keyless.keyless_near_matches(insurer.load_postings(spark, data_dir))


def _near_matches_sql(column: str) -> str:
    join_condition = " AND ".join(
        f"n.{c} IS NOT DISTINCT FROM o.{c}" for c in sql.POSTING_COLUMNS if c != column
    )
    return f"""
        SELECT n.* EXCLUDE (src), '{column.upper()}' AS COL_NM, count(*) AS candidates,
            min(o.{column})::VARCHAR AS VAL_2
        FROM lone n JOIN lone o ON {join_condition} WHERE n.src = 'left' AND o.src = 'right' GROUP BY ALL"""


KEYLESS_NEAR_MATCHES_SQL = f"""
WITH {sql.POSTING_SIDE_CTES}, {sql.UNMATCHED_ROWS_CTE} {" UNION ALL ".join(map(_near_matches_sql, sql.POSTING_COLUMNS))}
"""


def ignore_column_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each column, count the unmatched policy rows that ignoring it would eliminate."""
    return keyless.ignore_column_impact(insurer.load_policies(spark, data_dir))


def _column_impact_sql(column: str) -> str:
    return f"""
        SELECT '{column.upper()}' AS COL_NM, count(*) AS diff_rows, (SELECT count(*) FROM lone) - count(*) AS rows_saved
        FROM (SELECT * EXCLUDE (is_left, {column}), count(DISTINCT is_left) AS sides FROM stacked GROUP BY ALL)
        WHERE sides = 1"""


IGNORE_COLUMN_IMPACT_SQL = f"""
WITH {sql.POLICY_SIDE_CTES}, {sql.UNION_SIDES_CTE}, {sql.UNMATCHED_ROWS_CTE} {" UNION ALL ".join(map(_column_impact_sql, sql.POLICY_COLUMNS))}
"""
