"""Exact and approximate comparisons of columns and partitions, without row-level matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.jobs import exchange
from tieout.operators import estimates, profiles
from tieout.plans.alignment import align
from tieout.queries import comparisons, insurer
from tieout.queries import sql_parts as sql
from tieout.sources.workspace import Workspace


def column_profile_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the profiles of all policy columns, including those present in only one table."""
    return profiles.column_profile_diff(
        align(*insurer.read_raw_tables(spark, data_dir, "policy"))
    )


_TEXTS = ["channel_name", "currency", "product_code", "remark", "status"]
_TYPED = [column for column in sql.POLICY_COLUMNS if column not in _TEXTS]


def _profile_sql(
    table: str, typed_columns: list[str], string_columns: list[str]
) -> str:
    column_exprs = {
        **{column: column for column in typed_columns},
        **{column: sql.text(column) for column in string_columns},
    }
    return " UNION ALL ".join(
        f"""SELECT '{column.upper()}' AS COL_NM, count(*) - count({expr}) AS nulls, count(DISTINCT {expr}) AS kinds,
            min({expr})::VARCHAR AS low, max({expr})::VARCHAR AS high FROM {table}"""
        for column, expr in column_exprs.items()
    )


COLUMN_PROFILE_DIFF_SQL = f"""
WITH n AS ({_profile_sql("policy_new", _TYPED, [*_TEXTS, "editor_login", "load_batch"])}),
o AS ({_profile_sql("policy_old", [*_TYPED, "branchcode"], [*_TEXTS, "editorlogin"])})
SELECT COL_NM, n.nulls AS left_nulls, o.nulls AS right_nulls, n.kinds AS left_distinct, o.kinds AS right_distinct,
    n.low AS left_min, o.low AS right_min, n.high AS left_max, o.high AS right_max,
    CASE WHEN o.nulls IS NULL THEN 'left_only' WHEN n.nulls IS NULL THEN 'right_only'
        WHEN n IS NOT DISTINCT FROM o THEN 'same' ELSE 'changed' END AS outcome
FROM n FULL JOIN o USING (COL_NM)
"""

_CODES = ["product_code", "status", "currency", "editor_login"]


def value_frequency_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare product, status, currency and editor frequencies between the policy tables."""
    pair = insurer.load_policies(
        spark, data_dir, right_map=insurer.EDITOR_MAP, columns=_CODES
    )
    return profiles.value_frequency_diff(pair)


_CODE_CELLS = f"upper(unnest({_CODES})) AS COL_NM, trim(unnest([{', '.join(_CODES)}]), ' ') AS col_value"
VALUE_FREQUENCY_DIFF_SQL = f"""
WITH l AS (SELECT {_CODE_CELLS} FROM policy_new), r AS (SELECT {_CODE_CELLS} FROM {sql.OLD_POLICIES}), {sql.UNION_SIDES_CTE}
SELECT *, left_rows / (SELECT nullif(count(*), 0) FROM policy_new) AS left_share,
    right_rows / (SELECT nullif(count(*), 0) FROM policy_old) AS right_share,
    CASE WHEN right_rows = 0 THEN 'left_only' WHEN left_rows = 0 THEN 'right_only' ELSE 'both' END AS outcome
FROM (SELECT COL_NM, col_value, {sql.SIDE_COUNTS} FROM stacked GROUP BY ALL)
"""


def distribution_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between the two premium distributions per product."""
    return profiles.distribution_distance(
        insurer.load_policies(spark, data_dir), "premium", by=["product_code"]
    )


DISTRIBUTION_DISTANCE_SQL = f"""
WITH {sql.POLICY_SIDE_CTES}, {sql.UNION_SIDES_CTE},
gaps AS (
    SELECT product_code, is_left,
        sum(is_left::INT) OVER upto / nullif(sum(is_left::INT) OVER product, 0)
            - sum(1 - is_left::INT) OVER upto / nullif(sum(1 - is_left::INT) OVER product, 0) AS gap
    FROM stacked WHERE premium IS NOT NULL
    WINDOW product AS (PARTITION BY product_code), upto AS (PARTITION BY product_code ORDER BY premium))
SELECT product_code, {sql.SIDE_COUNTS}, max(abs(gap)) AS distance FROM gaps GROUP BY product_code
"""


def partition_fingerprint_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ledgers by day, using partition fingerprints stored independently for each side."""
    workspace = Workspace.fresh(spark, "partition_fingerprint_diff")
    return exchange.partition_fingerprint_diff(
        insurer.load_postings(spark, data_dir), ["booked_on"], workspace
    )


def changed_days_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing and duplicated ledger entries, comparing only the days whose fingerprints differ."""
    workspace = Workspace.fresh(spark, "changed_days_diff")
    return exchange.changed_partitions_diff(
        insurer.load_postings(spark, data_dir), ["booked_on"], workspace
    )


CHANGED_DAYS_DIFF_SQL = comparisons.MULTISET_DIFF_SQL


def approx_row_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the policy tables' row overlap per product, using sketches stored independently for each side."""
    workspace = Workspace.fresh(spark, "approx_row_overlap")
    return exchange.approx_row_overlap(
        insurer.load_policies(spark, data_dir), ["product_code"], workspace
    )


def approx_distinct_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts for every shared policy column and flag differences beyond the tolerance."""
    return estimates.approx_distinct_diff(
        insurer.load_policies(spark, data_dir, ignore=[]), tolerance=0.1
    )


def approx_quantile_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare approximate premium percentiles per currency to detect scaling and sign errors."""
    return estimates.approx_quantile_diff(
        insurer.load_policies(spark, data_dir), "premium", by=["currency"]
    )


def column_map_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest column mappings between the two holder tables based only on value similarity."""
    return estimates.column_map_suggestions(
        *insurer.read_raw_tables(spark, data_dir, "holder"), min_similarity=0.2
    )
