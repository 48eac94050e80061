"""The main comparisons: row-level table diffs, cell-level diffs of a single record, and keyed diffs of all records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.jobs import compare
from tieout.operators import cells, rows, summaries
from tieout.plans.alignment import align
from tieout.queries import insurer
from tieout.queries import sql_parts as sql
from tieout.sources.catalog import CatalogTable


def table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct policy rows found in only one table, tagged by side and sorted by contract and version."""
    left, right = insurer.register_external_tables(spark, data_dir, "policy")
    return compare.compare_tables(
        spark,
        left,
        right,
        ignore=["CHANNEL_NAME", "no_such_column"],
        order_by=["contract_id", "version_id"],
    ).differences


TABLE_DIFF_SQL = f"""
WITH {sql.POLICY_SIDE_CTES}, {sql.UNMATCHED_ROWS_CTE}
SELECT * FROM lone ORDER BY contract_id NULLS FIRST, version_id NULLS FIRST, src
"""


def table_diff_mapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched policyholders using a column mapping and custom side labels, output names and sort order."""
    return compare.compare_tables(
        spark,
        insurer.table(data_dir, "holder_new"),
        insurer.table(data_dir, "holder_old"),
        right_map={
            "HOLDERID": "holder_id",
            "FIRSTNAME": "given_name",
            "SURNAME": "family_name",
            "TOWN": "city",
            "TAXNO": "tax_no",
        },
        ignore=["tax_no", "phone"],
        labels=("new", "old"),
        rename={"family_name": "last_name"},
        order_by=["holder_id desc"],
    ).differences


_PERSON = """trim(city, ' ') AS city, trim(email, ' ') AS email, trim(family_name, ' ') AS last_name,
    trim(given_name, ' ') AS given_name, holder_id, trim(street, ' ') AS street"""
TABLE_DIFF_MAPPED_SQL = f"""
WITH l AS (SELECT {_PERSON} FROM holder_new), r AS (SELECT {_PERSON} FROM {sql.OLD_HOLDERS}), {sql.UNMATCHED_ROWS_CTE}
SELECT * REPLACE (CASE src WHEN 'left' THEN 'new' ELSE 'old' END AS src)
FROM lone ORDER BY holder_id DESC NULLS LAST, src
"""


def table_diff_mixed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff claim tables with nested columns, doubles and mismatched types, widening the narrower types."""
    return rows.table_diff(
        insurer.copies(spark, data_dir, "claim", ignore=["extras", "narrative"])
    )


_CLAIM = """claim_id, contract_id, CAST(injured AS BIGINT) AS injured, CAST(loss_date AS TIMESTAMP) AS loss_date,
    CAST(paid AS DOUBLE) + 0 AS paid, payouts, perils, reserve + 0 AS reserve, site"""
TABLE_DIFF_MIXED_TYPES_SQL = f"""
WITH l AS (SELECT {_CLAIM} FROM claim_new), r AS (SELECT {_CLAIM} FROM claim_old), {sql.UNMATCHED_ROWS_CTE}
SELECT * FROM lone
"""


def sparse_table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched claim narratives without shuffling the long strings common to both sides."""
    pair = insurer.copies(spark, data_dir, "claim", columns=["claim_id", "narrative"])
    return rows.table_diff(summaries.drop_equal_rows(pair))


_NARRATIVE = "claim_id, trim(narrative, ' ') AS narrative"
SPARSE_TABLE_DIFF_SQL = f"""
WITH l AS (SELECT {_NARRATIVE} FROM claim_new), r AS (SELECT {_NARRATIVE} FROM claim_old), {sql.UNMATCHED_ROWS_CTE}
SELECT * FROM lone
"""


def record_diff_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a side-by-side diff of one policy version, with a comparison status per column."""
    left, right = insurer.register_external_tables(spark, data_dir, "policy")
    selector = {"VERSION_ID": 100000001, "CONTRACT_ID": 500000001}
    return compare.compare_record_wide(
        spark,
        left,
        right,
        selector,
        ignore=insurer.RECODED_COLUMNS,
        work_schema=left.schema,
    ).rows


_FIRST_VERSION = "version_id = 100000001 AND contract_id = 500000001"
RECORD_DIFF_WIDE_SQL = f"SELECT {sql.wide(sql.POLICY_COLUMNS)} FROM {sql.POLICY_PAIRS} WHERE {_FIRST_VERSION}"


def record_diff_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a diff of one policy version, with one row per column, including the renamed editor column."""
    left, right = insurer.register_external_tables(spark, data_dir, "policy")
    selector = {"version_id": 100000001, "contract_id": 500000001}
    return compare.compare_record_long(
        spark,
        left,
        right,
        selector,
        right_map=insurer.EDITOR_MAP,
        ignore=insurer.RECODED_COLUMNS,
        work_schema=left.schema,
    ).rows


RECORD_DIFF_LONG_SQL = f"""
WITH {sql.policy_cells([*sql.POLICY_COLUMNS, "editor_login"])}
SELECT COL_NM, VAL_1, VAL_2, COMP FROM cells WHERE {_FIRST_VERSION}
"""


def record_diff_null_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare selected columns side by side for a policy version with a null contract ID."""
    selected_columns = ["STATUS", "premium", "remark", "Valid_To", "status"]
    pair = insurer.load_policies(
        spark, data_dir, columns=selected_columns, ignore=["REMARK"]
    )
    return cells.record_diff_wide(pair, {"version_id": 100000002, "contract_id": None})


RECORD_DIFF_NULL_KEY_SQL = f"""
SELECT {sql.wide(["status", "premium", "valid_to"])}
FROM policy_new n JOIN policy_old o USING (version_id)
WHERE version_id = 100000002 AND n.contract_id IS NULL AND o.contract_id IS NULL
"""


def record_diff_mapped_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff one policyholder selected by a key named differently on each side, skipping missing columns."""
    pair = insurer.copies(
        spark,
        data_dir,
        "holder",
        left_map={"holder_id": "person_id"},
        right_map={
            "HOLDERID": "person_id",
            "FIRSTNAME": "given_name",
            "SURNAME": "family_name",
            "TOWN": "city",
        },
        columns=[
            "person_id",
            "family_name",
            "given_name",
            "city",
            "street",
            "tax_no",
            "nickname",
        ],
        on_missing="warn",
    )
    return cells.record_diff_long(pair, {"PERSON_ID": 700000001})


_PERSON_LABELS = {
    "holder_id": "PERSON_ID",
    **{c: c.upper() for c in ("family_name", "given_name", "city", "street")},
}
RECORD_DIFF_MAPPED_KEY_SQL = f"""
WITH {sql.cells(sql.HOLDER_PAIRS, "holder_id", _PERSON_LABELS)}
SELECT COL_NM, VAL_1, VAL_2, COMP FROM cells WHERE holder_id = 700000001
"""


def keyed_diff_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a side-by-side diff of all matched policy versions, with a comparison status per column."""
    target = CatalogTable(insurer.create_catalog_schema(spark), "policy_diff_wide")
    return compare.store_keyed_diff_wide(
        insurer.load_keyed_policies(spark, data_dir), target
    ).rows


KEYED_DIFF_WIDE_SQL = f"SELECT version_id, contract_id, {sql.wide(sql.POLICY_VALUE_COLUMNS)} FROM {sql.POLICY_PAIRS}"


def keyed_diff_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a long-format diff of all matched policy versions, including the renamed editor column."""
    pair = insurer.load_keyed_policies(spark, data_dir, right_map=insurer.EDITOR_MAP)
    return compare.store_keyed_diff_long(
        pair, CatalogTable(insurer.create_catalog_schema(spark), "policy_diff_long")
    ).rows


KEYED_DIFF_LONG_SQL = f"WITH {sql.policy_cells([*sql.POLICY_VALUE_COLUMNS, 'editor_login'])} SELECT * FROM cells"


def keyed_diff_text_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff policyholders using the raw tax number as the join key, in case their IDs have changed."""
    pair = insurer.holders(
        spark, data_dir, keys=["tax_no"], columns=["holder_id", "family_name", "city"]
    )
    return cells.keyed_diff_wide(pair)


KEYED_DIFF_TEXT_KEY_SQL = f"""
SELECT tax_no, {sql.wide(["holder_id", "family_name", "city"])}
FROM holder_new n JOIN {sql.OLD_HOLDERS} o USING (tax_no)
"""


def reconcile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the policy comparison in one row: row counts, diff count and unmatched columns."""
    return rows.reconcile_report(
        align(
            *insurer.read_raw_tables(spark, data_dir, "policy"),
            ignore=insurer.RECODED_COLUMNS,
        )
    )


RECONCILE_REPORT_SQL = f"""
WITH {sql.POLICY_SIDE_CTES}, {sql.UNMATCHED_ROWS_CTE},
new_names AS (SELECT upper(column_name) AS name FROM (DESCRIBE policy_new)),
old_names AS (SELECT upper(column_name) AS name FROM (DESCRIBE policy_old))
SELECT (SELECT count(*) FROM l) AS left_rows, (SELECT count(*) FROM r) AS right_rows,
    (SELECT count(*) FROM lone) AS diff_rows,
    (SELECT coalesce(string_agg(name, ', ' ORDER BY name), '') FROM new_names ANTI JOIN old_names USING (name))
        AS left_only_columns,
    (SELECT coalesce(string_agg(name, ', ' ORDER BY name), '') FROM old_names ANTI JOIN new_names USING (name))
        AS right_only_columns
"""


def multiset_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing or duplicated ledger entries with their occurrence count on each side."""
    return rows.multiset_diff(insurer.load_postings(spark, data_dir))


MULTISET_DIFF_SQL = f"""
WITH {sql.POSTING_SIDE_CTES}, {sql.UNION_SIDES_CTE}
SELECT * EXCLUDE (is_left), count(*) FILTER (is_left) AS left_count, count(*) FILTER (NOT is_left) AS right_count
FROM stacked GROUP BY ALL HAVING left_count <> right_count
"""
