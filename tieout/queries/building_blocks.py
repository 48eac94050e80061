"""Queries that demonstrate each step of the main comparisons in isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.functions import values
from tieout.jobs import compare
from tieout.operators import cells, rows
from tieout.plans.alignment import TablePair
from tieout.queries import insurer
from tieout.queries import sql_parts as sql
from tieout.sources.catalog import CatalogTable

_PERSON_COLUMNS = ["given_name", "family_name", "city"]
_POSTING_DIFF = f"WITH {sql.POSTING_SIDE_CTES}, {sql.UNMATCHED_ROWS_CTE}"


def _union_raw_sides(pair: TablePair) -> DataFrame:
    return rows.union_sides(pair, trim=False)


def _tagged_sql(columns: str, left: str, right: str, condition: str = "true") -> str:
    return f"""
        SELECT 'left' AS src, {columns} FROM {left} WHERE {condition}
        UNION ALL SELECT 'right', {columns} FROM {right} WHERE {condition}"""


def _one_sided_sql(columns: str, left: str, right: str) -> str:
    return f"""
        WITH l AS (SELECT {columns} FROM {left}), r AS (SELECT {columns} FROM {right}), {sql.UNMATCHED_ROWS_CTE}
        SELECT * FROM lone"""


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the migrated policy table from the catalog by schema and name."""
    table = CatalogTable(insurer.create_catalog_schema(spark), "policy_new")
    table.attach(spark, insurer.table(data_dir, table.name))
    return table.read(spark)


SCAN_TABLE_SQL = "SELECT * FROM policy_new"


def sink_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw EUR ledger entries to one snapshot table per side and read them back."""
    pair = insurer.load_postings(
        spark, data_dir, columns=["contract_id", "entry_type", "amount"]
    )
    schema = insurer.create_catalog_schema(spark)
    targets = CatalogTable(schema, "posting_new_src_t1"), CatalogTable(
        schema, "posting_old_src_t2"
    )
    left, right = compare.save_snapshots(
        pair.record({"currency": "EUR"}), targets, replace=False
    )
    return rows.tag_source(left.rows, "left").union(
        rows.tag_source(right.rows, "right")
    )


SINK_SNAPSHOT_SQL = _tagged_sql(
    "contract_id, entry_type, amount", "posting_new", "posting_old", "currency = 'EUR'"
)


def sink_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite an earlier amount-only diff table with the unmatched ledger entries and read them back."""
    target = CatalogTable(insurer.create_catalog_schema(spark), "posting_diff")
    compare.save_diff(
        rows.table_diff(insurer.load_postings(spark, data_dir, columns=["amount"])),
        target,
        replace=False,
    )
    return compare.save_diff(
        rows.table_diff(insurer.load_postings(spark, data_dir)), target, replace=True
    ).rows


SINK_REPLACE_SQL = f"{_POSTING_DIFF} SELECT * FROM lone"


def sink_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write unmatched ledger entries to a table that must not already exist and read them back."""
    target = CatalogTable(insurer.create_catalog_schema(spark), "posting_diff")
    return compare.save_diff(
        rows.table_diff(insurer.load_postings(spark, data_dir)), target, replace=False
    ).rows


SINK_CREATE_SQL = f"{_POSTING_DIFF} SELECT * FROM lone"


def align_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both policy tables on their shared columns, aligned by name in a common order."""
    return _union_raw_sides(insurer.load_policies(spark, data_dir, ignore=[]))


ALIGN_COLUMNS_SQL = _tagged_sql(
    ", ".join(["channel_name", *sql.POLICY_COLUMNS]), "policy_new", "policy_old"
)


def ignore_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched ledger entries, ignoring the booking date and document reference."""
    return rows.table_diff(
        insurer.load_postings(
            spark, data_dir, ignore=["BOOKED_ON", "Doc_Ref", "no_such_column"]
        )
    )


IGNORE_COLUMNS_SQL = _one_sided_sql(
    "amount, contract_id, trim(currency, ' ') AS currency, trim(entry_type, ' ') AS entry_type",
    "posting_new",
    "posting_old",
)


def select_columns_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the policy tables on a list of required columns, preserving the given column order."""
    return rows.table_diff(
        insurer.load_policies(
            spark, data_dir, columns=["VERSION_ID", "status", "Premium"]
        )
    )


SELECT_COLUMNS_STRICT_SQL = _one_sided_sql(
    "version_id, trim(status, ' ') AS status, premium", "policy_new", "policy_old"
)


def select_columns_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the policyholder tables on a list of columns, skipping missing columns with a warning."""
    pair = insurer.holders(
        spark, data_dir, columns=["holder_id", "nickname", "city"], on_missing="warn"
    )
    return rows.table_diff(pair)


SELECT_COLUMNS_LENIENT_SQL = _one_sided_sql(
    "holder_id, trim(city, ' ') AS city", "holder_new", sql.OLD_HOLDERS
)


def rename_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched ledger entries, renaming two columns after matching."""
    output_names = {"DOC_REF": "document", "booked_on": "booking_day"}
    return rows.table_diff(insurer.load_postings(spark, data_dir), rename=output_names)


RENAME_OUTPUT_SQL = f"""{_POSTING_DIFF}
SELECT src, amount, booked_on AS booking_day, contract_id, currency, doc_ref AS document, entry_type FROM lone
"""


def map_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both policyholder tables, mapping legacy columns to the migrated names before alignment."""
    return _union_raw_sides(
        insurer.holders(spark, data_dir, columns=["holder_id", *_PERSON_COLUMNS])
    )


MAP_COLUMNS_SQL = _tagged_sql(
    "holder_id, given_name, family_name, city", "holder_new", sql.OLD_HOLDERS
)


def filter_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter both policy tables to rows whose raw product code and currency match a selector."""
    pair = insurer.load_policies(spark, data_dir, columns=["version_id", "premium"])
    return _union_raw_sides(pair.record({"PRODUCT_CODE": "MOTOR", "currency": "EUR"}))


FILTER_BY_KEY_SQL = _tagged_sql(
    "product_code, currency, version_id, premium",
    "policy_new",
    "policy_old",
    "product_code = 'MOTOR' AND currency = 'EUR'",
)


def filter_null_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter both ledgers to entries with no document reference, using a null selector value."""
    return _union_raw_sides(
        insurer.load_postings(
            spark, data_dir, columns=["contract_id", "amount"]
        ).record({"doc_ref": None})
    )


FILTER_NULL_KEY_SQL = _tagged_sql(
    "doc_ref, contract_id, amount", "posting_new", "posting_old", "doc_ref IS NULL"
)


def filter_mapped_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return policyholders with no tax number, filtering on a column named differently on each side."""
    return _union_raw_sides(
        insurer.holders(spark, data_dir, columns=["holder_id", "family_name"]).record(
            {"TAX_NO": None}
        )
    )


FILTER_MAPPED_KEY_SQL = _tagged_sql(
    "tax_no, holder_id, family_name", "holder_new", sql.OLD_HOLDERS, "tax_no IS NULL"
)


def tag_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepend a source label column to the migrated ledger."""
    return rows.tag_source(insurer.read(spark, data_dir, "posting_new"), "new")


TAG_SOURCE_SQL = "SELECT 'new' AS src, * FROM posting_new"


def side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values of matched claims side by side, preserving their original types."""
    return cells.side_by_side(
        insurer.load_keyed_claims(
            spark, data_dir, columns=["loss_date", "injured", "paid"]
        )
    )


SIDE_BY_SIDE_SQL = f"""
SELECT claim_id, n.loss_date AS loss_date_t1, o.loss_date AS loss_date_t2, n.injured AS injured_t1,
    o.injured AS injured_t2, n.paid AS paid_t1, o.paid AS paid_t2
FROM {sql.CLAIM_PAIRS}
"""


def join_on_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the policy tables on their composite key and return the premium from each side."""
    return cells.side_by_side(
        insurer.load_keyed_policies(spark, data_dir, columns=["premium"])
    )


JOIN_ON_KEYS_SQL = f"""
SELECT version_id, contract_id, n.premium AS premium_t1, o.premium AS premium_t2 FROM {sql.POLICY_PAIRS}
"""


def join_on_mapped_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join policyholders on a key named differently on each side and return both cities."""
    return cells.side_by_side(
        insurer.holders(spark, data_dir, keys=["holder_id"], columns=["city"])
    )


JOIN_ON_MAPPED_KEYS_SQL = (
    f"SELECT holder_id, n.city AS city_t1, o.city AS city_t2 FROM {sql.HOLDER_PAIRS}"
)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each policy table, including duplicates."""
    return rows.row_counts(insurer.load_policies(spark, data_dir))


ROW_COUNTS_SQL = _tagged_sql("count(*) AS row_count", "policy_new", "policy_old")


def diff_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unmatched ledger entries; a changed entry counts once per side."""
    return rows.diff_count(rows.table_diff(insurer.load_postings(spark, data_dir)))


DIFF_COUNT_SQL = f"{_POSTING_DIFF} SELECT count(*) AS diff_rows FROM lone"


def order_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched ledger entries sorted by booking date descending, then by contract and side."""
    return rows.table_diff(
        insurer.load_postings(spark, data_dir),
        order_by=["booked_on desc", "contract_id"],
    )


ORDER_DIFF_SQL = f"{_POSTING_DIFF} SELECT * FROM lone ORDER BY booked_on DESC NULLS LAST, contract_id NULLS FIRST, src"


def left_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct migrated ledger entries that are missing from the legacy ledger."""
    return rows.left_only(insurer.load_postings(spark, data_dir))


LEFT_ONLY_SQL = f"WITH {sql.POSTING_SIDE_CTES} SELECT * FROM l EXCEPT SELECT * FROM r"


def right_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct legacy ledger entries that are missing from the migrated ledger."""
    return rows.right_only(insurer.load_postings(spark, data_dir))


RIGHT_ONLY_SQL = f"WITH {sql.POSTING_SIDE_CTES} SELECT * FROM r EXCEPT SELECT * FROM l"


def union_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both ledgers, trimming strings and tagging each row with its side."""
    return rows.union_sides(insurer.load_postings(spark, data_dir))


UNION_SIDES_SQL = _tagged_sql(sql.POSTING_SELECT_LIST, "posting_new", "posting_old")


def unpivot_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the name and city columns of matched policyholders into one row per column."""
    return cells.keyed_diff_long(
        insurer.holders(spark, data_dir, keys=["holder_id"], columns=_PERSON_COLUMNS)
    )


UNPIVOT_COLUMNS_SQL = f"WITH {sql.cells(sql.HOLDER_PAIRS, 'holder_id', _PERSON_COLUMNS)} SELECT * FROM cells"


def trim_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim every string column of the legacy ledger."""
    return values.trim_strings(insurer.read(spark, data_dir, "posting_old"))


TRIM_STRINGS_SQL = f"""
WITH {sql.POSTING_SIDE_CTES} SELECT contract_id, booked_on, entry_type, amount, currency, doc_ref FROM r
"""

_JUDGED = ["status", "premium", "valid_to", "remark"]


def compare_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the keys and comparison statuses for nullable strings, amounts and dates of matched policy versions."""
    wide_diff = cells.keyed_diff_wide(
        insurer.load_keyed_policies(spark, data_dir, columns=_JUDGED)
    )
    return wide_diff.select(
        *insurer.POLICY_KEY, *(f"{name.upper()}_cmp" for name in _JUDGED)
    )


COMPARE_VALUES_SQL = f"""
SELECT version_id, contract_id, {", ".join(f"{sql.comparison_status(name)} AS {name.upper()}_cmp" for name in _JUDGED)}
FROM {sql.POLICY_PAIRS}
"""

_RENDERED = ["premium", "valid_to", "modified_at"]


def render_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the amounts, dates and timestamps of matched policy versions as strings."""
    return cells.keyed_diff_long(
        insurer.load_keyed_policies(spark, data_dir, columns=_RENDERED)
    ).drop("COMP")


RENDER_VALUES_SQL = (
    f"WITH {sql.policy_cells(_RENDERED)} SELECT * EXCLUDE (COMP) FROM cells"
)
