"""Shared CTEs and SQL fragments for the DuckDB queries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

POLICY_VALUE_COLUMNS = (
    "currency",
    "holder_id",
    "modified_at",
    "premium",
    "prev_version_id",
    "product_code",
    "remark",
    "status",
    "valid_from",
    "valid_to",
)
POLICY_COLUMNS = ("contract_id", *POLICY_VALUE_COLUMNS, "version_id")
POSTING_COLUMNS = (
    "amount",
    "booked_on",
    "contract_id",
    "currency",
    "doc_ref",
    "entry_type",
)

_POLICY_SELECT_LIST = """contract_id, trim(currency, ' ') AS currency, holder_id, modified_at, premium, prev_version_id,
    trim(product_code, ' ') AS product_code, trim(remark, ' ') AS remark, trim(status, ' ') AS status,
    valid_from, valid_to, version_id"""
POSTING_SELECT_LIST = """amount, booked_on, contract_id, trim(currency, ' ') AS currency, trim(doc_ref, ' ') AS doc_ref,
    trim(entry_type, ' ') AS entry_type"""

# CTEs for the left (``l``) and right (``r``) tables, with string columns trimmed.
POLICY_SIDE_CTES = f"l AS (SELECT {_POLICY_SELECT_LIST} FROM policy_new), r AS (SELECT {_POLICY_SELECT_LIST} FROM policy_old)"
POSTING_SIDE_CTES = f"l AS (SELECT {POSTING_SELECT_LIST} FROM posting_new), r AS (SELECT {POSTING_SELECT_LIST} FROM posting_old)"

UNION_SIDES_CTE = (
    "stacked AS (SELECT true AS is_left, * FROM l UNION ALL SELECT false, * FROM r)"
)
SIDE_COUNTS = "count(*) FILTER (is_left) AS left_rows, count(*) FILTER (NOT is_left) AS right_rows"
UNMATCHED_ROWS_CTE = """lone AS (
    SELECT 'left' AS src, * FROM (SELECT * FROM l EXCEPT SELECT * FROM r)
    UNION ALL SELECT 'right', * FROM (SELECT * FROM r EXCEPT SELECT * FROM l))"""

# Legacy tables with columns renamed to match the migrated schema.
OLD_POLICIES = (
    "(SELECT * EXCLUDE (editorlogin), editorlogin AS editor_login FROM policy_old)"
)
OLD_HOLDERS = """(
    SELECT holderid AS holder_id, firstname AS given_name, surname AS family_name, birthdate AS birth_date,
        taxno AS tax_no, email, phone, street, town AS city, bonusclass AS bonus_class, consentflag AS consent
    FROM holder_old)"""

# New (``n``) and old (``o``) rows joined on their key columns.
POLICY_PAIRS = f"policy_new n JOIN {OLD_POLICIES} o USING (version_id, contract_id)"
HOLDER_PAIRS = f"holder_new n JOIN {OLD_HOLDERS} o USING (holder_id)"
CLAIM_PAIRS = "claim_new n JOIN claim_old o USING (claim_id)"


def text(value: str) -> str:
    return f"trim(CAST({value} AS VARCHAR), ' ')"


def differs(column: str) -> str:
    return f"({text(f'n.{column}')} IS DISTINCT FROM {text(f'o.{column}')})"


def comparison_status(column: str) -> str:
    return f"CASE WHEN {differs(column)} THEN 'DIFF' ELSE 'SAME' END"


def wide(columns: Sequence[str]) -> str:
    """Build the select list for a wide-format comparison."""
    return ", ".join(
        f"n.{c} AS {c}_t1, o.{c} AS {c}_t2, {comparison_status(c)} AS {c.upper()}_cmp"
        for c in columns
    )


def cells(
    from_clause: str, leading_columns: str, columns: Sequence[str] | Mapping[str, str]
) -> str:
    """Build the ``cells`` CTE, which unpivots joined rows to long format. Pass a mapping to override column labels."""
    column_labels = (
        columns
        if isinstance(columns, Mapping)
        else {column: column.upper() for column in columns}
    )
    selects = (
        f"""SELECT {leading_columns}, '{label}' AS COL_NM, CAST(n.{column} AS VARCHAR) AS VAL_1,
            CAST(o.{column} AS VARCHAR) AS VAL_2, {comparison_status(column)} AS COMP FROM {from_clause}"""
        for column, label in column_labels.items()
    )
    return f"cells AS ({' UNION ALL '.join(selects)})"


def policy_cells(columns: Sequence[str]) -> str:
    return cells(POLICY_PAIRS, "version_id, contract_id", columns)


def matching_names(conditions: Mapping[str, str]) -> str:
    """Build a SQL list expression of the uppercased names whose condition is true."""
    case_exprs = ", ".join(
        f"CASE WHEN {condition} THEN '{name.upper()}' END"
        for name, condition in conditions.items()
    )
    return f"[name FOR name IN [{case_exprs}] IF name IS NOT NULL]"
