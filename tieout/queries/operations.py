"""Multi-step migration jobs: full reconciliation, file validation, repairs, sign-off and reports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tieout.jobs import (
    coverage,
    cutover,
    drilldown,
    exports,
    register,
    repair,
    signoff,
    suite,
    typed_load,
    waivers,
)
from tieout.plans.concurrency import run_concurrently
from tieout.plans.reshaping import union_by_name
from tieout.queries import insurer
from tieout.queries import sql_parts as sql
from tieout.sources.catalog import CatalogTable
from tieout.sources.workspace import Workspace

_MIGRATED_TABLES = {
    "policy": {"ignore": insurer.RECODED_COLUMNS},
    "posting": {},
    "holder": {
        "right_map": {
            "holderid": "holder_id",
            "firstname": "given_name",
            "surname": "family_name",
        }
    },
    "claim": {"ignore": ["extras", "loss_date", "paid"]},
}


def reconcile_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all migrated and legacy tables in one restartable run, returning a verdict per pair."""
    pairs = [
        suite.PairSpec(
            name,
            insurer.table(data_dir, f"{name}_new"),
            insurer.table(data_dir, f"{name}_old"),
            options,
        )
        for name, options in _MIGRATED_TABLES.items()
    ]
    return suite.reconcile_all(pairs, Workspace.fresh(spark, "reconcile_all_tables"))


def _comparison_summary_sql(
    name: str, old_table: str, columns: Sequence[str], string_columns: Sequence[str]
) -> str:
    exact_columns = [column for column in columns if column not in string_columns]
    select_list = ", ".join([*exact_columns, *map(sql.text, string_columns)])
    return f"""(
        WITH l AS (SELECT {select_list} FROM {name}_new), r AS (SELECT {select_list} FROM {old_table}), {sql.UNMATCHED_ROWS_CTE}
        SELECT '{name}' AS pair_name, {len(exact_columns) + len(string_columns)} AS compared_columns,
            (SELECT count(*) FROM l) AS left_rows, (SELECT count(*) FROM r) AS right_rows,
            count(*) FILTER (src = 'left') AS left_only, count(*) FILTER (src = 'right') AS right_only,
            CASE WHEN count(*) = 0 THEN 'SAME' ELSE 'DIFF' END AS verdict
        FROM lone)"""


_HOLDER_TEXTS = ["given_name", "family_name", "email", "phone", "street"]
_CLAIM_VALUES = [
    "claim_id",
    "contract_id",
    "injured",
    "payouts",
    "perils",
    "reserve",
    "site",
]
RECONCILE_ALL_TABLES_SQL = " UNION ALL ".join(
    [
        _comparison_summary_sql(
            "policy",
            "policy_old",
            sql.POLICY_COLUMNS,
            ["currency", "product_code", "remark", "status"],
        ),
        _comparison_summary_sql(
            "posting",
            "posting_old",
            sql.POSTING_COLUMNS,
            ["currency", "doc_ref", "entry_type"],
        ),
        _comparison_summary_sql(
            "holder", sql.OLD_HOLDERS, ["holder_id"], _HOLDER_TEXTS
        ),
        _comparison_summary_sql("claim", "claim_old", _CLAIM_VALUES, ["narrative"]),
    ]
)


_IGNORED_COLUMNS = {
    "policy": ["CHANNEL_NAME"],
    "holder": [],
    "claim": ["EXTRAS", "LOSS_DATE", "PAID"],
}


def comparison_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare policies, holders and claims, and report coverage and type changes per column."""

    def compute_coverage(entity: str) -> DataFrame:
        left, right = insurer.register_external_tables(spark, data_dir, entity)
        target = CatalogTable(left.schema, f"{entity}_diff")
        coverage_df = coverage.compare_with_coverage(
            spark, left, right, target, ignore=_IGNORED_COLUMNS[entity]
        )
        return coverage_df.select(lit(entity).alias("pair_name"), "*")

    return union_by_name(
        run_concurrently(
            spark, (partial(compute_coverage, entity) for entity in _IGNORED_COLUMNS)
        )
    )


def _column_stats_sql(table: str) -> str:
    """Build SQL that returns each column's name, Spark type name and non-null count."""
    type_expr = "lower(column_type)"
    type_replacements = {
        "varchar": "string",
        "integer": "int",
        "timestamp": "timestamp_ntz",
        ", ": ",",
        " ": ":",
    }
    for duckdb_token, spark_token in type_replacements.items():
        type_expr = f"replace({type_expr}, '{duckdb_token}', '{spark_token}')"
    type_expr = rf"regexp_replace(regexp_replace({type_expr}, 'struct\((.*)\)', 'struct<\1>'), '(.*)\[\]', 'array<\1>')"
    return f"""(SELECT upper(column_name) AS COL_NM, {type_expr} AS spelled, filled FROM (DESCRIBE {table}) JOIN (
        UNPIVOT (SELECT count(COLUMNS(*)) FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE filled
    ) USING (column_name))"""


COMPARISON_COVERAGE_SQL = " UNION ALL ".join(
    f"""SELECT '{entity}' AS pair_name, COL_NM, l.spelled AS left_type, r.spelled AS right_type,
        CASE WHEN r.spelled IS NULL THEN 'left_only' WHEN l.spelled IS NULL THEN 'right_only'
            WHEN list_contains({ignored_columns}, COL_NM) THEN 'ignored' WHEN l.spelled <> r.spelled THEN 'converted'
            ELSE 'compared' END AS outcome,
        if(outcome IN ('converted', 'compared'), 0, coalesce(l.filled, 0)) AS left_unchecked,
        if(outcome IN ('converted', 'compared'), 0, coalesce(r.filled, 0)) AS right_unchecked
    FROM {_column_stats_sql(f"{entity}_new")} l FULL JOIN {_column_stats_sql(f"{entity}_old")} r USING (COL_NM)"""
    for entity, ignored_columns in _IGNORED_COLUMNS.items()
)

_CUTOVER_CLAIM_VALUES = [
    "claim_id",
    "contract_id",
    "injured",
    "perils",
    "site",
    "payouts",
]
_CUTOVER_HOLDER_VALUES = ["given_name", "family_name", "street", "city"]


def contract_cutover_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each contract's cutover readiness: its policy versions, postings, claims and holders must all match."""
    owner_key = "contract_id"
    policies = insurer.load_policies(spark, data_dir)
    claims = insurer.copies(spark, data_dir, "claim", columns=_CUTOVER_CLAIM_VALUES)
    holders = insurer.holders(
        spark, data_dir, keys=["holder_id"], columns=_CUTOVER_HOLDER_VALUES
    )
    checks = {
        "policy_diffs": cutover.count_one_sided_per_owner(policies, owner_key),
        "posting_diffs": cutover.count_surplus_per_owner(
            insurer.load_postings(spark, data_dir), owner_key
        ),
        "claim_diffs": cutover.count_one_sided_per_owner(claims, owner_key),
        "holder_diffs": cutover.count_broken_references_per_owner(
            policies, owner_key, "holder_id", holders
        ),
    }
    return cutover.check_cutover(
        checks,
        owner_key,
        CatalogTable(insurer.create_catalog_schema(spark), "contract_cutover"),
    ).verdicts


def _symmetric_difference_sql(
    row: str, left: str, right: str, set_operator: str = "EXCEPT"
) -> str:
    left_query = f"SELECT {row} FROM {left}"
    right_query = f"SELECT {row} FROM {right}"
    return f"(({left_query} {set_operator} {right_query}) UNION ALL ({right_query} {set_operator} {left_query}))"


_HOLDER_ROW = ", ".join(["holder_id", *map(sql.text, _CUTOVER_HOLDER_VALUES)])
_CONTRACT_TABLES = [
    f"{entity}_{side}"
    for entity in ("policy", "posting", "claim")
    for side in ("new", "old")
]
CONTRACT_CUTOVER_CHECK_SQL = f"""
WITH {sql.POLICY_SIDE_CTES}, {sql.UNMATCHED_ROWS_CTE},
findings AS (
    SELECT contract_id, 'policy' AS kind FROM lone
    UNION ALL SELECT contract_id, 'posting'
    FROM {_symmetric_difference_sql(sql.POSTING_SELECT_LIST, "posting_new", "posting_old", "EXCEPT ALL")}
    UNION ALL SELECT contract_id, 'claim'
    FROM {_symmetric_difference_sql(", ".join(_CUTOVER_CLAIM_VALUES), "claim_new", "claim_old")}
    UNION ALL SELECT contract_id, 'holder'
    FROM (SELECT contract_id, holder_id FROM l UNION SELECT contract_id, holder_id FROM r)
    SEMI JOIN {_symmetric_difference_sql(_HOLDER_ROW, "holder_new", sql.OLD_HOLDERS)} USING (holder_id)
    {" ".join(f"UNION ALL SELECT contract_id, NULL FROM {table}" for table in _CONTRACT_TABLES)})
SELECT contract_id, count(*) FILTER (kind = 'policy') AS policy_diffs,
    count(*) FILTER (kind = 'posting') AS posting_diffs, count(*) FILTER (kind = 'claim') AS claim_diffs,
    count(*) FILTER (kind = 'holder') AS holder_diffs, count(kind) = 0 AS ready
FROM findings WHERE contract_id IS NOT NULL GROUP BY contract_id
"""


def diff_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched policy rows and return the cell-level differences for each changed version."""
    workspace = Workspace.fresh(spark, "diff_drilldown")
    return drilldown.drill_down(
        insurer.load_policies(spark, data_dir), insurer.POLICY_KEY, workspace
    ).cells


_LONE_PAIRS = "(FROM lone WHERE src = 'left') n JOIN (FROM lone WHERE src = 'right') o USING (version_id, contract_id)"
DIFF_DRILLDOWN_SQL = f"""
WITH {sql.POLICY_SIDE_CTES}, {sql.UNMATCHED_ROWS_CTE}, {sql.cells(_LONE_PAIRS, "version_id, contract_id", sql.POLICY_VALUE_COLUMNS)}
SELECT * EXCLUDE (COMP) FROM cells WHERE COMP = 'DIFF'
"""


def export_file_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the legacy ledger's text export, quarantine malformed lines, and compare the rest with the new ledger."""
    ledger_df = insurer.read(spark, data_dir, "posting_new")
    lines_df = insurer.read(spark, data_dir, "posting_export")
    return exports.compare_with_export(
        ledger_df,
        lines_df,
        insurer.LEDGER_EXPORT,
        Workspace.fresh(spark, "export_file_diff"),
    )


_FIELDS = "[trim(field, ' ') FOR field IN string_split(raw_line, ';')]"
EXPORT_FILE_DIFF_SQL = rf"""
WITH l AS (SELECT {sql.POSTING_SELECT_LIST} FROM posting_new),
r AS (
    SELECT TRY_CAST(replace(f[5], ',', '.') AS DECIMAL(12, 2)), CAST(try_strptime(f[3], '%d.%m.%Y') AS DATE) AS day,
        TRY_CAST(f[2] AS BIGINT), nullif(f[6], ''), nullif(f[7], ''), nullif(f[4], '')
    FROM (SELECT {_FIELDS} AS f FROM posting_export)
    WHERE len(f) = 7 AND f[1] = 'D' AND regexp_full_match(f[2], '\d{{0,18}}')
        AND (f[3] = '' OR regexp_full_match(f[3], '\d\d\.\d\d\.\d{{4}}') AND year(day) > 0)
        AND regexp_full_match(f[5], '(-?\d{{1,10}},\d\d)?')),
{sql.UNMATCHED_ROWS_CTE}
SELECT * FROM lone
"""


def export_trailer_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each ledger export file against the record count and control total in its trailer."""
    lines_df = insurer.read(spark, data_dir, "posting_export")
    return exports.check_deliveries(
        lines_df, insurer.LEDGER_EXPORT, Workspace.fresh(spark, "export_trailer_check")
    )


def _parse_amount_sql(field: str) -> str:
    return rf"""CASE WHEN regexp_full_match({field}, '-?\d{{1,15}},\d\d')
        THEN TRY_CAST(replace({field}, ',', '.') AS DECIMAL(22, 2)) END"""


EXPORT_TRAILER_CHECK_SQL = rf"""
WITH lines AS (SELECT file_name, raw_line[:2] AS tag, {_FIELDS} AS f FROM (SELECT DISTINCT * FROM posting_export)),
files AS (
    SELECT file_name, count(*) FILTER (tag = 'D;') AS detail_lines,
        CAST(coalesce(sum({_parse_amount_sql("f[5]")}) FILTER (tag = 'D;'), 0) AS DECIMAL(22, 2)) AS detail_total,
        count(*) FILTER (tag = 'T;') AS trailers, any_value(f) FILTER (tag = 'T;') AS t
    FROM lines GROUP BY file_name),
judged AS (
    SELECT *, trailers = 1 AND len(t) = 3 AND regexp_full_match(t[2], '\d{{1,18}}')
        AND {_parse_amount_sql("t[3]")} IS NOT NULL AS usable
    FROM files)
SELECT file_name, detail_lines, detail_total,
    CASE WHEN usable THEN TRY_CAST(t[2] AS BIGINT) END AS declared_lines,
    CASE WHEN usable THEN {_parse_amount_sql("t[3]")} END AS declared_total,
    CASE WHEN declared_lines IS NULL THEN 'no_trailer' WHEN declared_lines <> detail_lines THEN 'count_differs'
        WHEN declared_total <> detail_total THEN 'total_differs' ELSE 'ok' END AS outcome
FROM judged
"""


def typed_load_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the legacy holders' untyped birth date, bonus class and consent with the typed new columns."""
    pair = insurer.holders(spark, data_dir, keys=["holder_id"])
    return typed_load.typed_load_diff(
        pair, insurer.HOLDER_FORMATS, Workspace.fresh(spark, "typed_load_diff")
    )


TYPED_LOAD_DIFF_SQL = rf"""
WITH {sql.cells(sql.HOLDER_PAIRS, "holder_id", list(insurer.HOLDER_FORMATS))},
readings AS (
    SELECT * EXCLUDE (COMP), trim(VAL_2, ' ') AS t, CASE
        WHEN COL_NM = 'CONSENT' THEN CASE t WHEN 'Y' THEN 'true' WHEN 'N' THEN 'false' END
        WHEN COL_NM = 'BONUS_CLASS'
            THEN CASE WHEN regexp_full_match(t, '\d{{1,9}}') THEN TRY_CAST(t AS INT)::VARCHAR END
        WHEN contains(t, '0000') THEN NULL
        WHEN regexp_full_match(t, '\d{{4}}-\d\d-\d\d|\d\d\.\d\d\.\d{{4}}')
            THEN try_strptime(t, ['%Y-%m-%d', '%d.%m.%Y'])::DATE::VARCHAR
    END AS reading
    FROM cells)
SELECT holder_id, COL_NM, VAL_1, VAL_2, CASE WHEN t <> '' AND reading IS NULL THEN 'INVALID' ELSE 'DIFF' END AS COMP
FROM readings WHERE COMP = 'INVALID' OR VAL_1 IS DISTINCT FROM reading
"""

_REPAIRED = ["premium", "status", "valid_from", "valid_to"]


def repair_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the new policy table with premium, status and validity dates repaired from the legacy table."""
    pair = insurer.load_keyed_policies(spark, data_dir, columns=_REPAIRED)
    repaired_df = repair.repair_copy(
        pair, Workspace.fresh(spark, "repair_merge")
    ).repaired
    return repaired_df.select(*insurer.POLICY_KEY, *_REPAIRED, "load_batch", "outcome")


REPAIR_MERGE_SQL = f"""
WITH variants AS (
    SELECT DISTINCT version_id, contract_id, premium, trim(status, ' ') AS status, valid_from, valid_to
    FROM policy_old WHERE version_id IS NOT NULL AND contract_id IS NOT NULL),
usable AS (SELECT * FROM variants QUALIFY count(*) OVER (PARTITION BY version_id, contract_id) = 1),
judged AS (
    SELECT n, o, o.version_id IS NOT NULL AND ({" OR ".join(map(sql.differs, _REPAIRED))}) AS updated
    FROM policy_new n LEFT JOIN usable o ON n.version_id = o.version_id AND n.contract_id = o.contract_id
    WHERE n.version_id IS NULL OR n.contract_id IS NULL
        OR EXISTS (FROM variants v WHERE v.version_id = n.version_id AND v.contract_id = n.contract_id))
SELECT n.version_id, n.contract_id, {", ".join(f"if(updated, o.{c}, n.{c}) AS {c}" for c in _REPAIRED)},
    n.load_batch, if(updated, 'updated', 'kept') AS outcome
FROM judged
UNION ALL SELECT *, NULL, 'inserted' FROM usable ANTI JOIN policy_new USING (version_id, contract_id)
"""


def incremental_rediff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record mismatched policy versions, apply the change feed, and classify mismatches as new, open or resolved."""
    feed = insurer.policy_feed(insurer.read(spark, data_dir, "policy_feed"))
    pair = insurer.load_policies(spark, data_dir, keys=feed.key, columns=feed.values)
    return register.update_register(
        pair, feed, Workspace.fresh(spark, "incremental_rediff")
    )


def _mismatched_keys_sql(state_table: str) -> str:
    return f"""(SELECT DISTINCT version_id FROM {state_table} WHERE version_id IS NOT NULL
        GROUP BY version_id, trim(status, ' '), premium HAVING count(DISTINCT origin) = 1)"""


INCREMENTAL_REDIFF_SQL = f"""
WITH copied AS (
    SELECT 'new' AS origin, version_id, status, premium FROM policy_new
    UNION ALL SELECT 'old', version_id, status, premium FROM policy_old),
deciding AS (
    SELECT * FROM policy_feed WHERE origin IN ('new', 'old') AND op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY origin, version_id ORDER BY event_time DESC, event_id DESC) = 1),
changed AS (
    SELECT * FROM copied ANTI JOIN deciding USING (origin, version_id)
    UNION ALL SELECT origin, version_id, status, premium FROM deciding WHERE op = 'upsert')
SELECT version_id,
    CASE WHEN a.version_id IS NULL THEN 'new' WHEN b.version_id IS NULL THEN 'resolved' ELSE 'open' END AS outcome,
    version_id IN (SELECT version_id FROM deciding) AS touched
FROM {_mismatched_keys_sql("copied")} a FULL JOIN {_mismatched_keys_sql("changed")} b USING (version_id)
"""


def monthly_signoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledger by month and publish only the months within a 1% tolerance."""
    workspace = Workspace.fresh(spark, "monthly_signoff")
    return signoff.sign_off_months(
        insurer.load_postings(spark, data_dir),
        "booked_on",
        workspace,
        tolerance_percent=1,
    )


MONTHLY_SIGNOFF_SQL = f"""
WITH {sql.POSTING_SIDE_CTES}, {sql.UNION_SIDES_CTE},
tally AS (SELECT * EXCLUDE (is_left), {sql.SIDE_COUNTS} FROM stacked GROUP BY ALL),
months AS (
    SELECT date_trunc('month', booked_on)::DATE AS month_start, sum(t.left_rows)::BIGINT AS left_rows,
        sum(t.right_rows)::BIGINT AS right_rows, count(*) FILTER (t.left_rows = 0 OR t.right_rows = 0) AS diff_rows
    FROM tally t GROUP BY 1)
SELECT *, month_start IS NOT NULL AND 100 * greatest(diff_rows, abs(left_rows - right_rows)) <= right_rows AS passed,
    if(passed, left_rows, 0) AS published_rows
FROM months
"""


def open_diffs_after_waivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mismatched policy versions that remain open after excluding waived differences."""
    pair = insurer.load_keyed_policies(spark, data_dir)
    reviews_df = insurer.read(spark, data_dir, "diff_reviews")
    return waivers.open_diffs_after_waivers(
        pair, reviews_df, Workspace.fresh(spark, "open_diffs_after_waivers")
    )


OPEN_DIFFS_AFTER_WAIVERS_SQL = f"""
WITH {sql.policy_cells(sql.POLICY_VALUE_COLUMNS)},
differing AS (
    SELECT version_id, contract_id, string_agg(DISTINCT COL_NM, ', ' ORDER BY COL_NM) AS diff_columns
    FROM cells WHERE COMP = 'DIFF' GROUP BY ALL),
standing AS (
    SELECT * FROM diff_reviews WHERE verdict IN ('defect', 'benign')
    QUALIFY row_number() OVER (PARTITION BY version_id, contract_id ORDER BY reviewed_at DESC, review_id DESC) = 1)
SELECT version_id, contract_id, diff_columns, review_id, coalesce(verdict, 'unreviewed') AS outcome
FROM differing LEFT JOIN standing USING (version_id, contract_id) WHERE verdict IS DISTINCT FROM 'benign'
"""

_EXPORTED = ["premium", "product_code", "remark", "status", "valid_to"]


def diff_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cell-level policy differences to CSV, partitioned by column name, and read them back."""
    pair = insurer.load_keyed_policies(spark, data_dir, columns=_EXPORTED)
    return exports.export_diff_report(
        pair, Workspace.fresh(spark, "diff_report_export")
    )


DIFF_REPORT_EXPORT_SQL = f"WITH {sql.policy_cells(_EXPORTED)} SELECT * EXCLUDE (COMP) FROM cells WHERE COMP = 'DIFF'"
