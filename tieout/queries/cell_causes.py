"""Root-cause analysis of cell mismatches: text corruption, rounding, time zones, nested values and long text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.operators import causes, contents, swaps, time_shifts
from tieout.queries import insurer
from tieout.queries import sql_parts as sql

_TEXTS = ["given_name", "family_name", "city", "street", "email"]


def text_mismatch_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each name, address or email mismatch by likely cause, such as letter case or truncation."""
    return causes.text_mismatch_causes(
        insurer.holders(spark, data_dir, keys=["holder_id"], columns=_TEXTS)
    )


TEXT_MISMATCH_CAUSES_SQL = rf"""
WITH {sql.cells(sql.HOLDER_PAIRS, "holder_id", _TEXTS)}
SELECT holder_id, COL_NM, CASE
    WHEN a = '' AND b = '' THEN 'null_or_empty'
    WHEN a = '' OR b = '' THEN 'missing'
    WHEN regexp_replace(a, '[ \t\n\r\xA0]', '', 'g') = regexp_replace(b, '[ \t\n\r\xA0]', '', 'g') THEN 'white_space'
    WHEN lower(a) = lower(b) THEN 'letter_case'
    WHEN nfc_normalize(a) = nfc_normalize(b) THEN 'unicode_form'
    WHEN regexp_replace(a, '[^[:ascii:]]', '?', 'g') = regexp_replace(b, '[^[:ascii:]]', '?', 'g') THEN 'encoding'
    WHEN starts_with(a, b) OR starts_with(b, a) THEN 'truncated'
    ELSE 'other' END AS cause
FROM (SELECT *, coalesce(trim(VAL_1, ' '), '') AS a, coalesce(trim(VAL_2, ' '), '') AS b FROM cells WHERE COMP = 'DIFF')
"""


def numeric_tolerance_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim amounts whose difference exceeds both the absolute (0.005) and relative (1e-6) tolerances."""
    pair = insurer.load_keyed_claims(spark, data_dir, columns=["paid", "reserve"])
    return causes.numeric_tolerance_diff(pair, absolute=0.005, relative=0.000001)


NUMERIC_TOLERANCE_DIFF_SQL = f"""
WITH amounts AS (
    SELECT claim_id, 'PAID' AS COL_NM, n.paid::DOUBLE AS left_value, o.paid AS right_value FROM {sql.CLAIM_PAIRS}
    UNION ALL SELECT claim_id, 'RESERVE', n.reserve, o.reserve FROM {sql.CLAIM_PAIRS})
SELECT *, CASE WHEN isfinite(left_value) AND isfinite(right_value) THEN left_value - right_value END AS gap
FROM amounts
WHERE coalesce(abs(gap) > greatest(5e-3, 1e-6 * abs(right_value)), left_value IS DISTINCT FROM right_value)
"""


def timestamp_shift_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ``modified_at`` mismatches by month and cause, such as time zone shift, precision loss or actual change."""
    return time_shifts.timestamp_shift_profile(
        insurer.load_keyed_policies(spark, data_dir), "modified_at"
    )


TIMESTAMP_SHIFT_PROFILE_SQL = f"""
WITH judged AS (
    SELECT n.modified_at AS a, o.modified_at AS b, epoch_us(a) - epoch_us(b) AS micros, CASE
        WHEN micros IS NULL THEN 'one_null'
        WHEN micros % 3600000000 = 0 AND abs(micros) <= 14 * 3600000000 THEN 'whole_hours'
        WHEN a = date_trunc('second', b) OR b = date_trunc('second', a) THEN 'fraction_cut'
        ELSE 'other' END AS cause
    FROM {sql.POLICY_PAIRS} WHERE {sql.differs("modified_at")})
SELECT date_trunc('month', coalesce(b, a))::DATE AS month_start, cause,
    if(cause = 'whole_hours', micros // 3600000000, 0)::INT AS shift_hours, count(*) AS pairs
FROM judged GROUP BY ALL
"""

_MOVABLE = ["given_name", "family_name", "tax_no", "city", "street", "email", "phone"]


def swapped_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count policyholder values that were migrated into a different column."""
    return swaps.swapped_column_check(
        insurer.holders(spark, data_dir, keys=["holder_id"], columns=_MOVABLE)
    )


_MOVABLE_CELLS = ", ".join(
    f"{{name: '{c.upper()}', new: trim(n.{c}, ' '), old: trim(o.{c}, ' ')}}"
    for c in _MOVABLE
)
SWAPPED_COLUMN_CHECK_SQL = f"""
WITH changed AS (
    SELECT [c FOR c IN [{_MOVABLE_CELLS}] IF c.new IS DISTINCT FROM c.old] AS cells FROM {sql.HOLDER_PAIRS})
SELECT a.name AS from_column, b.name AS to_column, count(*) AS moved,
    count(*) FILTER (b.old <> '' AND b.old = a.new) AS swapped
FROM (SELECT a, unnest(cells) AS b FROM (SELECT unnest(cells) AS a, cells FROM changed))
WHERE a.old <> '' AND a.old = b.new GROUP BY ALL
"""


def nested_path_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the struct fields and array elements that differ in claim perils, sites and payouts."""
    return contents.nested_path_diff(
        insurer.load_keyed_claims(
            spark, data_dir, columns=["perils", "site", "payouts"]
        )
    )


def _positions_sql(column: str) -> str:
    return f"""
        SELECT claim_id, '{column}[' || i || ']' AS path, a[i + 1] AS x, b[i + 1] AS y,
            CASE WHEN i >= len(b) THEN 'left_only' WHEN i >= len(a) THEN 'right_only' END AS absent
        FROM (SELECT claim_id, n.{column} AS a, o.{column} AS b,
                unnest(range(greatest(len(n.{column}), len(o.{column})))) AS i
            FROM {sql.CLAIM_PAIRS} WHERE n.{column} IS NOT NULL AND o.{column} IS NOT NULL)"""


def _field_sql(parent: str, field: str) -> str:
    return f"""SELECT claim_id, path || '.{field}', x.{field}::VARCHAR, y.{field}::VARCHAR, NULL
        FROM {parent} WHERE x IS NOT NULL AND y IS NOT NULL"""


NESTED_PATH_DIFF_SQL = f"""
WITH peril AS ({_positions_sql("perils")}), payout AS ({_positions_sql("payouts")}),
site AS (SELECT claim_id, 'site' AS path, n.site AS x, o.site AS y FROM {sql.CLAIM_PAIRS}),
plain AS (
    SELECT * FROM peril UNION ALL {_field_sql("site", "city")} UNION ALL {_field_sql("site", "zone_no")}
    UNION ALL {_field_sql("payout", "payee")} UNION ALL {_field_sql("payout", "cents")}),
nested AS (
    SELECT claim_id, path, (x IS NULL) <> (y IS NULL) AS one_null, absent FROM payout
    UNION ALL SELECT claim_id, path, (x IS NULL) <> (y IS NULL), NULL FROM site
    UNION ALL SELECT claim_id, 'perils', (n.perils IS NULL) <> (o.perils IS NULL), NULL FROM {sql.CLAIM_PAIRS}
    UNION ALL SELECT claim_id, 'payouts', (n.payouts IS NULL) <> (o.payouts IS NULL), NULL FROM {sql.CLAIM_PAIRS})
SELECT claim_id, path AS field_path, coalesce(absent, if(x IS NULL OR y IS NULL, 'one_null', 'changed')) AS kind,
    x AS VAL_1, y AS VAL_2
FROM plain WHERE absent IS NOT NULL OR x IS DISTINCT FROM y
UNION ALL SELECT claim_id, path, coalesce(absent, 'one_null'), NULL, NULL
FROM nested WHERE absent IS NOT NULL OR one_null
"""


def json_attribute_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attributes that differ in the claims' ``extras`` JSON, ignoring formatting differences."""
    return contents.json_attribute_diff(
        insurer.load_keyed_claims(spark, data_dir), "extras"
    )


def long_text_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changed substring of each mismatched claim narrative instead of the full texts."""
    return contents.long_text_diff(
        insurer.load_keyed_claims(spark, data_dir), "narrative"
    )


def _common_prefix_length_sql(one: str, other: str) -> str:
    return f"""(coalesce(list_position([z[1] IS DISTINCT FROM z[2] FOR z IN list_zip({one}, {other})], true),
        len({one}) + 1) - 1)::INT"""


LONG_TEXT_DIFF_SQL = f"""
WITH texts AS (
    SELECT claim_id, trim(n.narrative, ' ') AS a, trim(o.narrative, ' ') AS b,
        regexp_extract_all(coalesce(a, ''), '(?s).') AS x, regexp_extract_all(coalesce(b, ''), '(?s).') AS y
    FROM {sql.CLAIM_PAIRS} WHERE {sql.differs("narrative")}),
started AS (SELECT *, {_common_prefix_length_sql("x", "y")} AS same_start FROM texts),
ended AS (
    SELECT *, {_common_prefix_length_sql("list_reverse(x[same_start + 1:])", "list_reverse(y[same_start + 1:])")} AS same_end
    FROM started)
SELECT claim_id, length(a)::INT AS left_length, length(b)::INT AS right_length, same_start, same_end,
    substr(a, same_start + 1, length(a) - same_start - same_end) AS left_middle,
    substr(b, same_start + 1, length(b) - same_start - same_end) AS right_middle
FROM ended
"""
