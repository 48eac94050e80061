"""Mismatch summaries over joined policy versions for root cause analysis."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from tieout.operators import codes, hotspots, mismatches, patterns
from tieout.queries import insurer
from tieout.queries import sql_parts as sql

_PATTERNS = f"""patterned AS (
    SELECT version_id, contract_id, {sql.matching_names({c: sql.differs(c) for c in sql.POLICY_VALUE_COLUMNS})} AS pattern
    FROM {sql.POLICY_PAIRS})"""


def column_mismatch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatched row pairs per policy column, and how many of them changed to or from null."""
    pair = insurer.load_keyed_policies(
        spark, data_dir, right_map=insurer.EDITOR_MAP, ignore=[]
    )
    return mismatches.column_mismatch_summary(pair)


_ALL_COMPARABLE = [*sql.POLICY_VALUE_COLUMNS, "channel_name", "editor_login"]
COLUMN_MISMATCH_SUMMARY_SQL = f"""
WITH {sql.policy_cells(_ALL_COMPARABLE)}
SELECT COL_NM, count(COMP) AS pairs, count(*) FILTER (COMP = 'DIFF') AS diff_pairs,
    count(VAL_2) FILTER (VAL_1 IS NULL) AS left_null, count(VAL_1) FILTER (VAL_2 IS NULL) AS right_null,
    count(*) FILTER (COMP = 'SAME' AND VAL_1 <> VAL_2) AS padding_only, diff_pairs / nullif(pairs, 0) AS diff_share
FROM (SELECT upper(unnest({_ALL_COMPARABLE})) AS COL_NM) LEFT JOIN cells USING (COL_NM) GROUP BY COL_NM
"""


def sampled_mismatch_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each policy column's mismatch rate from the same random 10% sample of keys on both sides."""
    return mismatches.sampled_mismatch_rates(
        insurer.load_keyed_policies(spark, data_dir), share=0.1
    )


def mismatch_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group mismatched policy versions by their set of differing columns, with one example per group."""
    return patterns.mismatch_patterns(
        insurer.load_keyed_policies(spark, data_dir), "contract_id", "contracts"
    )


MISMATCH_PATTERNS_SQL = f"""
WITH {_PATTERNS}
SELECT array_to_string(pattern, ', ') AS diff_columns, count(*) AS pairs, count(DISTINCT contract_id) AS contracts,
    min(version_id) AS example_version_id, first(contract_id ORDER BY version_id, contract_id) AS example_contract_id
FROM patterned WHERE len(pattern) > 0 GROUP BY pattern
"""


def greedy_fix_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank policy columns to fix, greedily choosing the one that resolves the most records at each step."""
    return patterns.greedy_fix_order(insurer.load_keyed_policies(spark, data_dir))


GREEDY_FIX_ORDER_SQL = f"""
WITH RECURSIVE {_PATTERNS},
patterns AS MATERIALIZED (SELECT pattern, count(*) AS pairs FROM patterned WHERE len(pattern) > 0 GROUP BY pattern),
steps AS (
    SELECT []::VARCHAR[] AS fixed, 0::BIGINT AS pairs_cleared, coalesce(sum(pairs), 0)::BIGINT AS pairs_left
    FROM patterns
    UNION ALL
    SELECT list_append(fixed, name), gain, pairs_left - gain
    FROM (
        SELECT fixed, pairs_left, name, coalesce(sum(pairs), 0)::BIGINT AS gain
        FROM (SELECT *, upper(unnest({list(sql.POLICY_VALUE_COLUMNS)})) AS name FROM steps)
        LEFT JOIN patterns ON list_contains(pattern, name) AND list_has_all(list_append(fixed, name), pattern)
        WHERE NOT list_contains(fixed, name) GROUP BY ALL)
    QUALIFY row_number() OVER (ORDER BY gain DESC, name) = 1)
SELECT len(fixed)::INT AS round_no, fixed[-1] AS COL_NM, pairs_cleared, pairs_left FROM steps WHERE len(fixed) > 0
"""

_WATCHED = ["currency", "premium", "product_code", "status", "valid_from", "valid_to"]
_CODES = ["channel_name", "currency", "product_code", "status"]


def mismatch_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find channel, currency, product and status segments with at least 3x a column's overall mismatch rate."""
    return hotspots.mismatch_hotspots(
        insurer.load_keyed_policies(spark, data_dir, columns=_WATCHED), _CODES
    )


def _segment_sql(attributes: tuple[str, ...]) -> str:
    parts = [f"'{name}', {sql.text(f'o.{name}')}" for name in attributes] + [
        "NULL, NULL"
    ]
    return f"[{', '.join(parts[:2])}]"


_SEGMENTS = ", ".join(
    _segment_sql(attributes)
    for size in (1, 2)
    for attributes in combinations(_CODES, size)
)
MISMATCH_HOTSPOTS_SQL = f"""
WITH {sql.cells(sql.POLICY_PAIRS, f"[{_SEGMENTS}] AS segments", _WATCHED)},
overall AS (SELECT COL_NM, count(*) AS all_pairs, count(*) FILTER (COMP = 'DIFF') AS all_diffs FROM cells GROUP BY ALL),
segmented AS (
    SELECT COL_NM, s, count(*) AS pairs, count(*) FILTER (COMP = 'DIFF') AS diff_pairs
    FROM (SELECT COL_NM, COMP, unnest(segments) AS s FROM cells) GROUP BY ALL)
SELECT COL_NM, s[1] AS attribute_1, s[2] AS value_1, s[3] AS attribute_2, s[4] AS value_2, pairs, diff_pairs
FROM segmented JOIN overall USING (COL_NM)
WHERE diff_pairs >= 10 AND diff_pairs::HUGEINT * all_pairs >= 3 * all_diffs::HUGEINT * pairs
"""


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 20 mismatched policy versions per column for manual review."""
    return mismatches.review_sample(
        insurer.load_keyed_policies(spark, data_dir), size=20
    )


_TRACKED = ["currency", "product_code", "status", "valid_to", "editor_login"]
_TRANSITIONS = """transitions AS (
    SELECT COL_NM, trim(VAL_1, ' ') AS VAL_1, trim(VAL_2, ' ') AS VAL_2, count(*) AS pairs FROM cells GROUP BY ALL)"""


def top_value_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent legacy-to-migrated value changes for each tracked policy column."""
    pair = insurer.load_keyed_policies(
        spark, data_dir, right_map=insurer.EDITOR_MAP, columns=_TRACKED
    )
    return codes.top_value_changes(pair, limit=10)


TOP_VALUE_CHANGES_SQL = f"""
WITH {sql.policy_cells(_TRACKED)}, {_TRANSITIONS}
SELECT COL_NM,
    row_number() OVER (PARTITION BY COL_NM ORDER BY pairs DESC, VAL_1 NULLS FIRST, VAL_2 NULLS FIRST)::INT AS place,
    VAL_1, VAL_2, pairs
FROM transitions WHERE VAL_1 IS DISTINCT FROM VAL_2 QUALIFY place <= 10
"""


def code_mapping_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the mapping from legacy to migrated codes using the joined policy versions."""
    return codes.code_mapping_inference(
        insurer.load_keyed_policies(spark, data_dir, columns=_CODES, ignore=[])
    )


CODE_MAPPING_INFERENCE_SQL = f"""
WITH {sql.policy_cells(_CODES)}, {_TRANSITIONS}
SELECT COL_NM, VAL_2 AS right_code, sum(t.pairs)::BIGINT AS pairs,
    first(VAL_1 ORDER BY t.pairs DESC, VAL_1) FILTER (VAL_1 IS NOT NULL) AS left_code,
    coalesce(max(t.pairs) FILTER (VAL_1 IS NOT NULL), 0) AS support, support / sum(t.pairs) AS confidence
FROM transitions t WHERE VAL_2 IS NOT NULL GROUP BY COL_NM, VAL_2
"""


def translated_code_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return policy versions whose sales channel does not follow the expected code mapping."""
    pair = insurer.load_keyed_policies(spark, data_dir)
    return codes.translated_code_diff(pair, "channel_name", insurer.CHANNEL_TRANSLATION)


TRANSLATED_CODE_DIFF_SQL = f"""
WITH translation (code, expected) AS (VALUES {", ".join(map(str, insurer.CHANNEL_TRANSLATION))})
SELECT version_id, contract_id, trim(n.channel_name, ' ') AS left_value, trim(o.channel_name, ' ') AS right_code,
    expected, if(right_code IS NOT NULL AND code IS NULL, 'unmapped', 'mismatch') AS outcome
FROM {sql.POLICY_PAIRS} LEFT JOIN translation ON code = trim(o.channel_name, ' ')
WHERE outcome = 'unmapped' OR left_value IS DISTINCT FROM expected
"""
