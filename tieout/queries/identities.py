"""Identity resolution and lineage checks for policyholder and policy version ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.operators import identity
from tieout.queries import insurer
from tieout.queries import sql_parts as sql


def fuzzy_holder_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match policyholders with unmatched ids by name, blocking on city with a maximum edit distance of 2."""
    return identity.fuzzy_name_match(
        insurer.holders(spark, data_dir),
        id_column="holder_id",
        name_parts=["given_name", "family_name"],
        block="city",
        max_edits=2,
    )


def holder_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster holder ids from both tables by shared tax number, email or phone."""
    pair = insurer.holders(spark, data_dir)
    identifiers = ["tax_no", "email", "phone"]
    return identity.identity_clusters(
        pair, id_column="holder_id", identifiers=identifiers, max_holders=20
    )


HOLDER_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE l AS (SELECT holder_id, tax_no, email, phone FROM holder_new WHERE holder_id IS NOT NULL),
r AS (SELECT holder_id, tax_no, email, phone FROM {sql.OLD_HOLDERS} WHERE holder_id IS NOT NULL), {sql.UNION_SIDES_CTE},
holdings AS (
    FROM (SELECT DISTINCT holder_id, unnest([1, 2, 3]) AS role, trim(unnest([tax_no, email, phone]), ' ') AS held
        FROM stacked)
    WHERE held <> '' QUALIFY count(*) OVER (PARTITION BY role, held) <= 20),
links AS MATERIALIZED (SELECT a.holder_id, b.holder_id AS other FROM holdings a JOIN holdings b USING (role, held)),
reach AS (
    SELECT holder_id, holder_id AS origin FROM stacked
    UNION SELECT other, origin FROM reach JOIN links USING (holder_id))
SELECT holder_id, cluster_id, count(*) FILTER (left_rows > 0) OVER (PARTITION BY cluster_id) AS left_ids,
    count(*) FILTER (right_rows > 0) OVER (PARTITION BY cluster_id) AS right_ids
FROM (SELECT holder_id, min(origin) AS cluster_id FROM reach GROUP BY ALL)
JOIN (SELECT holder_id, {sql.SIDE_COUNTS} FROM stacked GROUP BY ALL) USING (holder_id)
"""


def surviving_id_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify merged or changed holder ids on policy versions as correctly remapped, stale or wrong."""
    merges_df = insurer.read(spark, data_dir, "holder_merges")
    return identity.surviving_id_diff(
        insurer.load_keyed_policies(spark, data_dir), "holder_id", merges_df
    )


SURVIVING_ID_DIFF_SQL = f"""
WITH RECURSIVE pointers AS MATERIALIZED (
    SELECT from_id, to_id FROM holder_merges
    QUALIFY row_number() OVER (PARTITION BY from_id ORDER BY merged_at DESC, merge_id DESC) = 1 AND from_id <> to_id),
ends AS (
    SELECT from_id AS id, to_id AS survivor FROM pointers WHERE to_id NOT IN (SELECT from_id FROM pointers)
    UNION ALL SELECT from_id, survivor FROM pointers JOIN ends ON to_id = id)
SELECT version_id, contract_id, n.holder_id AS left_holder_id, o.holder_id AS right_holder_id,
    if(from_id IS NULL, o.holder_id, survivor) AS survivor_id,
    CASE WHEN survivor_id IS NULL THEN 'loop' WHEN n.holder_id = survivor_id THEN 'explained'
        WHEN n.holder_id = o.holder_id THEN 'stale' ELSE 'wrong' END AS outcome
FROM {sql.POLICY_PAIRS} LEFT JOIN pointers ON from_id = o.holder_id LEFT JOIN ends ON id = o.holder_id
WHERE o.holder_id IS NOT NULL AND (from_id IS NOT NULL OR {sql.differs("holder_id")})
"""


def version_lineage_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return policy versions whose lineage root or depth differs between the two tables."""
    pair = insurer.load_policies(spark, data_dir)
    return identity.lineage_diff(
        pair, id_column="version_id", parent_column="prev_version_id"
    )


VERSION_LINEAGE_DIFF_SQL = f"""
WITH RECURSIVE {sql.POLICY_SIDE_CTES}, {sql.UNION_SIDES_CTE},
versions AS MATERIALIZED (
    SELECT is_left, version_id, min(prev_version_id) AS parent FROM stacked WHERE version_id IS NOT NULL GROUP BY ALL),
descent AS (
    SELECT is_left, version_id, version_id AS root, 0 AS depth
    FROM versions v ANTI JOIN versions p ON p.is_left = v.is_left AND p.version_id = v.parent
    UNION ALL SELECT v.is_left, v.version_id, root, depth + 1
    FROM descent d JOIN versions v ON v.is_left = d.is_left AND v.parent = d.version_id),
traced AS (FROM versions LEFT JOIN descent USING (is_left, version_id))
SELECT version_id, n.root AS left_root, o.root AS right_root, n.depth AS left_depth, o.depth AS right_depth
FROM (FROM traced WHERE is_left) n JOIN (FROM traced WHERE NOT is_left) o USING (version_id)
WHERE {sql.differs("root")} OR {sql.differs("depth")}
"""
