"""Entity resolution across id changes: fuzzy name matching, shared identifiers, merge chains and lineage."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    lower,
    posexplode,
    when,
)

from tieout.functions.values import all_of, as_text
from tieout.plans.alignment import IS_LEFT, Side, TablePair, align, is_left, side_counts
from tieout.plans.concurrency import run_concurrently
from tieout.plans.edit_distance import edit_distance_join
from tieout.plans.graphs import connected_components, follow_pointers
from tieout.plans.joins import lookup_join
from tieout.plans.pairing import PAIRS, map_pairs, weighted_pairs
from tieout.sources.scratch import checkpointed


def fuzzy_name_match(
    pair: TablePair,
    *,
    id_column: str,
    name_parts: Sequence[str],
    block: str,
    max_edits: int = 2,
) -> DataFrame:
    """Propose matches for ids found on only one side: rows in the same ``block`` with similar names.

    A name is its lower-cased parts joined by spaces; rows missing a part or the blocking key are
    excluded. Returns every matching ``left_id`` and ``right_id`` with their minimum edit ``distance``.
    """
    entity_id = pair.shared(id_column)
    blocking_key = pair.shared(block)
    parts = pair.all_shared(name_parts)
    rows = pair.filled(entity_id).stacked([entity_id, blocking_key, *parts])
    unmatched_ids = (
        rows.groupBy(entity_id.slot)
        .agg(*side_counts())
        .where("left_rows = 0 OR right_rows = 0")
    )
    complete_rows = rows.where(
        all_of(as_text(column.value) != "" for column in (blocking_key, *parts))
    )
    candidates = checkpointed(
        lookup_join(complete_rows, unmatched_ids, [entity_id.slot], "left_semi")
        .select(
            IS_LEFT,
            entity_id.value.alias("id"),
            lower(blocking_key.slot).alias("block"),
            concat_ws(" ", *(lower(part.slot) for part in parts)).alias("text"),
        )
        .distinct()
    )
    left = candidates.where(is_left()).drop(IS_LEFT)
    right = candidates.where(~is_left()).drop(IS_LEFT)
    name_matches = checkpointed(edit_distance_join(left, right, max_edits))

    def attach_ids(side_df: DataFrame, text_column: str) -> DataFrame:
        return name_matches.join(
            side_df.withColumnRenamed("text", text_column), ["block", text_column]
        )

    # Use each pair of names as the join key, so that the ids of a very common name are paired in tiles.
    aligned_matches = align(
        attach_ids(left, "left_text"),
        attach_ids(right, "right_text"),
        keys=name_matches.columns,
    )
    ids = aligned_matches.shared("id")
    distance = aligned_matches.shared("distance")
    id_pairs = weighted_pairs(aligned_matches).groupBy(
        ids.left.alias("left_id"), ids.right.alias("right_id")
    )
    return id_pairs.agg(F.min(distance.left).alias("distance"))


def identity_clusters(
    pair: TablePair, *, id_column: str, identifiers: Sequence[str], max_holders: int
) -> DataFrame:
    """Cluster the ids of both sides that are linked, directly or transitively, by a shared identifier.

    A value shared by more than ``max_holders`` ids is treated as a placeholder and ignored. Each id
    gets its ``cluster_id`` (the cluster's smallest id) and the cluster's id count on each side.
    Ids that share a value are linked to the smallest of them rather than pairwise.
    """
    entity_id = pair.shared(id_column)
    link_columns = pair.all_shared(identifiers)
    rows = (
        pair.filled(entity_id)
        .stacked([entity_id, *link_columns])
        .withColumnRenamed(entity_id.slot, "node")
    )
    node_values = (
        rows.select(
            "node",
            posexplode(array(*(as_text(c.value) for c in link_columns))).alias(
                "role", "value"
            ),
        )
        .where("value <> ''")
        .distinct()
    )
    shared_values = (
        node_values.groupBy("role", "value")
        .agg(F.min("node").alias("first_holder"), count("node").alias("holders"))
        .where(col("holders").between(2, max_holders))
    )
    edges = lookup_join(node_values, shared_values, ["role", "value"], "inner").select(
        "node", "first_holder"
    )
    members = lookup_join(
        rows.groupBy("node").agg(*side_counts()), connected_components(edges), ["node"]
    ).withColumn("cluster_id", coalesce("component", "node"))
    cluster_sizes = members.groupBy("cluster_id").agg(
        expr("count_if(left_rows > 0) AS left_ids"),
        expr("count_if(right_rows > 0) AS right_ids"),
    )
    return lookup_join(members, cluster_sizes, ["cluster_id"]).select(
        col("node").alias(entity_id.name), "cluster_id", "left_ids", "right_ids"
    )


def surviving_ids(merges: DataFrame) -> DataFrame:
    """Resolve each retired id in a merge log to its ``survivor_id``, which is null if the chain has a cycle.

    ``merges`` has ``from_id``, ``to_id``, ``merged_at`` and ``merge_id``; only an id's latest entry is used.
    """
    latest_merges = merges.groupBy("from_id").agg(
        expr("max_by(to_id, struct(merged_at, merge_id)) AS to_id")
    )
    chains = follow_pointers(
        latest_merges.where("from_id <> to_id").toDF("node", "parent")
    )
    return chains.selectExpr("node AS retired_id", "root AS survivor_id")


def surviving_id_diff(pair: TablePair, id_column: str, merges: DataFrame) -> DataFrame:
    """Check that each left row references the survivor of the id in its matching right row.

    Returns the pairs whose id changed or was retired. The ``outcome`` is ``loop`` if there is no survivor,
    ``explained`` if the left id is the survivor, ``stale`` if it was not updated, or ``wrong``.
    """
    column = pair.shared(id_column)
    survivor_lookup = surviving_ids(merges).selectExpr(
        f"retired_id AS {column.right_slot}", "survivor_id", "true AS retired"
    )
    survivor = when(col("retired"), col("survivor_id")).otherwise(column.right)
    outcome = (
        when(survivor.isNull(), "loop")
        .when(column.left == survivor, "explained")
        .when(column.left == column.right, "stale")
        .otherwise("wrong")
    )

    def classify_id_changes(pairs: DataFrame) -> DataFrame:
        return (
            lookup_join(
                pairs.where(column.right.isNotNull()),
                survivor_lookup,
                [column.right_slot],
            )
            .where(
                ~(
                    column.left.eqNullSafe(column.right)
                    & survivor.eqNullSafe(column.right)
                )
            )
            .select(
                *pair.paired_keys,
                column.left.alias(f"left_{column.name}"),
                column.right.alias(f"right_{column.name}"),
                survivor.alias("survivor_id"),
                outcome.alias("outcome"),
                PAIRS,
            )
        )

    return map_pairs(pair.comparing([column]), classify_id_changes)


def lineage_diff(pair: TablePair, *, id_column: str, parent_column: str) -> DataFrame:
    """Return the ids present on both sides whose root ancestor or depth in the hierarchy differs.

    An id's parent is the smallest one its rows reference, if that id exists on the same side. Root
    and depth are null where the ancestry has a cycle.
    """
    entity_id = pair.shared(id_column)
    parent = pair.shared(parent_column)

    def trace_lineage(side: Side) -> DataFrame:
        rows = (
            pair.normalized(side, [entity_id, parent])
            .toDF("node", "parent")
            .where("node IS NOT NULL")
        )
        nodes = rows.groupBy("node").agg(F.min("parent").alias("parent"))
        flagged_nodes = lookup_join(
            nodes,
            nodes.selectExpr("node AS parent", "true AS parent_exists"),
            ["parent"],
        )
        paths = follow_pointers(
            flagged_nodes.selectExpr(
                "node", "IF(parent_exists, parent, NULL) AS parent"
            )
        )
        return paths.selectExpr(
            "node", f"root AS {side.name}_root", f"int(depth) AS {side.name}_depth"
        )

    left, right = run_concurrently(
        pair.spark, (partial(trace_lineage, side) for side in pair.sides)
    )
    return (
        left.join(right, "node")
        .where("NOT (left_root <=> right_root AND left_depth <=> right_depth)")
        .select(
            col("node").alias(entity_id.name),
            "left_root",
            "right_root",
            "left_depth",
            "right_depth",
        )
    )
