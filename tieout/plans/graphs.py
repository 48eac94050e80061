"""Root finding and connected components over edge tables, in a number of iterations logarithmic in path length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from tieout.plans.joins import lookup_join
from tieout.plans.reshaping import union_by_name
from tieout.sources.scratch import IterationStager, counted, store_with_metrics, staged

WORTH_PRUNING = 200_000

_JUMPS_PER_PASS = 3


def follow_pointers(pointers_df: DataFrame) -> DataFrame:
    """Resolve each node's root and depth by following its parent pointers.

    ``pointers_df`` has one row per ``node``, with its ``parent``. A chain ends at a node whose parent
    is null, or at a parent that has no row. The result has ``node``, ``root`` and ``depth``; the
    last two are null if the chain leads into a cycle.

    Uses pointer jumping: each node replaces its furthest known ancestor with that ancestor's own, so each
    iteration multiplies ``depth_limit``. A node is resolved once its depth is below the limit. Depths along
    a chain are consecutive, so if no node has depth ``depth_limit - 1``, all unresolved nodes lead into cycles.
    """
    initial_df = pointers_df.selectExpr(
        "node",
        "coalesce(parent, node) AS ancestor",
        "IF(parent IS NULL, 0L, 1L) AS depth",
        "parent IS NULL AS done",
    )
    metric_exprs = {
        "done": count_if("done"),
        "open": expr("count_if(NOT done)"),
        "deepest": expr("max(IF(done, depth, 0))"),
    }
    current_df, metrics = store_with_metrics(initial_df, staged, **metric_exprs)
    depth_limit = 1
    resolved_dfs = []
    lookup_dfs = []
    lookup_count = 0
    while metrics["open"] and metrics["deepest"] == depth_limit - 1:
        unresolved_df = current_df.where("NOT done")
        resolved_dfs.append(current_df.where("done"))
        lookup_dfs.append(resolved_dfs[-1])
        lookup_count += metrics["done"]
        if lookup_count > max(WORTH_PRUNING, 2 * metrics["open"]):
            # Prune the lookup: only resolved nodes referenced by an unresolved node are still reachable.
            referenced_df = unresolved_df.selectExpr("ancestor AS node").distinct()
            pruned_df, lookup_count = counted(
                lookup_join(
                    union_by_name(lookup_dfs), referenced_df, ["node"], "left_semi"
                ),
                staged,
            )
            lookup_dfs = [pruned_df]
        current_df, metrics = store_with_metrics(
            _jump_pointers(unresolved_df, union_by_name([*lookup_dfs, unresolved_df])),
            staged,
            **metric_exprs,
        )
        depth_limit *= _JUMPS_PER_PASS + 1
    all_nodes_df = union_by_name([*resolved_dfs, current_df])
    return all_nodes_df.selectExpr(
        "node", "IF(done, ancestor, NULL) AS root", "IF(done, depth, NULL) AS depth"
    )


def connected_components(df: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node that it is connected to.

    ``df`` is an edge list with two node columns. The smallest node of each component is omitted from the result.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Neither step adds edges, and both need only a minimum per node.
    """
    edges_df = df.toDF("one", "other").where("one <> other")
    stage = IterationStager()
    edges_df = stage(
        edges_df.selectExpr(
            "greatest(one, other) AS high", "least(one, other) AS low"
        ).distinct()
    )
    while True:
        large_star_df = lookup_join(
            edges_df, _smallest_neighbours(edges_df, "low"), ["low"]
        ).selectExpr(
            "high", "coalesce(smallest, low) AS low", "smallest IS NOT NULL AS moved"
        )
        small_star_df = lookup_join(
            large_star_df, _smallest_neighbours(large_star_df, "high"), ["high"]
        ).selectExpr(
            "IF(low = smallest, high, low) AS high",
            "smallest AS low",
            "moved OR low <> smallest AS moved",
        )
        deduplicated_df = small_star_df.groupBy("high", "low").agg(
            F.max("moved").alias("moved")
        )
        edges_df, metrics = store_with_metrics(
            deduplicated_df,
            lambda result_df: stage(result_df.drop("moved")),
            moved=count_if("moved"),
        )
        if not metrics["moved"]:
            return edges_df.toDF("node", "component")


def _jump_pointers(nodes_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    ancestors_df = lookup_df.toDF("ancestor", "next_ancestor", "further", "next_done")
    for _ in range(_JUMPS_PER_PASS):
        nodes_df = lookup_join(nodes_df, ancestors_df, ["ancestor"]).selectExpr(
            "node",
            "coalesce(next_ancestor, ancestor) AS ancestor",
            "depth + coalesce(further, 0) AS depth",
            "coalesce(next_done, true) AS done",
        )
    return nodes_df


def _smallest_neighbours(edges_df: DataFrame, node_col: str) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low")).toDF(node_col, "smallest")
